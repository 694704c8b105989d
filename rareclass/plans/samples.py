"""Jobs that split and resample labelled sales with exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL
from rareclass.operators import profile, sampling
from rareclass.plans import sql_parts as q
from rareclass.sources import tables


def _labelled(spark, data_dir):
    return tables.labelled_tickets(spark, data_dir).select(KEY, LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train/test split with exact per-class quotas, seed 15."""
    return sampling.stratified_split(_labelled(spark, data_dir)).select(KEY, LABEL, "split")


STRATIFIED_SPLIT_SQL = f"""
WITH {q.LABELLED}, {q.stratified_split()}
SELECT ticket_id, fraud, split FROM sp"""


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """72/8/20 train/validation/test split with exact per-class quotas."""
    return sampling.three_way_split(_labelled(spark, data_dir)).select(KEY, LABEL, "split")


THREE_WAY_SPLIT_SQL = f"""
WITH {q.LABELLED},
cnt AS (SELECT fraud, count(*) AS n_c FROM lab GROUP BY fraud),
qt AS ({q.quota('cnt', 1, 5)}),
rest AS (SELECT fraud, n_c - leave_c AS n_r, leave_c AS test_c FROM qt),
qv AS (SELECT r.fraud, r.test_c, v.leave_c AS val_c FROM rest r JOIN ({q.quota('rest', 1, 10, 'n_r')}) v USING (fraud)),
ranked AS (SELECT s.*, row_number() OVER (PARTITION BY s.fraud ORDER BY {q.h("'15'", 's.ticket_id')}, s.ticket_id)
           AS rn FROM lab s)
SELECT r.ticket_id, r.fraud,
       CASE WHEN r.rn <= qv.test_c THEN 'test' WHEN r.rn <= qv.test_c + qv.val_c THEN 'validation' ELSE 'train' END
         AS split
FROM ranked r JOIN qv USING (fraud)"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (split, class) of the 70/30 split, zeros included."""
    return profile.class_distribution(stratified_split(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH {q.LABELLED}, {q.stratified_split()},
grid AS (SELECT * FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) g(split, fraud))
SELECT g.split, CAST(g.fraud AS INTEGER) AS fraud, CAST(count(sp.ticket_id) AS BIGINT) AS n
FROM grid g LEFT JOIN sp ON sp.split = g.split AND sp.fraud = g.fraud GROUP BY g.split, g.fraud"""


def _oversampled(df: DataFrame, ratio: float = 0.4, seed=0) -> DataFrame:
    counts = sampling.class_counts(df)
    return sampling.random_oversample(df, sampling.oversample_target(counts, ratio), seed=seed)


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rows copied with replacement to ceil(0.4 n_0); originals kept."""
    return _oversampled(_labelled(spark, data_dir)).select(KEY, "copy_id", LABEL)


def _oversample_sql(src: str, seed: str = "0") -> str:
    """CTE ``ov`` (ticket_id, copy_id, fraud) oversampling ``src``."""
    return f"""
oc AS (SELECT count(*) FILTER (WHERE fraud = 0) AS n0, count(*) FILTER (WHERE fraud = 1) AS n1 FROM {src}),
od AS (SELECT n1, (n0 * 4 + 9) // 10 AS target FROM oc),
pos AS (SELECT s.ticket_id, row_number() OVER (ORDER BY {q.h(f"'{seed}'", 's.ticket_id')}, s.ticket_id) - 1 AS p
        FROM {src} s WHERE s.fraud = 1),
draws AS (SELECT {q.h(f"'{seed}:1'", 'i')} % od.n1 AS p, count(*) AS cnt
          FROM od, (SELECT unnest(range(0, (SELECT target - n1 FROM od))) AS i) GROUP BY 1),
ov AS (SELECT ticket_id, CAST(0 AS INTEGER) AS copy_id, fraud FROM {src}
       UNION ALL
       SELECT pos.ticket_id, CAST(unnest(range(1, draws.cnt + 1)) AS INTEGER) AS copy_id, 1 AS fraud
       FROM pos JOIN draws USING (p))"""


RANDOM_OVERSAMPLE_SQL = f"""
WITH {q.LABELLED}, {_oversample_sql('lab')}
SELECT ticket_id, copy_id, CAST(fraud AS INTEGER) AS fraud FROM ov"""


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the training rows before and after oversampling."""
    train = stratified_split(spark, data_dir).where(F.col("split") == "train").drop("split").cache()
    return profile.resample_summary(train, _oversampled(train))


RESAMPLE_SUMMARY_SQL = f"""
WITH {q.LABELLED}, {q.stratified_split()},
tr AS (SELECT fraud, count(*) AS n FROM sp WHERE split = 'train' GROUP BY fraud),
t0 AS (SELECT n AS n0 FROM tr WHERE fraud = 0),
per AS (SELECT CAST(tr.fraud AS INTEGER) AS fraud, CAST(tr.n AS BIGINT) AS n_before,
               CAST(CASE WHEN tr.fraud = 1 THEN (t0.n0 * 4 + 9) // 10 ELSE tr.n END AS BIGINT) AS n_after
        FROM tr, t0)
SELECT * FROM per
UNION ALL SELECT CAST(NULL AS INTEGER), CAST(sum(n_before) AS BIGINT), CAST(sum(n_after) AS BIGINT) FROM per"""


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """10% of the training rows held out before any oversampling."""
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    return sampling.validation_holdout(train).select(KEY, LABEL, "part")


VALIDATION_HOLDOUT_SQL = f"""
WITH {q.LABELLED}, {q.stratified_split()},
tr AS (SELECT ticket_id, fraud FROM sp WHERE split = 'train'),
m AS (SELECT count(*) AS m FROM tr),
r AS (SELECT tr.*, row_number() OVER (ORDER BY {q.h("'15/holdout'", 'tr.ticket_id')}, tr.ticket_id) AS rn FROM tr)
SELECT r.ticket_id, r.fraud, CASE WHEN r.rn <= m.m - (m.m * 9) // 10 THEN 'holdout' ELSE 'fit' END AS part
FROM r, m"""


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 folds with equal class shares."""
    return sampling.stratified_kfold(_labelled(spark, data_dir)).select(KEY, LABEL, "fold")


STRATIFIED_KFOLD_SQL = f"""
WITH {q.LABELLED},
cnt AS (SELECT fraud, count(*) AS n_c FROM lab GROUP BY fraud),
span AS (SELECT fraud, coalesce(sum(n_c) OVER (ORDER BY fraud ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS a, sum(n_c) OVER (ORDER BY fraud) AS b FROM cnt),
sizes AS (SELECT fraud, i, greatest(0, (b - i + 4) // 5) - greatest(0, (a - i + 4) // 5) AS sz
          FROM span, range(0, 5) t(i)),
cum AS (SELECT fraud, i, sum(sz) OVER (PARTITION BY fraud ORDER BY i) AS c FROM sizes),
r AS (SELECT s.ticket_id, s.fraud,
             row_number() OVER (PARTITION BY s.fraud ORDER BY {q.h("'15/kfold'", 's.ticket_id')}, s.ticket_id) AS rn
      FROM lab s)
SELECT r.ticket_id, r.fraud,
       CAST((SELECT count(*) FROM cum WHERE cum.fraud = r.fraud AND cum.i < 4 AND cum.c < r.rn) AS INTEGER) AS fold
FROM r"""


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud row and as many non-fraud rows, drawn without replacement."""
    return sampling.random_undersample(_labelled(spark, data_dir)).select(KEY, LABEL)


RANDOM_UNDERSAMPLE_SQL = f"""
WITH {q.LABELLED},
c AS (SELECT least(count(*) FILTER (WHERE fraud = 0), count(*) FILTER (WHERE fraud = 1)) AS k FROM lab),
r AS (SELECT s.ticket_id, s.fraud,
             row_number() OVER (ORDER BY {q.h("'0/under'", 's.ticket_id')}, s.ticket_id) AS rn
      FROM lab s WHERE s.fraud = 0)
SELECT ticket_id, fraud FROM lab WHERE fraud <> 0
UNION ALL SELECT r.ticket_id, r.fraud FROM r, c WHERE r.rn <= c.k"""


def row_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap draws of half the rows for each of 10 trees."""
    return sampling.row_subsample(_labelled(spark, data_dir), n_trees=10, fraction=0.5, seed=42)


ROW_SUBSAMPLE_SQL = f"""
WITH {q.LABELLED},
n AS (SELECT count(*) AS n, (count(*) + 1) // 2 AS d FROM lab),
pos AS (SELECT s.ticket_id, row_number() OVER (ORDER BY {q.h("'42/rows'", 's.ticket_id')}, s.ticket_id) - 1 AS p
        FROM lab s),
ids AS (SELECT unnest(range(0, (SELECT 10 * d FROM n))) AS i),
draws AS (SELECT CAST(i // n.d AS INTEGER) AS tree,
                 {q.h("concat('42:', CAST(i // n.d AS VARCHAR))", 'i')} % n.n AS p FROM ids, n)
SELECT d.tree, pos.ticket_id, CAST(count(*) AS INTEGER) AS weight FROM draws d JOIN pos USING (p)
GROUP BY d.tree, pos.ticket_id"""
