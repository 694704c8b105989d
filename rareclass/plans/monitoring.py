"""Watching data and models over time: account history, drift, monthly backtest."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import CATEGORICAL, FEATURES, KEY, LABEL, NUMERIC
from rareclass.functions.hashing import hash_bucket, seeded_hash
from rareclass.operators import encoding, metrics, scoring
from rareclass.operators.binning import bin_columns, fit_bins
from rareclass.operators.drift import feature_drift
from rareclass.operators.history import account_history
from rareclass.operators.ordering import running_totals
from rareclass.operators.trees import TreeParams, grow_drawn, to_model
from rareclass.session import cut_lineage
from rareclass.sources import tables

ACCOUNT_HISTORY_SQL = """
WITH past AS (SELECT DISTINCT ON (ticket_id) * FROM tickets),
     sales AS (SELECT 'tickets' AS source, ticket_id, account_id, sold_at FROM past
               UNION ALL
               SELECT DISTINCT ON (ticket_id) 'incoming_tickets', ticket_id, account_id, sold_at FROM incoming_tickets)
SELECT s.source, s.ticket_id, count(p.ticket_id) AS n_prior, count(*) FILTER (WHERE p.fraud = 1) AS n_fraud,
       avg(p.prix) AS mean_prix, max(p.sold_at) AS last_sold_at
FROM sales s LEFT JOIN past p
  ON p.account_id = s.account_id AND p.ticket_id <> s.ticket_id AND p.sold_at < s.sold_at AND p.loaded_at < s.sold_at
GROUP BY s.source, s.ticket_id
"""

_WORDS = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL)
_NUMBERS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)
INCOMING_DRIFT_SQL = f"""
WITH old AS (SELECT DISTINCT ON (ticket_id) * FROM tickets), new AS (SELECT DISTINCT ON (ticket_id) * FROM incoming_tickets),
     words AS (SELECT feature, value, count(*) FILTER (WHERE t = 'old') AS o, count(*) FILTER (WHERE t = 'new') AS n
               FROM (SELECT 'old' AS t, {_WORDS} FROM old UNION ALL SELECT 'new', {_WORDS} FROM new)
                    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(CATEGORICAL)})) GROUP BY ALL),
     word_shares AS (SELECT *, o / sum(o) OVER w AS so, n / sum(n) OVER w AS sn FROM words WINDOW w AS (PARTITION BY feature)),
     numbers AS (SELECT feature, value, count(*) FILTER (WHERE t = 'old') AS o, count(*) FILTER (WHERE t = 'new') AS n
                 FROM (SELECT 'old' AS t, {_NUMBERS} FROM old UNION ALL SELECT 'new', {_NUMBERS} FROM new)
                    UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(NUMERIC)})) GROUP BY ALL),
     number_shares AS (SELECT *, o / sum(o) OVER w AS so, n / sum(n) OVER w AS sn FROM numbers WINDOW w AS (PARTITION BY feature)),
     steps AS (SELECT feature, abs(sum(o) OVER up / sum(o) OVER w - sum(n) OVER up / sum(n) OVER w) AS gap FROM numbers WHERE value IS NOT NULL
               WINDOW w AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY value))
SELECT feature, coalesce(sum(so) FILTER (WHERE value IS NULL), 0) AS null_old, coalesce(sum(sn) FILTER (WHERE value IS NULL), 0) AS null_new,
       coalesce(sum(sn) FILTER (WHERE o = 0 AND value IS NOT NULL), 0) AS unseen, sum(abs(so - sn)) / 2 AS distance
FROM word_shares GROUP BY feature
UNION ALL
SELECT feature, coalesce(sum(so) FILTER (WHERE value IS NULL), 0), coalesce(sum(sn) FILTER (WHERE value IS NULL), 0), NULL, any_value(g.gap)
FROM number_shares JOIN (SELECT feature, max(gap) AS gap FROM steps GROUP BY feature) g USING (feature) GROUP BY feature
"""

RATES = ["accuracy", "precision", "recall", "specificity", "f1"]


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each labelled and new sale's account had bought, and how much of it was
    fraud, as far as that was known when the sale was made."""
    past = tables.distinct_rows(tables.tickets(spark, data_dir))
    sales = lambda df, source: df.select(F.lit(source).alias("source"), KEY, "account_id", "sold_at")
    every = sales(past, "tickets").union(sales(tables.incoming(spark, data_dir), "incoming_tickets"))
    return account_history(every, past, ["source", KEY])


def incoming_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far new sales have moved from the labelled ones, for each feature."""
    return feature_drift(tables.distinct_rows(tables.tickets(spark, data_dir)), tables.incoming(spark, data_dir), CATEGORICAL, NUMERIC)


def _month(at: Column, zone: str) -> Column:
    """Calendar months in UTC, counted from year 0."""
    utc = F.to_utc_timestamp(at, zone)
    return F.year(utc) * 12 + F.month(utc) - 1


def _coded_by_first_month(rows: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Category codes in the order of values, and in ``_first`` the month in which
    each of a row's values was first known.  One vocabulary serves all months: codes
    fitted on a month's training rows alone have the same order."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL]))
    first = rows.select("_known", values).groupBy("feature", "value").agg(F.min("_known").alias("_known"))
    vocabulary = cut_lineage(encoding.vocabulary_from_values(first))
    sizes = encoding.code_counts(vocabulary)
    start = vocabulary.agg(F.min("_known")).first()[0]
    size = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])[F.col("feature")]
    packed = vocabulary.withColumn("code", (F.col("_known") - F.lit(start)) * size + F.col("code"))
    coded = encoding.apply_vocabulary(rows, packed, sizes=sizes)
    first_months = F.array(*[F.floor(F.col(c) / sizes[c]) + F.lit(start) for c in CATEGORICAL])
    return coded.withColumn("_first", first_months).withColumns({c: F.pmod(F.col(c), F.lit(sizes[c])) for c in CATEGORICAL}), sizes


def _extra_copies(fraud: DataFrame, missing: dict[int, tuple[int, int]], seed: int) -> DataFrame:
    """``(month, key, extra)``: random copies that bring each month's fraud rows to
    their target.  ``missing`` gives each month's fraud rows and draws."""
    spark = fraud.sparkSession
    ranked = running_totals(fraud.select("month", KEY, seeded_hash(seed, KEY).alias("_h")), ["_h", KEY], hash_bucket(F.col("_h")), group="month")
    drawn = spark.createDataFrame([], "month int, _pos bigint")
    for month, (n, draws) in missing.items():
        drawn = drawn.union(spark.range(draws).select(F.lit(month), F.pmod(seeded_hash(f"{seed}:{month}", F.col("id")), F.lit(n))))
    return ranked.join(drawn.groupBy("month", "_pos").agg(F.count("*").alias("extra")), ["month", "_pos"]).select("month", KEY, "extra")


def monthly_backtest(spark: SparkSession, data_dir: str, ratio: float = 0.4, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Tests on each month's sales a tree that learnt only from sales made and loaded
    before it, to see whether a model lasts.

    The trees of all months grow together, in the same passes over the data.  They
    split on raw numbers, since scaling does not change what a tree can tell
    apart.  A category that a month's training rows lack sorts after all others."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    labelled = tables.labelled_tickets(spark, data_dir)
    dated = labelled.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *CATEGORICAL, *NUMERIC, _month(F.col("sold_at"), zone).alias("_sold"),
                            _month(F.greatest("sold_at", "loaded_at"), zone).alias("_known"))
    coded, sizes = _coded_by_first_month(cut_lineage(dated))
    rows = cut_lineage(coded)
    counts = [tuple(r) for r in rows.groupBy("_sold", "_known", LABEL).count().collect()]
    months = sorted({sold for sold, *_ in counts})[1:]
    n_train = {m: [sum(n for _, known, y, n in counts if known < m and y == c) for c in (0, 1)] for m in months}
    n_test = {m: [sum(n for sold, _, y, n in counts if sold == m and y == c) for c in (0, 1)] for m in months}
    fitted = [m for m in months if all(n_train[m])]
    report = spark.createDataFrame([(m, sum(n_train[m]), n_train[m][1], sum(n_test[m]), n_test[m][1]) for m in months],
                                   "month int, n_train long, n_train_1 long, n_test long, n_test_1 long")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    if not fitted:
        return report.select(first_day.alias("month"), *report.columns[1:], *[F.lit(None).cast("double").alias(c) for c in (*RATES, "auc")])

    bins = fit_bins(rows, FEATURES, codes=sizes)
    later = F.filter(F.array(*[F.lit(m) for m in fitted]), lambda m: m > F.col("_known"))
    binned = bin_columns(rows, bins).select(KEY, LABEL, "_x", later.alias("_months")).where(F.size("_months") > 0)
    draws = {m: (n_train[m][1], max(0, math.ceil(Fraction(str(ratio)) * n_train[m][0]) - n_train[m][1])) for m in fitted}
    copies = _extra_copies(binned.where(F.col(LABEL) == 1).select(KEY, F.explode("_months").alias("month")), draws, seed)
    copies = copies.groupBy(KEY, "month").agg(F.sum(F.col("extra") + 1).alias("weight")).groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "weight"))).alias("_weights"))
    month_draws = F.transform("_months", lambda m: F.struct((m - fitted[0]).alias("draw"), F.coalesce(F.try_element_at("_weights", m), F.lit(1)).alias("weight")))
    rows_by_month = binned.join(copies, KEY, "left").select("_x", F.col(LABEL).alias("_y"), month_draws.alias("_draws"))
    trees = grow_drawn(rows_by_month, bins, TreeParams(max_depth=max_depth, seed=seed), fitted, draw_of=lambda m: m - fitted[0])
    models = [to_model(f"m{m}", "tree", {0: trees[m]}, bins) for m in fitted]

    known = {c: F.when(F.get("_first", F.lit(i)) < F.col("_sold"), F.col(c)).otherwise(F.lit(sizes[c])).cast("int") for i, c in enumerate(CATEGORICAL)}
    scored = scoring.with_scores(rows.where(F.col("_sold").isin(fitted)).withColumns(known), models, [KEY, LABEL, "_sold"])
    score = F.coalesce(*[F.when(F.col("_sold") == m, F.col(f"score_m{m}")) for m in fitted])
    tested = cut_lineage(scored.select(F.col("_sold").alias("month"), LABEL, score.alias("score"))).withColumn(
        "prediction", scoring.label_from_score("score"))
    rates = metrics.binary_metrics(tested, by=["month"]).select("month", *RATES)
    areas = metrics.roc_auc_by(tested, "month").select("month", "auc")
    return report.join(rates, "month", "left").join(areas, "month", "left").select(first_day.alias("month"), *report.columns[1:], *RATES, "auc")
