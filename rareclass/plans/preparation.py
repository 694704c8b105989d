"""Jobs that prepare labelled sales: roles, validation, encodings, scaling,
profiles and bins.  Each job takes ``(spark, data_dir)`` and returns a
DataFrame; the ``*_SQL`` constants state the same result in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import CATEGORICAL, KEY, LABEL, NUMERIC, PASSTHROUGH, TICKET_COLUMNS
from rareclass.operators import encoding, profile
from rareclass.operators.scaling import MaxAbsScaler, StandardScaler
from rareclass.plans import sql_parts as q
from rareclass.session import run_dir
from rareclass.sources import tables
from rareclass.sources.validation import validate


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label (renamed), numerics as double, categoricals, pass-through."""
    df = tables.labelled_tickets(spark, data_dir)
    return df.select(
        KEY, F.col(LABEL).alias("label"), *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *CATEGORICAL, *PASSTHROUGH)


SELECT_FEATURES_SQL = f"""
WITH {q.LABELLED}
SELECT ticket_id, fraud AS label, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in NUMERIC)},
       {', '.join(CATEGORICAL)}, {', '.join(PASSTHROUGH)}
FROM lab"""


def validate_tickets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean labelled sales, written with their quarantine and counts."""
    out = out_dir or run_dir(spark, "validate_tickets")
    return validate(tables.tickets(spark, data_dir), out)["clean"].select(*TICKET_COLUMNS)


VALIDATE_TICKETS_SQL = f"""
SELECT DISTINCT {', '.join(TICKET_COLUMNS)} FROM tickets WHERE fraud IN (0, 1)"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-column vocabulary of the 17 categoricals fitted on tickets."""
    return encoding.label_encode(tables.distinct_rows(tables.tickets(spark, data_dir)))


LABEL_ENCODE_SQL = f"WITH {q.DISTINCT_TICKETS} {q.vocabulary('tk')}"


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sales encoded with the tickets vocabulary; unseen values get m."""
    vocab = encoding.label_encode(tables.distinct_rows(tables.tickets(spark, data_dir))).cache()
    coded = encoding.apply_vocabulary(tables.incoming(spark, data_dir), vocab)
    return coded.select(KEY, *CATEGORICAL)


def _apply_vocab_sql(src: str, vocab: str, code: str) -> str:
    joins = "\n".join(
        f"LEFT JOIN (SELECT value, {code} FROM {vocab} WHERE feature = '{c}') v_{c} "
        f"ON {src}.{c} IS NOT DISTINCT FROM v_{c}.value" for c in CATEGORICAL)
    cols = ", ".join(
        f"CAST(coalesce(v_{c}.{code}, (SELECT count(*) FROM {vocab} WHERE feature = '{c}')) AS INTEGER) AS {c}"
        for c in CATEGORICAL)
    return f"SELECT {src}.ticket_id, {cols} FROM {src}\n{joins}"


APPLY_VOCABULARY_SQL = f"""
WITH {q.DISTINCT_TICKETS}, {q.DISTINCT_INCOMING}, voc AS ({q.vocabulary('tk')})
{_apply_vocab_sql('inc', 'voc', 'code')}"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, nominal flag and code count of each of the 21 features."""
    vocab = encoding.label_encode(tables.distinct_rows(tables.tickets(spark, data_dir)))
    return encoding.feature_layout(spark, encoding.code_counts(vocab))


ASSEMBLE_FEATURES_SQL = f"""
WITH {q.DISTINCT_TICKETS}, voc AS ({q.vocabulary('tk')}),
layout AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i}, true)" for i, c in enumerate(CATEGORICAL))},
                          {', '.join(f"('{c}', {len(CATEGORICAL) + i}, false)" for i, c in enumerate(NUMERIC))})
           t(feature, position, nominal))
SELECT l.feature, CAST(l.position AS INTEGER) AS position, l.nominal,
       CAST(CASE WHEN l.nominal THEN (SELECT count(*) FROM voc WHERE voc.feature = l.feature) END AS INTEGER)
         AS n_codes
FROM layout l"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4 numerics scaled to mean 0 and population std 1."""
    df = tables.distinct_rows(tables.tickets(spark, data_dir))
    return StandardScaler.fit(df).transform(df).select(KEY, *NUMERIC)


def _scaled_sql(stat_a: str, expr: str) -> str:
    stats = ", ".join(stat_a.format(c=c) for c in NUMERIC)
    cols = ", ".join(expr.format(c=c) for c in NUMERIC)
    return f"WITH {q.DISTINCT_TICKETS}, s AS (SELECT {stats} FROM tk) SELECT ticket_id, {cols} FROM tk, s"


STANDARD_SCALE_SQL = _scaled_sql(
    "avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}",
    "CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}")


def maxabs_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4 numerics divided by their largest absolute value."""
    df = tables.distinct_rows(tables.tickets(spark, data_dir))
    return MaxAbsScaler.fit(df).transform(df).select(KEY, *NUMERIC)


MAXABS_SCALE_SQL = _scaled_sql(
    "max(abs(CAST({c} AS DOUBLE))) AS a_{c}",
    "CASE WHEN {c} IS NULL THEN NULL WHEN a_{c} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / a_{c} END AS {c}")


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vocabulary over tickets and new sales together."""
    return encoding.shared_vocabulary([tables.tickets(spark, data_dir),
                                       tables.read_table(spark, data_dir, "incoming_tickets")])


_BOTH = ("allv AS (SELECT " + ", ".join(CATEGORICAL) + " FROM tickets UNION ALL SELECT "
         + ", ".join(CATEGORICAL) + " FROM incoming_tickets)")
SHARED_VOCABULARY_SQL = f"WITH {_BOTH} {q.vocabulary('allv', 'index')}"


def embedding_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sales as the network reads them: 17 indices, 4 numerics."""
    vocab = shared_vocabulary(spark, data_dir).cache()
    coded = encoding.apply_vocabulary(tables.incoming(spark, data_dir), vocab, code="index")
    return encoding.embedding_inputs(coded)


EMBEDDING_INPUTS_SQL = f"""
WITH {_BOTH}, {q.DISTINCT_INCOMING}, voc AS ({q.vocabulary('allv', 'index')}),
coded AS ({_apply_vocab_sql('inc', 'voc', 'index')})
SELECT c.ticket_id, [{', '.join(f'c.{x}' for x in CATEGORICAL)}] AS cat_index,
       [{', '.join(f'CAST(i.{x} AS DOUBLE)' for x in NUMERIC)}] AS numeric
FROM coded c JOIN inc i USING (ticket_id)"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the ones in the wide indicator vector of each sale."""
    df = tables.distinct_rows(tables.tickets(spark, data_dir))
    vocab = encoding.label_encode(df).cache()
    sizes = encoding.code_counts(vocab)
    return encoding.one_hot_encode(encoding.apply_vocabulary(df, vocab, sizes=sizes), sizes)


def _one_hot_sql() -> str:
    sizes = ", ".join(f"(SELECT count(*) FROM voc WHERE feature = '{c}') AS m_{c}" for c in CATEGORICAL)
    offs = []
    for i, c in enumerate(CATEGORICAL):
        prev = " + ".join(f"m_{p}" for p in CATEGORICAL[:i]) or "0"
        offs.append(f"CAST({prev} + c.{c} AS INTEGER)")
    width = " + ".join(f"m_{c}" for c in CATEGORICAL)
    return f"""
WITH {q.DISTINCT_TICKETS}, voc AS ({q.vocabulary('tk')}), m AS (SELECT {sizes}),
coded AS ({_apply_vocab_sql('tk', 'voc', 'code')})
SELECT c.ticket_id, [{', '.join(offs)}] AS active, CAST({width} AS INTEGER) AS width FROM coded c, m"""


ONE_HOT_ENCODE_SQL = _one_hot_sql()


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and embedding width of each categorical."""
    return profile.category_profile(tables.distinct_rows(tables.tickets(spark, data_dir)))


CATEGORY_PROFILE_SQL = f"""
WITH {q.DISTINCT_TICKETS}
{' UNION ALL '.join(
    f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_null, "
    f"CAST(greatest(1, least(50, count(DISTINCT {c}) // 2)) AS INTEGER) AS embedding_width FROM tk"
    for c in CATEGORICAL)}"""


def category_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact profile, distinct counts by HyperLogLog++."""
    return profile.category_profile_approx(tables.distinct_rows(tables.tickets(spark, data_dir)))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile bins (at most 255) per numeric, missing bin -1."""
    return profile.quantile_bins(tables.labelled_tickets(spark, data_dir))


QUANTILE_BINS_SQL = f"""
WITH {q.LABELLED},
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM lab" for c in NUMERIC)}),
nn AS (SELECT * FROM v WHERE x IS NOT NULL),
r AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) AS rn,
             count(*) OVER (PARTITION BY feature) AS m FROM nn),
edges AS (SELECT DISTINCT r.feature, r.x AS upper FROM r JOIN range(1, 256) t(i) ON r.rn = (t.i * r.m + 254) // 255),
eb AS (SELECT feature, upper, CAST(row_number() OVER (PARTITION BY feature ORDER BY upper) - 1 AS INTEGER) AS bin
       FROM edges),
b AS (SELECT nn.feature, CAST((SELECT count(*) FROM eb WHERE eb.feature = nn.feature AND eb.upper < nn.x)
                              AS INTEGER) AS bin FROM nn)
SELECT eb.feature, eb.bin, eb.upper, count(*) AS n_rows FROM b JOIN eb USING (feature, bin)
GROUP BY eb.feature, eb.bin, eb.upper
UNION ALL
SELECT feature, CAST(-1 AS INTEGER), CAST(NULL AS DOUBLE), count(*) FROM v WHERE x IS NULL GROUP BY feature"""


def quantile_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bins with approximate edges and exact counts."""
    return profile.quantile_bins_approx(tables.labelled_tickets(spark, data_dir))


def ingest_export_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales from the raw export lines, written with the quarantine;
    a rerun commits a new version, so reading never sees doubles."""
    from rareclass.sources.export_lines import ingest
    from rareclass.sources.versioned import read_latest, write_version

    out = (out_dir or run_dir(spark, "ingest_export_lines")).rstrip("/")
    sales, quarantine = ingest(tables.read_table(spark, data_dir, "export_lines"))
    write_version(sales, f"{out}/sales")
    write_version(quarantine, f"{out}/quarantine")
    return read_latest(spark, f"{out}/sales")


def _ingest_sql() -> str:
    from rareclass.sources.export_lines import DOUBLE_FIELDS, FIELDS, HEADER, INTEGER_FIELDS, OUTPUT_COLUMNS

    def fld(i):
        raw = f"parts[{i + 1}]"
        return f"CASE WHEN {raw} IN ('NA', 'NaN', '') THEN NULL ELSE {raw} END"

    typed, bad = [], []
    for i, f in enumerate(FIELDS):
        v = fld(i)
        if f in INTEGER_FIELDS:
            t = {"bigint": "BIGINT", "int": "INTEGER"}[INTEGER_FIELDS[f]]
            typed.append(f"TRY_CAST({v} AS {t}) AS {f}")
            bad.append(f"({v} IS NOT NULL AND (TRY_CAST({v} AS {t}) IS NULL OR NOT regexp_full_match({v}, "
                       f"'[+-]?[0-9]+')))")
        elif f in DOUBLE_FIELDS:
            typed.append(f"TRY_CAST({v} AS DOUBLE) AS {f}")
            bad.append(f"({v} IS NOT NULL AND TRY_CAST({v} AS DOUBLE) IS NULL)")
        else:
            typed.append(f"{v} AS {f}")
    return f"""
WITH l AS (SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM export_lines),
b AS (SELECT *, string_split(t, ';') AS parts FROM l WHERE t <> '{HEADER}' AND t <> ''),
g AS (SELECT *, {', '.join(typed)} FROM b WHERE len(parts) = {len(FIELDS)} AND NOT ({' OR '.join(bad)})),
f AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY line_id) AS rn FROM g)
SELECT {', '.join(OUTPUT_COLUMNS)} FROM f WHERE rn = 1"""


INGEST_EXPORT_LINES_SQL = _ingest_sql()
