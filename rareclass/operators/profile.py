"""Profiles of the features: distinct counts, class counts, quantile bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import CATEGORICAL, LABEL, NUMERIC
from rareclass.operators.encoding import long_values
from rareclass.operators.ordering import cut_values, monotone_bucket


def embedding_width(n_distinct) -> F.Column:
    """``max(1, min(50, n div 2))``: the embedding size given to a feature."""
    n = F.col(n_distinct) if isinstance(n_distinct, str) else n_distinct
    return F.greatest(F.lit(1), F.least(F.lit(50), F.floor(n / 2))).cast("int")


def category_profile(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """``(feature, n_distinct, n_null, embedding_width)``, exact.

    Two aggregations: per (feature, value) with map-side combine, so a hot
    value is pre-aggregated before the shuffle, then per feature."""
    per_value = long_values(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("feature").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
    ).withColumn("embedding_width", embedding_width("n_distinct"))


def category_profile_approx(df: DataFrame, cols: Sequence[str] = CATEGORICAL, rsd: float = 0.004) -> DataFrame:
    """As :func:`category_profile`, with HyperLogLog++ distinct counts
    (relative standard deviation ``rsd``) in one grouped pass: the sketch is
    merged map-side, so no value list is ever built; null counts stay exact."""
    return long_values(df, cols).groupBy("feature").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
    ).withColumn("embedding_width", embedding_width("n_distinct"))


def class_distribution(split_df: DataFrame, label: str = LABEL, by: str = "split",
                       groups: Sequence[str] = ("train", "test"), classes: Sequence[int] = (0, 1)) -> DataFrame:
    """``(split, label, n)`` for every split and class, zeros included."""
    counts = split_df.groupBy(by, label).agg(F.count(F.lit(1)).alias("n"))
    grid = split_df.sparkSession.createDataFrame([(g, c) for g in groups for c in classes],
                                                 f"{by} string, {label} int")
    return (grid.join(F.broadcast(counts), [by, label], "left")
            .select(by, label, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def resample_summary(before: DataFrame, after: DataFrame, label: str = LABEL) -> DataFrame:
    """``(label, n_before, n_after)`` per class plus a total row with a null label."""
    b = before.groupBy(label).agg(F.count(F.lit(1)).alias("n_before"))
    a = after.groupBy(label).agg(F.count(F.lit(1)).alias("n_after"))
    per = b.join(a, label, "full")
    tot = per.agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).select(
        F.lit(None).cast("int").alias(label), "n_before", "n_after")
    return per.select(F.col(label).cast("int"), "n_before", "n_after").unionByName(tot).select(
        label, F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"))


def _assign_bins(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """``(feature, bin, upper, n_rows)`` given ascending distinct edges."""
    structs = []
    for c, e in edges.items():
        x = F.col(c).cast("double")
        arr = F.array(*[F.lit(float(v)) for v in e]) if e else F.array().cast("array<double>")
        b = F.when(x.isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda v: v < x)))
        structs.append(F.struct(F.lit(c).alias("feature"), b.cast("int").alias("bin")))
    binned = df.select(F.inline(F.array(*structs)))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_rows"))
    uppers = df.sparkSession.createDataFrame(
        [(c, i, float(v)) for c, e in edges.items() for i, v in enumerate(e)] + [(c, -1, None) for c in edges],
        "feature string, bin int, upper double")
    return counts.join(F.broadcast(uppers), ["feature", "bin"]).select("feature", "bin", "upper", "n_rows")


def quantile_edges(df: DataFrame, cols: Sequence[str] = NUMERIC, max_bin: int = 255) -> dict[str, list[float]]:
    """Exact edges: e_i is the smallest value with at least ``i m / max_bin``
    values at or below it (i = 1..max_bin), deduplicated."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*structs))).where(F.col("value").isNotNull())
    m = {r["feature"]: r["m"] for r in long.groupBy("feature").agg(F.count(F.lit(1)).alias("m")).collect()}
    ks = {c: [(i * m.get(c, 0) + max_bin - 1) // max_bin for i in range(1, max_bin + 1)] for c in cols}
    cuts = cut_values(long, [F.col("value")], monotone_bucket(F.col("value"), 1024), ks, group=F.col("feature"))
    return {c: sorted({t[0] for t in cuts[c] if t is not None}) for c in cols}


def quantile_bins(df: DataFrame, cols: Sequence[str] = NUMERIC, max_bin: int = 255) -> DataFrame:
    """Exact quantile bins with a missing bin -1, ``(feature, bin, upper, n_rows)``."""
    return _assign_bins(df, quantile_edges(df, cols, max_bin))


def approx_quantile_edges(df: DataFrame, cols: Sequence[str] = NUMERIC, max_bin: int = 255,
                          accuracy: int = 20000) -> dict[str, list[float]]:
    """Edges from one ``percentile_approx`` pass (rank error about m / accuracy)."""
    probs = [i / max_bin for i in range(1, max_bin + 1)]
    r = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: sorted(set(r[c])) if r[c] else [] for c in cols}


def quantile_bins_approx(df: DataFrame, cols: Sequence[str] = NUMERIC, max_bin: int = 255,
                         accuracy: int = 20000) -> DataFrame:
    """Approximate edges, exact counts per returned bin."""
    return _assign_bins(df, approx_quantile_edges(df, cols, max_bin, accuracy))
