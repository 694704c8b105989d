"""How far the values of new rows are from those of old ones, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.operators.ordering import monotone_bucket, running_totals


def _value_counts(old: DataFrame, new: DataFrame, cols: Sequence[str], kind: str) -> DataFrame:
    """``(feature, value, old, new)``: rows with each value in both tables."""
    both = old.select(*cols, F.lit(1).alias("_old")).unionByName(new.select(*cols, F.lit(0).alias("_old")))
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in cols]))
    return both.select("_old", values).groupBy("feature", "value").agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new"))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def feature_drift(old: DataFrame, new: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """One row per feature: ``null_old``, ``null_new``, ``unseen`` and ``distance``.

    The distance of categories is half the sum of the differences between the
    shares of each value (nulls are a value).  That of numbers is the largest
    difference between the shares of values up to some x.  Both are 0 for equal
    distributions and 1 for ones without a common value, and do not depend on
    which table is the old one.  Values are counted first, so running sums take a
    row per distinct value.  What an empty table leaves undefined is null."""
    null = F.col("value").isNull()
    sums = [F.sum("old").alias("all_old"), F.sum("new").alias("all_new"), F.coalesce(F.sum(F.when(null, F.col("old"))), F.lit(0)).alias("no_old"),
            F.coalesce(F.sum(F.when(null, F.col("new"))), F.lit(0)).alias("no_new")]
    nulls = lambda: (_share(F.col("no_old"), F.col("all_old")).alias("null_old"), _share(F.col("no_new"), F.col("all_new")).alias("null_new"))

    words = _value_counts(old, new, categorical, "string")
    totals = words.groupBy("feature").agg(*sums, F.sum(F.when(~null & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("fresh"))
    apart = F.sum(F.abs(_share(F.col("old"), F.col("all_old")) - _share(F.col("new"), F.col("all_new")))) / 2
    of_words = words.join(F.broadcast(totals), "feature").groupBy("feature", "all_old", "all_new", "no_old", "no_new", "fresh").agg(apart.alias("distance"))

    numbers = _value_counts(old, new, numeric, "double")
    ranked = running_totals(numbers.where(~null), ["value"], monotone_bucket(F.col("value")), ["old", "new"], group="feature")
    known = numbers.groupBy("feature").agg(*sums)
    gap = F.max(F.abs(_share(F.col("cum_old"), F.col("all_old") - F.col("no_old")) - _share(F.col("cum_new"), F.col("all_new") - F.col("no_new"))))
    gaps = ranked.join(F.broadcast(known), "feature").groupBy("feature").agg(gap.alias("distance"))

    found = of_words.select("feature", *nulls(), _share(F.col("fresh"), F.col("all_new")).alias("unseen"), "distance").union(
        known.join(gaps, "feature", "left").select("feature", *nulls(), F.lit(None).cast("double"), "distance"))
    every = old.sparkSession.createDataFrame([(c,) for c in (*categorical, *numeric)], "feature string")
    return every.join(F.broadcast(found), "feature", "left")
