"""Mixes document sources to target weights.

A source with share ``p`` of all words gets the weight ``p ** a``, normalised.
``a = 1`` keeps the natural shares and ``a = 0`` makes all sources equal.  The
exponent is the lowest at which no source is repeated more than allowed and
the entropy of the weights is at most the target.

The weights become documents in blocks: a block is one permutation of a whole
source, and the last block of a source stops where its budget of words ends.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rareclass.llm.text_metrics import words_of
from rareclass.session import run_dir

BUCKETS = 1024
_STEPS = 32


class Exponent(NamedTuple):
    value: float
    entropy: float
    repeats: float


def fit_exponent(totals: DataFrame, max_repeats: float | None, target_entropy: float | None) -> Exponent:
    """The lowest exponent from 0 to 1 that meets the limits.

    ``totals`` has ``words`` per source and may have any number of rows: each
    pass measures ``_STEPS`` exponents at once in Spark and keeps the interval
    that holds the answer.  Both measures fall as the exponent grows."""
    sizes = totals.where("words > 0").select(F.log("words").alias("l"))
    top, low = sizes.select(F.max("l"), F.min("l")).first()
    if top is None:
        return Exponent(1.0, 0.0, 1.0)

    def measured(a: float, b: float) -> list[Exponent]:
        exponent = F.lit(a) + F.lit((b - a) / _STEPS) * F.col("step")
        power = (F.col("l") - top) * exponent
        rows = sizes.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(_STEPS)))).groupBy("step").agg(
            F.sum(F.exp(power)).alias("total"), F.sum(F.exp(power) * power).alias("weighted")).orderBy("step").collect()
        return [Exponent(x := a + (b - a) * r["step"] / _STEPS, math.log(r["total"]) - r["weighted"] / r["total"],
                         math.exp((top - low) * (1 - x))) for r in rows]

    def fits(e: Exponent) -> bool:
        return (max_repeats is None or e.repeats <= max_repeats * (1 + 1e-9)) and (
            target_entropy is None or e.entropy <= target_entropy + 1e-9)

    a, b = 0.0, 1.0
    for _ in range(4):
        tried = measured(a, b)
        first = next((i for i, e in enumerate(tried) if fits(e)), _STEPS)
        best = tried[first]
        if first == 0 or best.value == a:
            break
        a, b = tried[first - 1].value, best.value
    return best


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget_words: int | None = None, seed: int = 7) -> DataFrame:
    """One row per drawn copy of a document: all columns of ``docs`` (which
    needs ``doc_id``, ``text`` and ``source``), ``block`` (how often its source
    came before) and ``place`` (0 to 1; sorting by it mixes the sources at
    their weights throughout).

    Without ``budget_words`` the budget is the least that uses every document
    once.  A null source counts as one source.  Sources without any word are
    drawn once.  Columns named ``block`` or ``place`` are replaced."""
    spark = docs.sparkSession
    work = run_dir(spark, "mix_sources")
    draw = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.pmod(F.shiftrightunsigned(draw, 40), F.lit(BUCKETS)).cast("int")
    n_words = F.size(words_of(F.coalesce("text", F.lit("")))).cast("long")
    docs.select("source", bucket.alias("bucket"), n_words.alias("words")).groupBy("source", "bucket").agg(
        F.sum("words").alias("words")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("words").alias("total"))
    power = fit_exponent(totals.select(F.col("total").alias("words")), max_repeats, target_entropy).value
    share = F.pow(F.greatest("total", F.lit(1)).cast("double"), F.lit(power - 1))
    if budget_words is None:
        scale = totals.where("total > 0").select(F.min(share)).first()[0] or 1.0
        rounds = share / F.lit(scale)
    else:
        whole = totals.where("total > 0").select(F.sum(share * F.col("total"))).first()[0] or 1.0
        rounds = share * F.lit(budget_words / whole)
    plan = totals.select("source", F.when(F.col("total") > 0, F.round(rounds, 9)).otherwise(1.0).alias("rounds"), "total")
    plan = plan.withColumn("full", F.floor("rounds").cast("int")).withColumn(
        "rest", F.round((F.col("rounds") - F.col("full")) * F.col("total")).cast("long"))

    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    ends = sizes.select(F.col("source").alias("of"), "bucket", "words", upto.alias("upto"))
    met = plan.join(ends, F.expr("source <=> of and upto >= rest"), "left").groupBy("source", "rounds", "full", "rest")
    plan = met.agg(F.min(F.struct("bucket", "upto", "words")).alias("cut")).select(
        F.col("source").alias("_source"), "rounds", "full", F.coalesce("cut.bucket", F.lit(BUCKETS)).alias("cut_bucket"),
        (F.col("rest") - F.col("cut.upto") + F.col("cut.words")).alias("left_words"))
    plan.write.parquet(f"{work}/plan")

    # The given columns travel as one, whatever their names.
    columns = [c for c in docs.columns if c not in ("block", "place")]
    rows = docs.select("doc_id", F.col("source").alias("_of"), n_words.alias("_words"), bucket.alias("_bucket"), draw.alias("_draw"),
                       F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")).join(
        spark.read.parquet(f"{work}/plan"), F.expr("_of <=> _source"))
    inner = rows.where("_bucket != cut_bucket").withColumn("more", F.col("_bucket") < F.col("cut_bucket"))
    before = F.sum("_words").over(Window.partitionBy("_source", "_bucket").orderBy("_draw", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("_words")
    edge = rows.where("_bucket = cut_bucket").withColumn("more", before < F.col("left_words"))
    times = F.col("full") + F.coalesce("more", F.lit(False)).cast("int")
    blocks = F.when(times > 0, F.sequence(F.lit(0), times - 1))
    drawn = inner.union(edge).withColumn("block", F.explode(blocks))
    width = F.least(F.col("rounds") - F.col("block"), F.lit(1.0))
    return drawn.select(*[F.col(f"_row.`{c}`") for c in columns], "block", ((F.col("block") + _fraction(seed) * width) / F.col("rounds")).alias("place"))


def _fraction(seed: int) -> Column:
    """A number from 0 to 1 that orders the documents of one block."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "block", F.lit(seed)), 11) / F.lit(float(1 << 53))
