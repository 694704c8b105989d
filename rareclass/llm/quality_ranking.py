"""Text quality learnt from preferences between documents (Bradley-Terry).

A labelled good document is preferred to a labelled bad one.  The chance that
document a beats document b is the logistic function of the difference of
their scores, and a score is a weighted sum of text measures, so the weights
are those of a logistic regression on feature differences without intercept.
The share of bad documents among the labelled ones gives the quantile of the
scores that separates the two.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.llm.labelled import draw_labelled
from rareclass.llm.text_metrics import COUNTS, with_text_metrics
from rareclass.operators.ordering import cut_values, monotone_bucket

#: Score at which a document counts as good.
ACCEPT = 0.7

#: The column that :func:`measure_texts` adds.
MEASURES = "_measures"


class Ranking(NamedTuple):
    """Weights of the measures, the score that separates good from bad, and
    the spread of scores around it."""

    weights: list[float]
    cut: float
    spread: float


def measures() -> list[Column]:
    """Measures of the struct column ``COUNTS``, each in a bounded range."""
    m = lambda c: F.col(f"{COUNTS}.{c}").cast("double")
    share = lambda a, b, top: F.least(m(a) / F.greatest(m(b), F.lit(1.0)), F.lit(top)) / F.lit(top)
    return [
        share("n_symbols", "word_chars", 0.1), share("n_exclaims", "word_chars", 0.1), share("n_upper", "word_chars", 0.5),
        share("n_stop_words", "n_words", 0.2), share("n_repeat_words", "n_words", 0.5), share("n_dup_lines", "n_lines", 1.0),
        share("n_distinct", "n_words", 1.0), share("n_distinct", "n_words", 0.3), F.least(F.log1p(m("n_words")) / 4, F.lit(1.0)),
    ]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of their ``text`` as the column ``MEASURES``.

    Documents measured once can be learnt from and scored without their texts."""
    return with_text_metrics(docs, distinct=True).withColumn(MEASURES, F.array(*measures())).drop(COUNTS)


def _measured(docs: DataFrame) -> DataFrame:
    return docs if MEASURES in docs.columns else measure_texts(docs)


def fit_ranking(docs: DataFrame, labels: DataFrame | None = None, label: str = "quality", max_rows: int | None = None, rivals: int = 20,
                seed: int = 7) -> Ranking:
    """Learns a :class:`Ranking` from the texts of ``docs`` and the 0/1 ``label`` that
    ``labels`` (by default ``docs`` itself) gives for their ``doc_id``.

    All labelled documents take part, or with ``max_rows`` at most so many of each
    class, chosen by a hash of the id; every bad one meets ``rivals`` good ones.
    The share of bad ones is that of all labels.  With only one class there is no
    preference to learn, and every document gets score 0.5."""
    labels = docs if labels is None else labels
    if max_rows is None:
        known = labels.where(F.col(label).isin(0, 1)).select(
            "doc_id", F.col(label).cast("int").alias("y"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")).distinct()
        rows = _measured(docs).select("doc_id", MEASURES).join(known, "doc_id")
        counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    else:
        rows, counts = draw_labelled(docs, labels, label, max_rows, seed)
        rows = measure_texts(rows)
    rows = rows.select(F.col("y").alias("good"), "draw", F.col(MEASURES).alias("x")).persist()
    try:
        n = {r["good"]: r["n"] for r in rows.groupBy("good").agg(F.count("*").alias("n")).collect()}
        if len(n) < 2:
            return Ranking([0.0] * len(measures()), 0.0, 1.0)
        good = rows.where("good = 1").withColumn("place", F.expr(f"pmod(draw, {min(n[0], n[1])})"))
        bad = rows.where("good = 0").withColumn("place", F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(rivals)), lambda k: F.expr(f"pmod(xxhash64(draw, 1), {min(n[0], n[1])})") + k)))
        bad = bad.withColumn("place", F.expr(f"pmod(place, {min(n[0], n[1])})"))
        pairs = good.alias("g").join(bad.alias("b"), "place").select(
            F.zip_with("g.x", "b.x", lambda p, q: p - q).alias("d"), F.expr("pmod(xxhash64(g.draw, b.draw), 2)").alias("side"))
        pairs = pairs.select(array_to_vector(F.transform("d", lambda v: F.when(F.col("side") == 1, v).otherwise(-v))).alias("features"),
                             F.col("side").cast("double").alias("label"))
        model = LogisticRegression(fitIntercept=False, regParam=1e-3, standardization=False, maxIter=50).fit(pairs)
        weights = [float(w) for w in model.coefficients]
        scores = rows.select("good", _weighted(F.col("x"), weights).alias("score"))
        bad_middle, good_middle = (_quantile(scores.where(F.col("good") == k), n[k], 0.5) for k in (0, 1))
        share_bad = counts[0] / (counts[0] + counts[1])
        if max_rows is None:
            cut = _quantile(scores, n[0] + n[1], share_bad)
        else:
            # A sampled document stands for as many as its class has per sampled one.
            stands_for = F.when(F.col("good") == 1, max(1, round(1000 * counts[1] / n[1]))).otherwise(max(1, round(1000 * counts[0] / n[0])))
            cut = scores.select(F.percentile("score", share_bad, stands_for)).first()[0]
        return Ranking(weights, float(cut), max(1e-6, (good_middle - bad_middle) / 8))
    finally:
        rows.unpersist()


def _quantile(scores: DataFrame, n: int, share: float) -> float:
    """The exact ``share`` quantile of the ``n`` scores, between two neighbours in
    proportion.  Only scores near it are sorted."""
    at = share * (n - 1)
    low = math.floor(at)
    below, above = (row[0] for row in cut_values(scores, [F.col("score")], monotone_bucket(F.col("score"), 4096),
                                                 {None: [low + 1, min(low + 2, n)]})[None])
    return below + (at - low) * (above - below)


def _weighted(x: Column, weights: list[float]) -> Column:
    return sum((F.get(x, F.lit(i)) * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with ``score`` (0 to 1; ``ACCEPT`` at the learnt cut).  A null
    text scores as an empty one."""
    level = (_weighted(F.col(MEASURES), ranking.weights) - F.lit(ranking.cut)) / F.lit(ranking.spread)
    shift = math.log(ACCEPT / (1 - ACCEPT)) if any(ranking.weights) else 0.0
    return _measured(docs).withColumn("score", 1 / (1 + F.exp(-(level + F.lit(shift))))).drop(MEASURES)
