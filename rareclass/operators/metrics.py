"""Evaluation of scored rows: confusion counts, rates, curves and AUC.

Rates come from one aggregate pass (``count_if`` per cell).  Curves group
rows by distinct score first, then take running sums with
:func:`running_totals`, so the curve of a billion rows with a million
distinct scores is still sorted bucket by bucket, never in one task.
Percent rates (accuracy, precision, recall, specificity, F1) are in 0..100;
a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.ratios import null_ratio, safe_ratio
from rareclass.operators.ordering import monotone_bucket, running_totals

_CELLS = [("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1)]


def confusion_counts(df: DataFrame, label: str = "fraud", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """One row (per ``by`` group) with ``tn, fp, fn, tp`` as bigint."""
    aggs = [F.count_if((F.col(label) == a) & (F.col(prediction) == p)).cast("bigint").alias(n)
            for n, a, p in _CELLS]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rate_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> list[Column]:
    tn, fp, fn, tp = (F.col(c) for c in (tn, fp, fn, tp))
    return [
        safe_ratio(tp + tn, tp + tn + fp + fn, 100).alias("accuracy"),
        safe_ratio(tp, tp + fp, 100).alias("precision"),
        safe_ratio(tp, tp + fn, 100).alias("recall"),
        safe_ratio(tn, tn + fp, 100).alias("specificity"),
        safe_ratio(tp * 2, tp * 2 + fp + fn, 100).alias("f1"),
    ]


def binary_metrics(df: DataFrame, label: str = "fraud", prediction: str = "prediction",
                   by: Sequence[str] = ()) -> DataFrame:
    """Counts and the five percent rates in one pass."""
    c = confusion_counts(df, label, prediction, by)
    return c.select(*by, "tn", "fp", "fn", "tp", *rate_columns())


def confusion_matrix(df: DataFrame, label: str = "fraud", prediction: str = "prediction",
                     by: Sequence[str] = ()) -> DataFrame:
    """``(by..., label, prediction, n)``: all four cells, zeros included."""
    c = confusion_counts(df, label, prediction, by)
    cells = [F.struct(F.lit(a).cast("int").alias(label), F.lit(p).cast("int").alias(prediction),
                      F.col(n).alias("n")) for n, a, p in _CELLS]
    return c.select(*by, F.inline(F.array(*cells)))


def classification_report(df: DataFrame, label: str = "fraud", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 (0..1) and support, then accuracy,
    macro and weighted averages, from one aggregate pass."""
    c = confusion_counts(df, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(tp * 2, tp * 2 + fp + fn)
    f1_0 = safe_ratio(tn * 2, tn * 2 + fn + fp)
    s0, s1 = tn + fp, fn + tp
    acc = safe_ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    ]
    return c.select(F.inline(F.array(*rows)))


def _score_groups(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"))


def _descending(df: DataFrame, label: str, score: str) -> DataFrame:
    """Distinct scores, highest first, with counts at or above each score."""
    g = _score_groups(df, label, score).withColumn("_neg_s", -F.col("s"))
    return running_totals(g, ["_neg_s"], monotone_bucket(F.col("_neg_s"), 4096), ["pos", "neg"])


def _class_totals(df: DataFrame, label: str):
    r = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).collect()[0]
    return int(r["p"]), int(r["n"])


def roc_curve(df: DataFrame, label: str = "fraud", score: str = "score", drop_intermediate: bool = True
              ) -> DataFrame:
    """``(threshold, fpr, tpr)``: one point per distinct score (ties form one
    point), descending, then a first point at +Infinity.  With
    ``drop_intermediate`` a point whose steps in and out are equal is dropped
    (except the first and last).  No rows when a class is empty."""
    spark = df.sparkSession
    P, N = _class_totals(df, label)
    schema = "threshold double, fpr double, tpr double"
    if P == 0 or N == 0:
        return spark.createDataFrame([], schema)
    pts = _descending(df, label, score)
    last = pts.agg(F.max("_pos")).collect()[0][0]
    if drop_intermediate:
        nxt = pts.select((F.col("_pos") - 1).alias("_pos"), F.col("pos").alias("pos_next"),
                         F.col("neg").alias("neg_next"))
        pts = pts.join(nxt, "_pos", "left").where(
            (F.col("_pos") == 0) | (F.col("_pos") == last) |
            (F.col("pos") != F.col("pos_next")) | (F.col("neg") != F.col("neg_next")))
    curve = pts.select(F.col("s").cast("double").alias("threshold"),
                       (F.col("cum_neg") / F.lit(float(N))).alias("fpr"),
                       (F.col("cum_pos") / F.lit(float(P))).alias("tpr"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], schema)
    return start.unionByName(curve)


def roc_auc(df: DataFrame, label: str = "fraud", score: str = "score") -> DataFrame:
    """Exact trapezoid AUC with ties counting one half: ``(auc, n_pos, n_neg)``;
    null when a class is empty."""
    g = _score_groups(df, label, score)
    ranked = running_totals(g, ["s"], monotone_bucket(F.col("s"), 4096), ["pos"])
    agg = ranked.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5))).alias("above"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return _auc_row(agg)


def roc_auc_by(df: DataFrame, by: str, label: str = "fraud", score: str = "score") -> DataFrame:
    """:func:`roc_auc` of every group of rows: ``(by, auc, n_pos, n_neg)``."""
    g = df.groupBy(by, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"), F.count_if(F.col(label) != 1).cast("bigint").alias("neg"))
    ranked = running_totals(g, ["s"], monotone_bucket(F.col("s"), 4096), ["pos"], group=by)
    agg = ranked.groupBy(by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5))).alias("above"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return _auc_row(agg, by)


def _auc_row(agg: DataFrame, *by: str) -> DataFrame:
    # ``above`` sums, per negative, the positives scored below it plus half the ties;
    # the AUC counts pairs the other way round, so it is 1 - above / (P N).
    pn = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when(pn > 0, F.lit(1.0) - F.col("above") / pn)
    return agg.select(*by, auc.alias("auc"), F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"))


def roc_auc_approx(df: DataFrame, label: str = "fraud", score: str = "score", bins: int = 1 << 16) -> DataFrame:
    """AUC from a fixed histogram of ``bins`` equal-width score bins on [0, 1]:
    one aggregate pass, then a sort of at most ``bins`` rows.  Scores that
    share a bin count as ties, the only source of error."""
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(float(bins))), F.lit(0)), F.lit(bins)).cast("int")
    g = df.groupBy(b.alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"))
    ranked = running_totals(g, ["s"], (F.col("s") / F.lit(64)).cast("int"), ["pos"])
    agg = ranked.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") * F.lit(0.5))).alias("above"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return _auc_row(agg)


def pr_curve(df: DataFrame, label: str = "fraud", score: str = "score") -> DataFrame:
    """``(threshold, precision, recall)`` per distinct score, plus an end
    row with a null threshold, precision 1 and recall 0."""
    spark = df.sparkSession
    P, _ = _class_totals(df, label)
    pts = _descending(df, label, score)
    curve = pts.select(
        F.col("s").cast("double").alias("threshold"),
        null_ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        (F.col("cum_pos") / F.lit(float(P)) if P else F.lit(0.0)).alias("recall"))
    end = spark.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(end)


def compare_models(df: DataFrame, prediction_cols: dict[str, str], label: str = "fraud") -> DataFrame:
    """``(model, label, prediction, n)``: the confusion matrix of each model
    on the same rows, from one pass."""
    aggs = []
    for m, col in prediction_cols.items():
        for n, a, p in _CELLS:
            aggs.append(F.count_if((F.col(label) == a) & (F.col(col) == p)).cast("bigint").alias(f"{m}__{n}"))
    c = df.agg(*aggs)
    cells = [F.struct(F.lit(m).alias("model"), F.lit(a).cast("int").alias(label),
                      F.lit(p).cast("int").alias("prediction"), F.col(f"{m}__{n}").alias("n"))
             for m in prediction_cols for n, a, p in _CELLS]
    return c.select(F.inline(F.array(*cells)))


def accuracy_by(df: DataFrame, by: str, label: str = "fraud", prediction: str = "prediction") -> DataFrame:
    """``(by, n, accuracy)`` with accuracy in percent."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        safe_ratio(F.count_if(F.col(label) == F.col(prediction)), F.count(F.lit(1)), 100).alias("accuracy"))


def best_by(df: DataFrame, metric: str, name: str) -> DataFrame:
    """Adds ``is_best``: true on the single row with the highest ``metric``,
    ties to the name first in code-point order.  Meant for small tables of
    models or trials."""
    top = df.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc()).select(name).limit(1)
    return df.join(top.withColumn("is_best", F.lit(True)), name, "left").withColumn(
        "is_best", F.coalesce(F.col("is_best"), F.lit(False)))
