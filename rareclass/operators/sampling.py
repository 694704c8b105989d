"""Splits and resampling with exact per-class counts.

All randomness comes from :func:`seeded_hash`, so every sample is the same on
every run with the same seed, whatever the partitioning.  Quotas are computed
from class counts on the driver (a handful of integers); which rows fill them
is decided by cut points in hash order (:mod:`rareclass.operators.ordering`),
so no class is ever sorted in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL
from rareclass.functions.hashing import hash_bucket, seeded_hash
from rareclass.operators.ordering import at_or_below, cut_values, monotone_bucket, running_totals, segment


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class, as a small dict on the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def leave_quota(counts: dict[int, int], share: float) -> dict[int, int]:
    """Rows per class that leave when ``ceil(share * n)`` rows are taken out.

    The staying class c keeps ``floor(stay * n_c / n)`` rows; leftover
    staying slots go to the classes with the largest fractional parts, the
    higher class first on a tie.  Exact rational arithmetic throughout.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    leave = math.ceil(Fraction(str(share)) * n)
    stay = n - leave
    exact = {c: Fraction(stay * m, n) for c, m in counts.items()}
    keep = {c: math.floor(v) for c, v in exact.items()}
    left = stay - sum(keep.values())
    for c in sorted(counts, key=lambda c: (exact[c] - keep[c], c), reverse=True)[:left]:
        keep[c] += 1
    return {c: counts[c] - keep[c] for c in counts}


def _order(seed, key: str) -> tuple[list[Column], Column]:
    h = seeded_hash(seed, key)
    return [h, F.col(key)], hash_bucket(h)


def _by_class(label: str, per_class: dict[int, Column], default: Column) -> Column:
    expr = None
    for c, e in per_class.items():
        expr = F.when(F.col(label) == c, e) if expr is None else expr.when(F.col(label) == c, e)
    return default if expr is None else expr.otherwise(default)


def stratified_split(df: DataFrame, label: str = LABEL, key: str = KEY, test_size: float = 0.3,
                     seed=15) -> DataFrame:
    """Adds ``split`` ('train' or 'test'): each class's test rows are its
    lowest ``seeded_hash(seed, key)`` rows (ties to the lower key), in the
    exact quotas of :func:`leave_quota`."""
    counts = class_counts(df, label)
    quota = leave_quota(counts, test_size)
    order, bucket = _order(seed, key)
    cuts = cut_values(df, order, bucket, {c: [q] for c, q in quota.items()}, group=F.col(label))
    is_test = _by_class(label, {c: at_or_below(order, cuts[c][0]) for c in counts}, F.lit(False))
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def three_way_split(df: DataFrame, label: str = LABEL, key: str = KEY, test_size: float = 0.2,
                    val_size: float = 0.1, seed=15) -> DataFrame:
    """Adds ``split`` ('train', 'validation', 'test'): a test share of all
    rows, then a validation share of the rest, both with exact quotas."""
    counts = class_counts(df, label)
    test = leave_quota(counts, test_size)
    rest = {c: counts[c] - test[c] for c in counts}
    val = leave_quota(rest, val_size)
    order, bucket = _order(seed, key)
    cuts = cut_values(df, order, bucket, {c: [test[c], test[c] + val[c]] for c in counts}, group=F.col(label))
    seg = _by_class(label, {c: segment(order, cuts[c]) for c in counts}, F.lit(2))
    return df.withColumn("split", F.element_at(F.array(F.lit("test"), F.lit("validation"), F.lit("train")),
                                               seg + 1))


def validation_holdout(df: DataFrame, key: str = KEY, fraction: float = 0.1, seed=15) -> DataFrame:
    """Adds ``part`` ('fit' or 'holdout'): ``m - floor((1 - fraction) m)``
    rows in hash order are held out, not stratified.  Apply it before any
    oversampling so no held-out row has a copy among the fitting rows."""
    m = df.count()
    hold = m - math.floor((1 - Fraction(str(fraction))) * m)
    order, bucket = _order(f"{seed}/holdout", key)
    cut = cut_values(df, order, bucket, {None: [hold]})[None][0]
    return df.withColumn("part", F.when(at_or_below(order, cut), "holdout").otherwise("fit"))


def stratified_kfold(df: DataFrame, label: str = LABEL, key: str = KEY, n_splits: int = 5, seed=15) -> DataFrame:
    """Adds ``fold`` (0 to n_splits - 1).

    Per-class fold sizes follow the rule "sort all labels, give position j
    to fold j mod n_splits"; within a class, rows fill the folds in hash
    order."""
    counts = class_counts(df, label)

    def upto(b: int, i: int) -> int:
        return max(0, (b - i + n_splits - 1) // n_splits)

    start = 0
    cuts_k: dict[int, list[int]] = {}
    for c in sorted(counts):
        a, b = start, start + counts[c]
        sizes = [upto(b, i) - upto(a, i) for i in range(n_splits)]
        cuts_k[c] = [sum(sizes[: i + 1]) for i in range(n_splits - 1)]
        start = b
    order, bucket = _order(f"{seed}/kfold", key)
    cuts = cut_values(df, order, bucket, cuts_k, group=F.col(label))
    fold = _by_class(label, {c: segment(order, cuts[c]) for c in counts}, F.lit(None))
    return df.withColumn("fold", fold.cast("int"))


def random_undersample(df: DataFrame, label: str = LABEL, key: str = KEY, majority: int = 0,
                       minority: int = 1, seed=0) -> DataFrame:
    """Keeps every minority row and ``min(n_major, n_minor)`` majority rows,
    drawn without replacement (lowest hash)."""
    counts = class_counts(df, label)
    keep = min(counts.get(majority, 0), counts.get(minority, 0))
    order, bucket = _order(f"{seed}/under", key)
    major = df.where(F.col(label) == majority)
    cut = cut_values(major, order, bucket, {None: [keep]})[None][0]
    return df.where((F.col(label) != majority) | at_or_below(order, cut))


def oversample_target(counts: dict[int, int], ratio: float = 0.4, majority: int = 0,
                      minority: int = 1) -> dict[int, int]:
    """Targets that bring the minority to ``ceil(ratio * n_majority)``."""
    return {majority: counts.get(majority, 0),
            minority: math.ceil(Fraction(str(ratio)) * counts.get(majority, 0))}


def oversample_draws(df: DataFrame, targets: dict[int, int], label: str = LABEL, key: str = KEY,
                     seed=0) -> DataFrame:
    """``(key, extra)``: how many extra copies each row gets.

    For a class with n_c rows and target T, the T - n_c draws are
    ``spark.range`` ids; draw i picks the row at hash-order position
    ``seeded_hash(seed:class, i) mod n_c``.  Draws are counted per position
    and joined to the positions, so no row list ever reaches the driver.
    A target below the class size is an error.
    """
    counts = class_counts(df, label)
    spark = df.sparkSession
    parts = []
    for c, target in targets.items():
        n_c = counts.get(c, 0)
        if target < n_c:
            raise ValueError(f"target {target} for class {c} is below its {n_c} rows")
        extra = target - n_c
        if extra == 0:
            continue
        if n_c == 0:
            raise ValueError(f"class {c} has no rows to copy")
        h = seeded_hash(seed, key)
        ranked = running_totals(
            df.where(F.col(label) == c).select(key, h.alias("_h")),
            ["_h", key], hash_bucket(F.col("_h")))
        draws = (
            spark.range(extra)
            .select(F.pmod(seeded_hash(f"{seed}:{c}", F.col("id")), F.lit(n_c)).alias("_pos"))
            .groupBy("_pos").agg(F.count(F.lit(1)).alias("extra"))
        )
        parts.append(ranked.join(draws, "_pos").select(key, "extra"))
    if not parts:
        return spark.createDataFrame([], f"{key} bigint, extra bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def random_oversample(df: DataFrame, targets: dict[int, int], label: str = LABEL, key: str = KEY,
                      seed=0) -> DataFrame:
    """Every row once with ``copy_id`` 0, plus drawn copies numbered 1, 2,
    ... per key, until each class has exactly its target."""
    extra = oversample_draws(df, targets, label, key, seed)
    copies = (
        df.join(extra, key)
        .withColumn("copy_id", F.explode(F.sequence(F.lit(1), F.col("extra").cast("int"))))
        .drop("extra")
    )
    return df.withColumn("copy_id", F.lit(0)).unionByName(copies)


def oversample_weights(df: DataFrame, targets: dict[int, int], label: str = LABEL, key: str = KEY,
                       seed=0, weight: str = "weight") -> DataFrame:
    """The same draws as :func:`random_oversample`, as a copy-count weight
    (1 + extra copies) instead of materialised rows."""
    extra = oversample_draws(df, targets, label, key, seed)
    return (df.join(extra, key, "left")
            .withColumn(weight, (F.lit(1) + F.coalesce(F.col("extra"), F.lit(0))).cast("double"))
            .drop("extra"))


def row_subsample(df: DataFrame, key: str = KEY, n_trees: int = 10, fraction: float = 0.5,
                  seed=42, key_type: str = "bigint") -> DataFrame:
    """Bootstrap draws per tree: ``(tree, key, weight)``.

    Each tree makes exactly ``round(fraction * n)`` draws with replacement;
    draw i of tree t picks position ``seeded_hash(seed:t, i) mod n`` of the
    rows in hash order.  Rows never drawn are absent."""
    ranked, draws = _tree_draws(df, key, n_trees, fraction, seed)
    if draws is None:
        return df.sparkSession.createDataFrame([], f"tree int, {key} {key_type}, weight int")
    counted = draws.groupBy("tree", "_pos").agg(F.count(F.lit(1)).cast("int").alias("weight"))
    return ranked.join(counted, "_pos").select("tree", key, "weight")


def trees_by_row(df: DataFrame, key: str = KEY, n_trees: int = 10, fraction: float = 0.5, seed=42) -> DataFrame:
    """The draws of :func:`row_subsample` as ``(key, trees)``: the trees that drew a
    row, each as often as it did.  Many trees cost one shuffle of their draws."""
    ranked, draws = _tree_draws(df, key, n_trees, fraction, seed)
    if draws is None:
        return ranked.select(key, F.array().cast("array<int>").alias("trees")).where("false")
    return ranked.join(draws.groupBy("_pos").agg(F.collect_list("tree").alias("trees")), "_pos").select(key, "trees")


def _tree_draws(df: DataFrame, key: str, n_trees: int, fraction: float, seed) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``df`` with their position ``_pos`` in hash order, and every draw ``(tree, _pos)``."""
    n = df.count()
    draws_per_tree = int(Fraction(str(fraction)) * n + Fraction(1, 2))
    h = seeded_hash(f"{seed}/rows", key)
    ranked = running_totals(df.select(key, h.alias("_h")), ["_h", key], hash_bucket(F.col("_h")))
    if n == 0 or draws_per_tree == 0:
        return ranked, None
    ids = df.sparkSession.range(n_trees * draws_per_tree)
    tree = (F.col("id") / F.lit(draws_per_tree)).cast("long").cast("int")
    return ranked, ids.select(tree.alias("tree"), F.pmod(seeded_hash(F.concat(F.lit(f"{seed}:"), tree.cast("string")), F.col("id")),
                                                         F.lit(n)).alias("_pos"))


def goss_sample(df: DataFrame, grad: str, key: str = KEY, top_rate: float = 0.8, other_rate: float = 0.2,
                seed=0) -> DataFrame:
    """Gradient-based one-side sampling: the ``floor(a n)`` rows with the
    largest ``|grad|`` (ties to the lower key) keep weight 1; ``floor(b n)``
    of the others, in hash order, get weight ``(1 - a) / b``."""
    n = df.count()
    a, b = Fraction(str(top_rate)), Fraction(str(other_rate))
    n_top, n_other = math.floor(a * n), math.floor(b * n)
    neg_abs = -F.abs(F.col(grad))
    top_order = [neg_abs, F.col(key)]
    top_cut = cut_values(df, top_order, monotone_bucket(neg_abs, 4096), {None: [n_top]})[None][0]
    is_top = at_or_below(top_order, top_cut)
    h = seeded_hash(f"{seed}/goss", key)
    rest_order = [h, F.col(key)]
    rest_cut = cut_values(df.where(~is_top), rest_order, hash_bucket(h), {None: [n_other]})[None][0]
    picked = ~is_top & at_or_below(rest_order, rest_cut)
    return (df.where(is_top | picked)
            .withColumn("weight", F.when(is_top, 1.0).otherwise(float((1 - a) / b) if b > 0 else 0.0)))
