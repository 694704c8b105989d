"""Exact ranks, cut points and running sums without a single-task window.

A window partitioned by the class label alone would sort a whole class in one
task.  Instead, rows are first counted per (group, bucket), where the bucket
is a cheap monotone function of the sort key (the top bits of a hash, a
scaled score).  The per-bucket totals form a small table (groups x buckets)
that gives every bucket its offset; only rows inside one bucket are ever
sorted together.

* :func:`cut_values` finds the k-th smallest row of each group.  Only the few
  buckets that hold a cut are sorted; the rest of the data is read once for
  the counts.  Callers then classify rows with :func:`at_or_below`, a plain
  column expression, so the split itself needs no join.
* :func:`running_totals` gives every row its 0-based position and inclusive
  running sums within its group, for curves and draws by rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = "__all__"


def _order_aliases(n: int) -> list[str]:
    return [f"_o{i}" for i in range(n)]


def cut_values(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    ks: Mapping[object, Sequence[int]],
    group: Column | None = None,
) -> dict[object, list[tuple | None]]:
    """The k-th smallest order tuple (1-based) for each requested k.

    ``order`` is compared lexicographically, ascending; ``bucket`` must never
    decrease as the order tuple grows.  ``ks`` maps a group value (``None``
    when ``group`` is not given) to the ranks wanted.  A rank of 0 gives
    ``None`` (nothing is at or below it).  Only scalars leave the cluster.
    """
    names = _order_aliases(len(order))
    gcol = (group.cast("string") if group is not None else F.lit(_ALL)).alias("_g")
    rows = df.select(gcol, bucket.alias("_b"), *[c.alias(n) for n, c in zip(names, order)])
    counts = rows.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_hi", F.sum("_n").over(w)).withColumn("_lo", F.col("_hi") - F.col("_n"))

    by_text = {(_ALL if group is None else str(g)): g for g in ks}
    wanted = [
        (text, i, int(k))
        for text, g in by_text.items()
        for i, k in enumerate(ks[g])
        if k > 0
    ]
    result: dict[object, list[tuple | None]] = {g: [None] * len(kl) for g, kl in ks.items()}
    if not wanted:
        return result
    want = df.sparkSession.createDataFrame(wanted, "_g string, _i int, _k long")
    target = (
        counts.join(F.broadcast(want), "_g")
        .where((F.col("_k") > F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
        .select("_g", "_i", "_b", (F.col("_k") - F.col("_lo")).alias("_r"))
    ).persist()
    cand = rows.join(F.broadcast(target.select("_g", "_b").distinct()), ["_g", "_b"], "left_semi")
    wr = Window.partitionBy("_g", "_b").orderBy(*names)
    ranked = cand.withColumn("_rn", F.row_number().over(wr))
    picked = (
        ranked.join(F.broadcast(target), ["_g", "_b"])
        .where(F.col("_rn") == F.col("_r"))
        .select("_g", "_i", *names)
    )
    for r in picked.collect():
        result[by_text[r["_g"]]][r["_i"]] = tuple(r[n] for n in names)
    target.unpersist()
    return result


def at_or_below(order: Sequence[Column], cut: tuple | None) -> Column:
    """True where the row's order tuple is lexicographically <= ``cut``."""
    if cut is None:
        return F.lit(False)
    expr = None
    for c, v in reversed(list(zip(order, cut))):
        lit = F.lit(v)
        if expr is None:
            expr = c <= lit
        else:
            expr = (c < lit) | ((c == lit) & expr)
    return expr


def segment(order: Sequence[Column], cuts: Sequence[tuple | None]) -> Column:
    """Number of cuts strictly below the row: 0 for rows at or below the first."""
    expr = F.lit(0)
    for cut in cuts:
        expr = expr + F.when(at_or_below(order, cut), 0).otherwise(1)
    return expr


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    sums: Sequence[str] = (),
    group: str | None = None,
    position: str = "_pos",
) -> DataFrame:
    """Adds the 0-based ``position`` of each row in ``order`` within ``group``
    and inclusive running sums ``cum_<c>`` of the ``sums`` columns.

    Offsets per bucket come from a small table (groups x buckets) that is
    broadcast; the window then runs per (group, bucket).
    """
    gcols = [group] if group else []
    b = df.withColumn("_b", bucket)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_t_{c}") for c in sums]
    totals = b.groupBy(*gcols, "_b").agg(*aggs)
    wb = (Window.partitionBy(*gcols) if gcols else Window.partitionBy(F.lit(0))).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gcols, "_b",
        F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off__rows"),
        *[F.coalesce(F.sum(f"_t_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    joined = b.join(F.broadcast(offsets), [*gcols, "_b"])
    w = Window.partitionBy(*gcols, "_b").orderBy(*order)
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(position, F.col("_off__rows") + F.row_number().over(w) - 1)
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(wc))
    return out.drop("_b", "_off__rows", *[f"_off_{c}" for c in sums])


def monotone_bucket(x: Column, per_unit: int = 256) -> Column:
    """A bounded integer bucket that never decreases as the double ``x`` grows.

    ``sign(x) * log1p(|x|)`` squeezes any double into about [-710, 710]; the
    result times ``per_unit`` is floored, so there are at most a few hundred
    thousand buckets whatever the data.
    """
    s = F.signum(x) * F.log1p(F.abs(x))
    return F.floor(s * F.lit(float(per_unit))).cast("int")
