"""Scoring rows with node-table models.

Small models compile to one nested ``CASE`` expression per tree, evaluated
inside whole-stage codegen next to the scan: no join, no Python.  Models too
large for an expression (codegen has method-size limits) are scored in Arrow
batches with ``mapInPandas``, the model shipped once per task as a broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rareclass.session import ship_package
from rareclass.sources.models import Node, TreeModel

# Above this many nodes and category values a model is scored in Arrow batches instead of a CASE.
EXPRESSION_SIZE_LIMIT = 4000


def _goes_left(n: Node) -> Column:
    if n.feature is None:
        # a split without a feature sees only missing values
        return F.lit(bool(n.missing_left))
    x = F.col(n.feature)
    if n.categories is not None:
        cond = x.cast("string").isin(list(n.categories)) if n.categories else F.lit(False)
    elif n.threshold is not None:
        cond = x.cast("double") <= F.lit(float(n.threshold))
    else:
        # a split with neither a threshold nor categories sends every value right
        cond = F.lit(False)
    return F.when(x.isNull(), F.lit(bool(n.missing_left))).otherwise(cond)


def tree_expression(tree: dict[int, Node], root: int = 0) -> Column:
    """Leaf value reached from ``root`` as a nested CASE expression; a
    branch to a node the tree does not hold gives no value."""
    if root is None or root not in tree:
        return F.lit(None).cast("double")
    n = tree[root]
    if n.is_leaf:
        return F.lit(float(n.value) if n.value is not None else None).cast("double")
    return F.when(_goes_left(n), tree_expression(tree, n.left)).otherwise(tree_expression(tree, n.right))


def leaf_expression(tree: dict[int, Node], root: int = 0) -> Column:
    """Leaf node id reached from ``root``."""
    if root is None or root not in tree:
        return F.lit(None).cast("int")
    n = tree[root]
    if n.is_leaf:
        return F.lit(int(n.node_id))
    return F.when(_goes_left(n), leaf_expression(tree, n.left)).otherwise(leaf_expression(tree, n.right))


def combine(kind: str, tree_values: Sequence[Column], bias: float = 0.0) -> Column:
    if kind == "tree":
        return tree_values[0]
    if kind == "forest":
        # mean over the trees that give a value (a leaf without a value is skipped)
        total, count = F.lit(0.0), F.lit(0)
        for v in tree_values:
            total = total + F.coalesce(v, F.lit(0.0))
            count = count + F.when(v.isNotNull(), 1).otherwise(0)
        return F.when(count > 0, total / count)
    if kind == "sum":
        total = tree_values[0]
        for v in tree_values[1:]:
            total = total + v
        return total
    if kind == "boost":
        margin = F.lit(float(bias))
        for v in tree_values:
            margin = margin + F.coalesce(v, F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    raise ValueError(f"unknown model kind {kind}")


def score_expression(model: TreeModel) -> Column:
    """Positive-class score of ``model`` as one column expression."""
    return combine(model.kind, [tree_expression(model.trees[t]) for t in sorted(model.trees)], model.bias)


def margin_expression(model: TreeModel) -> Column:
    """Raw boosted margin (bias plus leaf sums) of a boost model."""
    margin = F.lit(float(model.bias))
    for t in sorted(model.trees):
        margin = margin + tree_expression(model.trees[t])
    return margin


class _Features:
    """How a set of models reads its features: every category that a split names has a
    number, so that a split looks up numbers instead of comparing texts."""

    def __init__(self, models: Sequence[TreeModel]):
        self.numbers: dict[str, dict[str, int]] = {}
        self.ordered: set[str] = set()
        splits = [n for m in models for t in m.trees.values() for n in t.values() if not n.is_leaf and n.feature is not None]
        for n in splits:
            if n.categories is None:
                self.ordered.add(n.feature)
            else:
                known = self.numbers.setdefault(n.feature, {})
                for c in n.categories:
                    known.setdefault(str(c), len(known))
        self.left = {id(n): self._left(n) for n in splits if n.categories is not None}

    def _left(self, n: Node) -> np.ndarray:
        """Whether each category goes left; then any other value, and nulls."""
        known = self.numbers[n.feature]
        out = np.zeros(len(known) + 2, dtype=bool)
        out[[known[str(c)] for c in n.categories]] = True
        out[-1] = n.missing_left
        return out


class _Columns:
    """Columns of one batch, each converted once for all trees."""

    def __init__(self, columns: pd.DataFrame, features: _Features):
        self.columns, self.features, self.size, self.converted = columns, features, len(columns), {}

    def converted_to(self, kind: str, feature: str) -> np.ndarray:
        if (kind, feature) not in self.converted:
            if kind == "null":
                out = self.columns[feature].isna().to_numpy()
            elif kind == "category":
                known = self.features.numbers[feature]
                place, values = pd.factorize(self.columns[f"_category_{feature}"])
                # whole numbers arrive as floats when some are missing
                texts = [v if isinstance(v, str) else str(int(v)) for v in values]
                out = np.array([known.get(t, len(known)) for t in texts] + [len(known) + 1])[place]
            else:
                out = pd.to_numeric(self.columns[feature], errors="coerce").to_numpy(dtype=float, na_value=np.nan)
            self.converted[(kind, feature)] = out
        return self.converted[(kind, feature)]


def _walk_numpy(tree: dict[int, Node], cols: _Columns) -> np.ndarray:
    out = np.full(cols.size, np.nan)
    stack = [(0, np.arange(cols.size))]
    while stack:
        nid, rows = stack.pop()
        node = tree.get(nid)
        if node is None or not len(rows):
            continue
        if node.is_leaf:
            out[rows] = np.nan if node.value is None else node.value
            continue
        if node.feature is None:
            stack.append((node.left if node.missing_left else node.right, rows))
            continue
        if node.categories is not None:
            left = cols.features.left[id(node)][cols.converted_to("category", node.feature)[rows]]
        else:
            left = np.zeros(len(rows), dtype=bool)
            if node.threshold is not None:
                left = cols.converted_to("number", node.feature)[rows] <= node.threshold
            left = np.where(cols.converted_to("null", node.feature)[rows], node.missing_left, left)
        stack += [(node.left, rows[left]), (node.right, rows[~left])]
    return out


def score_batches(df: DataFrame, models: Sequence[TreeModel], keep: Sequence[str]) -> DataFrame:
    """Scores every model in Arrow batches: ``keep`` columns plus one
    ``score_<model>`` column per model."""
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(list(models))
    read = _Features(models)
    small = ("tinyint", "smallint", "int")
    texts = [(F.col(f) if df.schema[f].dataType.simpleString() in small else F.col(f).cast("string")).alias(f"_category_{f}")
             for f in sorted(read.numbers)]
    in_cols = [*dict.fromkeys([*keep, *sorted(read.ordered)]), *texts]
    schema = T.StructType([df.schema[c] for c in keep] +
                          [T.StructField(f"score_{m.name}", T.DoubleType()) for m in models])

    def run(batches):
        ms = bc.value
        features = _Features(ms)
        for pdf in batches:
            cols = _Columns(pdf, features)
            out = pdf[list(keep)].copy()
            for m in ms:
                vals = [_walk_numpy(m.trees[t], cols) for t in sorted(m.trees)]
                if m.kind == "tree":
                    s = vals[0]
                elif m.kind == "forest":
                    with np.errstate(all="ignore"):
                        s = np.nanmean(vals, axis=0)
                elif m.kind == "sum":
                    s = np.sum(vals, axis=0)
                else:
                    s = 1.0 / (1.0 + np.exp(-(m.bias + np.nansum(vals, axis=0))))
                out[f"score_{m.name}"] = s
            yield out

    return df.select(*in_cols).mapInPandas(run, schema)


def _expression_size(model: TreeModel) -> int:
    return sum(1 + len(n.categories or ()) for t in model.trees.values() for n in t.values())


def with_scores(df: DataFrame, models: Sequence[TreeModel], keep: Sequence[str],
                force_batches: bool = False) -> DataFrame:
    """``keep`` columns plus ``score_<model>`` per model, by expression when
    every model is small enough, otherwise in Arrow batches."""
    if not force_batches and all(_expression_size(m) <= EXPRESSION_SIZE_LIMIT for m in models):
        return df.select(*keep, *[score_expression(m).alias(f"score_{m.name}") for m in models])
    return score_batches(df, models, keep)


def long_scores(scored: DataFrame, models: Sequence[TreeModel], keep: Sequence[str]) -> DataFrame:
    """One row per (row, model) from the wide ``score_<model>`` columns."""
    pairs = [F.struct(F.lit(m.name).alias("model"), F.col(f"score_{m.name}").alias("score")) for m in models]
    return scored.select(*keep, F.inline(F.array(*pairs)))


def label_from_score(score, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(float(threshold)), 1).otherwise(0).cast("int")


def sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))
