"""Fitted Spark ML trees as column expressions or plain functions, so that they
score values inside arrays and rows without another pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """``low`` where the feature is at most ``threshold``, else ``high``; both
    are splits or the share of positive training rows."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


def tree_of(model) -> Split | float:
    """The nodes of a binary ``DecisionTreeClassificationModel``."""
    def node(n) -> Split | float:
        if not n.subtreeDepth():
            counts = list(n.impurityStats().stats())
            return counts[1] / sum(counts) if len(counts) > 1 else 0.0
        return Split(n.split().featureIndex(), n.split().threshold(), node(n.leftChild()), node(n.rightChild()))
    return node(model._java_obj.rootNode())


def tree_column(node: Split | float, feature: Callable[[int], Column]) -> Column:
    if not isinstance(node, Split):
        return F.lit(float(node))
    return F.when(feature(node.feature) <= node.threshold, tree_column(node.low, feature)).otherwise(
        tree_column(node.high, feature))


def tree_value(node: Split | float, features: Sequence[float]) -> float:
    while isinstance(node, Split):
        node = node.low if features[node.feature] <= node.threshold else node.high
    return node
