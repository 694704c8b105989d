"""Fitted tree models stored as node tables.

A node table has one row per node: ``(model, kind, tree_id, node_id,
left_id, right_id, feature, threshold, categories, missing_left, value,
n_rows, impurity, gain, bias)``.  At a split exactly one of ``threshold``
(a value ``<= threshold`` goes left) and ``categories`` (a value equal to one
element goes left) is set; ``missing_left`` sends nulls.  ``kind`` is
``tree`` (leaf value is the positive share), ``forest`` (mean of its trees),
``boost`` (logistic of ``bias`` plus the sum of leaf margins) or ``sum``
(the sum of leaf values, as a weighted vote whose weights are folded into
the leaves).

A model is a set of parameters, not data: its node rows are brought to the
driver only after their count is checked against :data:`MAX_MODEL_NODES`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_MODEL_NODES = 5_000_000

NODE_SCHEMA = (
    "node_uid bigint, model string, kind string, tree_id int, node_id int, left_id int, right_id int, "
    "feature string, threshold double, categories array<string>, missing_left boolean, value double, "
    "n_rows bigint, impurity double, gain double, bias double"
)


@dataclass
class Node:
    node_id: int
    left: int | None
    right: int | None
    feature: str | None
    threshold: float | None
    categories: list[str] | None
    missing_left: bool
    value: float | None
    n_rows: int | None = None
    impurity: float | None = None
    gain: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None


@dataclass
class TreeModel:
    """One model: its kind, bias and trees as ``{tree_id: {node_id: Node}}``."""

    name: str
    kind: str
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)
    bias: float = 0.0

    @property
    def n_nodes(self) -> int:
        return sum(len(t) for t in self.trees.values())

    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature})

    def to_rows(self) -> list[tuple]:
        rows = []
        for tid in sorted(self.trees):
            for nid in sorted(self.trees[tid]):
                n = self.trees[tid][nid]
                rows.append((None, self.name, self.kind, tid, nid, n.left, n.right, n.feature, n.threshold,
                             n.categories, n.missing_left if not n.is_leaf else None,
                             n.value if n.is_leaf else None, n.n_rows,
                             n.impurity, n.gain, self.bias if self.kind == "boost" else None))
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        df = spark.createDataFrame(self.to_rows(), NODE_SCHEMA)
        return df.withColumn("node_uid", F.monotonically_increasing_id())


def load_models(nodes: DataFrame, names: list[str] | None = None) -> dict[str, TreeModel]:
    """Node rows of the named models (all when ``None``) as :class:`TreeModel`."""
    if names is not None:
        nodes = nodes.where(F.col("model").isin(names))
    n = nodes.count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"{n} model nodes exceed the driver limit of {MAX_MODEL_NODES}")
    models: dict[str, TreeModel] = {}
    for r in nodes.collect():
        m = models.setdefault(r["model"], TreeModel(r["model"], r["kind"]))
        if r["bias"] is not None:
            m.bias = float(r["bias"])
        m.trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["node_id"], r["left_id"], r["right_id"], r["feature"], r["threshold"],
            list(r["categories"]) if r["categories"] is not None else None,
            bool(r["missing_left"]), r["value"], r["n_rows"], r["impurity"], r["gain"])
    return models


def read_models(spark: SparkSession, path: str, names: list[str] | None = None) -> dict[str, TreeModel]:
    return load_models(spark.read.parquet(path), names)
