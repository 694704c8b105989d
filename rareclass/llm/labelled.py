"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Sample(NamedTuple):
    """``rows`` (``doc_id``, ``text``, ``y`` and ``draw``, a hash of the id) and how
    many labels of each class there are in all."""

    rows: DataFrame
    counts: dict[int, int]


def draw_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, seed: int) -> Sample:
    """At most ``max_rows`` documents of each class, chosen by a hash of the id.

    The ids are drawn from ``labels`` (``doc_id`` and a 0/1 ``label``) alone;
    only the texts of those few are then taken from ``docs``."""
    known = labels.where(F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("y"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")).distinct()
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    first, second = (known.where(F.col("y") == y).orderBy("draw", "doc_id").limit(max_rows) for y in (0, 1))
    return Sample(docs.select("doc_id", "text").join(F.broadcast(first.union(second)), "doc_id"), counts)
