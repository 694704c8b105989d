"""Preparing training rows and the saved scoring pipeline.

:func:`prepare` is the shared front of every training job: a stratified
split, a vocabulary and a scaler fitted on training rows only, and the
training fraud rows oversampled (as a copy-count weight, so copies are never
materialised for the learners).  :class:`ScoringPipeline` bundles the
vocabulary, the scaler and the node-table models; it is saved as Parquet
tables and scores raw rows after loading without refitting anything.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import CATEGORICAL, FEATURES, KEY, LABEL, NUMERIC
from rareclass.operators import encoding, sampling, scoring
from rareclass.operators.scaling import MaxAbsScaler, StandardScaler
from rareclass.session import cut_lineage
from rareclass.sources.models import NODE_SCHEMA, TreeModel, load_models


@dataclass
class PreparedSet:
    rows: DataFrame
    vocab: DataFrame
    sizes: dict[str, int]
    scaler: StandardScaler | MaxAbsScaler
    counts: dict[str, int] = field(default_factory=dict)

    def part(self, split: str) -> DataFrame:
        return self.rows.where(F.col("split") == split)


def prepare(lab: DataFrame, scaler: str = "standard", three_way: bool = False, ratio: float = 0.4,
            split_seed=15, oversample_seed=0, key: str = KEY, label: str = LABEL) -> PreparedSet:
    """Split, encode and scale (fitted on train), weight train copies."""
    lab = lab.persist(StorageLevel.MEMORY_AND_DISK)
    if three_way:
        sp = sampling.three_way_split(lab, label, key, seed=split_seed)
    else:
        sp = sampling.stratified_split(lab, label, key, seed=split_seed)
    sp = sp.persist(StorageLevel.MEMORY_AND_DISK)
    train = sp.where(F.col("split") == "train")
    vocab = encoding.label_encode(train).persist()
    sizes = encoding.code_counts(vocab)
    sc = StandardScaler.fit(train) if scaler == "standard" else MaxAbsScaler.fit(train)
    per = {(r["split"], r[label]): r["count"] for r in sp.groupBy("split", label).count().collect()}
    train_counts = {c: per.get(("train", c), 0) for c in (0, 1)}
    targets = sampling.oversample_target(train_counts, ratio)
    extra = sampling.oversample_draws(train.select(key, label), targets, label, key, oversample_seed)
    coded = sc.transform(encoding.apply_vocabulary(sp, vocab, sizes=sizes))
    rows = (coded.join(extra, key, "left")
            .withColumn("_w", F.when(F.col("split") == "train", F.lit(1.0) + F.coalesce(F.col("extra"), F.lit(0)))
                        .otherwise(F.lit(1.0)))
            .select(key, "split", label, *CATEGORICAL, *NUMERIC, "_w"))
    rows = cut_lineage(rows)
    out_counts = {"n_train_0": targets[0], "n_train_1": targets[1]}
    for s in ("test", "validation"):
        for c in (0, 1):
            out_counts[f"n_{s}_{c}"] = per.get((s, c), 0)
    return PreparedSet(rows, vocab, sizes, sc, out_counts)


def with_copies(rows: DataFrame) -> DataFrame:
    """Materialises the copy weight as rows numbered by ``copy_id``."""
    return rows.withColumn("copy_id", F.explode(F.sequence(F.lit(0), F.col("_w").cast("int") - 1))).drop("_w")


@dataclass
class ScoringPipeline:
    """Vocabulary + scaler + models: scores raw sales rows."""

    vocab: DataFrame
    sizes: dict[str, int]
    scaler: StandardScaler | MaxAbsScaler
    models: list[TreeModel]
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))

    def prepare(self, raw: DataFrame) -> DataFrame:
        return self.scaler.transform(encoding.apply_vocabulary(raw, self.vocab, self.categorical, sizes=self.sizes))

    def transform(self, raw: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
        return scoring.with_scores(self.prepare(raw), self.models, list(keep))

    def save(self, path: str) -> None:
        spark = self.vocab.sparkSession
        base = path.rstrip("/")
        self.vocab.write.mode("errorifexists").parquet(f"{base}/vocabulary")
        rows = self.scaler.to_rows()
        spark.createDataFrame(rows, "kind string, feature string, center double, scale double") \
            .write.mode("errorifexists").parquet(f"{base}/scaler")
        nodes = None
        for m in self.models:
            f = m.to_frame(spark)
            nodes = f if nodes is None else nodes.unionByName(f)
        nodes.write.mode("errorifexists").parquet(f"{base}/models")
        meta = {"sizes": self.sizes, "categorical": self.categorical, "numeric": self.numeric,
                "models": [m.name for m in self.models]}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists") \
            .parquet(f"{base}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringPipeline":
        base = path.rstrip("/")
        meta = json.loads(spark.read.parquet(f"{base}/meta").collect()[0]["meta"])
        vocab = spark.read.parquet(f"{base}/vocabulary")
        rows = spark.read.parquet(f"{base}/scaler").collect()
        kind = rows[0]["kind"] if rows else "standard"
        if kind == "standard":
            sc = StandardScaler({r["feature"]: r["center"] for r in rows}, {r["feature"]: r["scale"] for r in rows})
        else:
            sc = MaxAbsScaler({r["feature"]: r["scale"] for r in rows})
        found = load_models(spark.read.schema(NODE_SCHEMA).parquet(f"{base}/models"))
        return cls(vocab, meta["sizes"], sc, [found[n] for n in meta["models"]], meta["categorical"],
                   meta["numeric"])


__all__ = ["prepare", "with_copies", "PreparedSet", "ScoringPipeline", "FEATURES"]
