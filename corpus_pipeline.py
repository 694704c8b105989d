"""Turns raw documents into a training mix, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``; the last adds how the kept
documents are drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm import decontamination, near_duplicates, quality_rules, secret_scan, source_mixing
from rareclass.session import run_dir


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, out of the way of those that an operator adds."""
    return F.struct(*_columns(docs)).alias("_row")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that pass all quality rules."""
    judged = quality_rules.judge_quality(docs.select("text", _row(docs)))
    return judged.where("quality.kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    groups = near_duplicates.near_duplicate_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that hold no item of the benchmark."""
    work = run_dir(spark, "benchmark_leaks")
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    decontamination.find_test_items(docs, items).select("doc_id").distinct().write.parquet(work)
    return docs.join(spark.read.parquet(work), "doc_id", "left_anti").select(*_columns(docs))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, with credentials in their texts masked."""
    forest = secret_scan.fit_secret_forest(secret_scan.labelled_findings(spark))
    found = secret_scan.scan_secrets(docs.select("text", _row(docs)), forest)
    masked = found.select("_row", secret_scan.mask_secrets(F.col("text"), F.col("secrets")).alias("text"))
    n_chars = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("_row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return masked.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws the documents so that small sources count for more than their share."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", mask_credentials),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    work = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
