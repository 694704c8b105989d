"""Checking labelled sales before training.

Exact copies are collapsed, rows whose label is missing or not 0/1 are
quarantined with a reason, and the clean rows, the quarantine and the row
counts are written as versioned tables.  Values are never trimmed,
recased or filled: category text is kept exactly as entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL
from rareclass.sources.tables import distinct_rows
from rareclass.sources.versioned import read_latest, write_version


def split_valid(df: DataFrame, key: str = KEY, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: copies collapsed; quarantine carries ``reason``."""
    distinct = distinct_rows(df, key)
    reason = (F.when(F.col(label).isNull(), F.lit("missing label"))
              .when(~F.col(label).isin(0, 1), F.lit("label not 0 or 1")))
    tagged = distinct.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def validate(df: DataFrame, out_dir: str, key: str = KEY, label: str = LABEL) -> dict[str, DataFrame]:
    """Writes ``clean``, ``quarantine`` and ``counts`` under ``out_dir`` and
    returns them read back."""
    spark = df.sparkSession
    clean, quarantine = split_valid(df, key, label)
    base = out_dir.rstrip("/")
    write_version(clean, f"{base}/clean")
    write_version(quarantine, f"{base}/quarantine")
    clean_back = read_latest(spark, f"{base}/clean")
    quarantine_back = read_latest(spark, f"{base}/quarantine")
    stats = df.agg(F.count(F.lit(1)).alias("read"), F.count_distinct(key).alias("distinct")).collect()[0]
    n_q = quarantine_back.count()
    n_keep = clean_back.count()
    counts = spark.createDataFrame(
        [("rows_read", stats["read"]), ("copies_removed", stats["read"] - stats["distinct"]),
         ("quarantined", n_q), ("kept", n_keep)], "name string, n bigint")
    write_version(counts, f"{base}/counts")
    return {"clean": clean_back, "quarantine": quarantine_back, "counts": read_latest(spark, f"{base}/counts")}
