"""Reading the sales tables and the standard row selections of every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Exact copies counted once.

    Rows that share the key are copies of one sale, so one row per key is
    kept.  Rows are dealt by key first: few have a copy, so combining them
    before would only sort every whole input split in memory.
    """
    return df.repartition(key).dropDuplicates([key])


def labelled_rows(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Exact copies once, rows without a label left out."""
    return distinct_rows(df.where(F.col(label).isNotNull()), key)


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def labelled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(tickets(spark, data_dir))


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "incoming_tickets"))
