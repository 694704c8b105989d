"""Append-only versioned tables: a rerun replaces, nothing is deleted.

Each write lands in its own ``_attempt=<id>`` partition and is committed
by a marker row under ``<path>/_commits`` written only after the data.  A
reader keeps, per key (for example a run id), the latest committed attempt.
A job stopped mid-write leaves an uncommitted attempt that readers ignore,
and a rerun simply commits a newer attempt, so results are never doubled.
Spark skips folders whose names start with ``_`` when listing the data, so
the markers never mix with the rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, keys: dict[str, object] | None = None) -> str:
    """Writes ``df`` as a new attempt of the rows identified by ``keys``
    (constant partition columns such as a run id) and commits it."""
    spark = df.sparkSession
    keys = keys or {}
    attempt = new_attempt()
    out = df
    for k, v in keys.items():
        out = out.withColumn(k, F.lit(v))
    out = out.withColumn("_attempt", F.lit(attempt))
    out.write.mode("append").partitionBy(*keys, "_attempt").parquet(path)
    # the schema travels with the marker so that an empty attempt still reads back
    schema = out.select(*[c for c in out.columns if c not in keys and c != "_attempt"],
                        *[F.col(k).cast("string") for k in keys], "_attempt").schema.json()
    marker_cols = ", ".join([f"{k} string" for k in keys] + ["_attempt string", "_schema string"])
    spark.createDataFrame([tuple(str(v) for v in keys.values()) + (attempt, schema)], marker_cols) \
        .coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_commits")
    return attempt


def read_latest(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of the latest committed attempt per key."""
    commits = spark.read.parquet(f"{path.rstrip('/')}/_commits")
    latest = commits.groupBy(*keys).agg(F.max("_attempt").alias("_attempt")) if keys else commits.agg(
        F.max("_attempt").alias("_attempt"))
    newest = commits.orderBy(F.desc("_attempt")).select("_schema").limit(1).collect()
    schema = StructType.fromJson(json.loads(newest[0]["_schema"]))
    data = spark.read.schema(schema).parquet(path)
    for k in keys:
        data = data.withColumn(k, F.col(k).cast("string"))
    return data.join(F.broadcast(latest), [*keys, "_attempt"], "left_semi").drop("_attempt")
