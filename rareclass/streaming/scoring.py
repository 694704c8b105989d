"""Scoring new sales continuously with a node-table model.

New sales files landing in a folder are read as a stream.  Every micro-batch
drops the sales whose ids are already in the output, scores the others by the
model's column expression and appends them.  So a sale is scored once, however
late its file lands or how often it is delivered, and a batch that is replayed
after a failure adds only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rareclass.functions.columns import KEY
from rareclass.operators import scoring
from rareclass.sources.models import TreeModel


def score_sales(sales: DataFrame, model: TreeModel) -> DataFrame:
    """``(ticket_id, sold_at, score, prediction)`` of new sales."""
    scored = sales.select(KEY, "sold_at", scoring.score_expression(model).alias("score"))
    return scored.withColumn("prediction", scoring.label_from_score("score"))


def write_batch(batch: DataFrame, model: TreeModel, out_dir: str) -> None:
    """Appends the scores of the sales in ``batch`` that ``out_dir`` does not have."""
    written = batch.sparkSession.read.parquet(out_dir).select(KEY)
    fresh = batch.dropDuplicates([KEY]).join(written, KEY, "left_anti")
    score_sales(fresh, model).write.mode("append").parquet(out_dir)


def start_scoring(spark: SparkSession, source_dir: str, schema: StructType, model: TreeModel, out_dir: str,
                  checkpoint_dir: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Starts the stream from ``source_dir`` into Parquet under ``out_dir``."""
    # An empty part, so that the first batch finds a table to compare with.
    score_sales(spark.createDataFrame([], schema), model).write.mode("append").parquet(out_dir)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    return (stream.writeStream.foreachBatch(lambda batch, _: write_batch(batch, model, out_dir))
            .option("checkpointLocation", checkpoint_dir).start())
