"""Sales that reach the scoring stream late or twice."""

from pyspark.sql import functions as F

from rareclass.plans.evaluation import models
from rareclass.sources import tables
from rareclass.streaming.scoring import start_scoring


def test_late_and_repeated_files_are_scored_once(spark, small_dir, tmp_path):
    sales = tables.read_table(spark, small_dir, "incoming_tickets").dropDuplicates(["ticket_id"]).limit(30).localCheckpoint()
    (model,) = models(spark, small_dir, ["boost_c"])
    arrived = lambda day: sales.where(F.col("ticket_id") % 3 == day % 3).withColumn("received_at", F.lit(f"2025-03-{day:02d}").cast("timestamp"))
    for k, day in enumerate([20, 28, 12, 20]):
        arrived(day).coalesce(1).write.parquet(f"{tmp_path}/landing/{k}")
        query = start_scoring(spark, f"{tmp_path}/landing/*", sales.schema, model, f"{tmp_path}/scored", f"{tmp_path}/progress")
        query.processAllAvailable()
        query.stop()
    got = [r["ticket_id"] for r in spark.read.parquet(f"{tmp_path}/scored").collect()]
    assert sorted(got) == sorted(r["ticket_id"] for r in sales.collect())
