"""Removing copies of sales, on small rows built here."""

from rareclass.sources import tables


def test_copies_are_removed_after_rows_are_dealt_by_key(spark):
    df = spark.createDataFrame([(i % 70, f"label {i % 70}") for i in range(100)], "ticket_id long, label string")
    found = tables.distinct_rows(df)
    assert sorted(tuple(r) for r in found.collect()) == [(i, f"label {i}") for i in range(70)]
    # nothing may sort or combine whole input splits before the rows are dealt
    before = found._jdf.queryExecution().sparkPlan().toString().split("REPARTITION_BY_COL")
    assert len(before) == 2 and "Aggregate" not in before[1]
