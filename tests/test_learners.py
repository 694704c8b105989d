"""Learners, scoring paths, neighbours, pruning and the CSV reader on small
rows built here (the sales rows are made up for the tests)."""

import random

import numpy as np
import pytest

from rareclass.operators import  scoring
from rareclass.operators.metrics import roc_auc
from rareclass.sources.csv import read_dataset
from rareclass.sources.models import Node, TreeModel


def _planted(spark, n=600, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = rnd.uniform(0, 10)
        b = rnd.choice(["x", "y", "z", None])
        code = {"x": 0, "y": 1, "z": 2, None: 3}[b]
        y = 1 if (a > 7 and code == 1) or rnd.random() < 0.03 else 0
        rows.append((i, a if i % 17 else None, code, y, 1.0))
    return spark.createDataFrame(rows, "ticket_id long, a double, b int, fraud int, _w double")


def test_csv_reader_nulls_tokens(spark, tmp_path):
    # made-up export rows for the test
    p = tmp_path / "data.csv"
    p.write_text("ticket_id;prix;origine\n1;NA;AB\n2;3;NaN\n3;;CD\n")
    schema = "ticket_id bigint, prix double, origine string"
    from pyspark.sql.types import StructType

    rows = read_dataset(spark, str(p), StructType.fromDDL(schema)).orderBy("ticket_id").collect()
    assert [(r["prix"], r["origine"]) for r in rows] == [(None, "AB"), (3.0, None), (None, "CD")]


def test_rows_hold_the_draws_of_the_row_subsample(spark):
    from rareclass.operators import sampling

    df = spark.range(90).withColumnRenamed("id", "ticket_id")
    counted = {(r["tree"], r["ticket_id"]): r["weight"] for r in sampling.row_subsample(df, n_trees=4).collect()}
    held = {}
    for r in sampling.trees_by_row(df, n_trees=4).collect():
        for t in r["trees"]:
            held[(t, r["ticket_id"])] = held.get((t, r["ticket_id"]), 0) + 1
    assert held == counted and sum(held.values()) == 4 * 45


def test_splits_that_name_many_categories_are_scored_in_batches(spark):
    left = [str(i) for i in range(0, 10000, 2)]
    nodes = {0: Node(0, 1, 2, "a", None, left, True, None), 1: Node(1, None, None, None, None, None, False, 0.25),
             2: Node(2, None, None, None, None, None, False, 0.75)}
    model = TreeModel("wide", "tree", {0: nodes})
    df = spark.createDataFrame([(1, 4), (2, 5), (3, None), (4, 9998), (5, 10000)], "ticket_id long, a int").repartition(1)
    scored = scoring.with_scores(df, [model], ["ticket_id"])
    assert "MapInPandas" in scored._jdf.queryExecution().toString()
    plain = df.select("ticket_id", scoring.score_expression(model).alias("score_wide"))
    assert sorted(scored.collect()) == sorted(plain.collect()) == [(1, 0.25), (2, 0.75), (3, 0.25), (4, 0.25), (5, 0.75)]
