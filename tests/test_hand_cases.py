"""Small hand-worked cases, including empty classes, ties, nulls and constants."""

import math

import pytest
from pyspark.sql import functions as F

from rareclass.operators import encoding, metrics, profile, sampling
from rareclass.operators.scaling import MaxAbsScaler, StandardScaler


def test_label_encode_orders_by_code_point_and_puts_null_last(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "a"), (5, None), (6, "B")], "id long, v string")
    vocab = {(r["value"]): r["code"] for r in encoding.label_encode(df, ["v"]).collect()}
    assert vocab == {"B": 0, "a": 1, "b": 2, "c": 3, None: 4}


def test_unseen_values_get_the_number_of_codes(spark):
    train = spark.createDataFrame([(1, "x"), (2, "y")], "ticket_id long, v string")
    new = spark.createDataFrame([(3, "y"), (4, "z"), (5, None)], "ticket_id long, v string")
    vocab = encoding.label_encode(train, ["v"])
    got = {r["ticket_id"]: r["v"] for r in encoding.apply_vocabulary(new, vocab, ["v"]).collect()}
    assert got == {3: 1, 4: 2, 5: 2}


def test_standard_scale_uses_population_std_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, None, None)],
                               "id long, a double, b double")
    out = {r["id"]: (r["a"], r["b"]) for r in StandardScaler.fit(df, ["a", "b"]).transform(df).collect()}
    assert out[1][0] == pytest.approx(-1.224745, abs=1e-6)
    assert out[2][0] == pytest.approx(0.0)
    assert out[3][0] == pytest.approx(1.224745, abs=1e-6)
    assert out[1][1] == 0.0 and out[4] == (None, None)


def test_maxabs_scale(spark):
    df = spark.createDataFrame([(1, -4.0, 0.0), (2, 2.0, 0.0), (3, 0.0, None)], "id long, a double, b double")
    out = {r["id"]: (r["a"], r["b"]) for r in MaxAbsScaler.fit(df, ["a", "b"]).transform(df).collect()}
    assert out == {1: (-1.0, 0.0), 2: (0.5, 0.0), 3: (0.0, None)}


def test_embedding_width(spark):
    df = spark.createDataFrame([(1,), (3,), (25,), (200,)], "n long")
    assert [r[0] for r in df.select(profile.embedding_width("n")).collect()] == [1, 1, 12, 50]


def _classes(spark, n0, n1):
    rows = [(i, 0) for i in range(n0)] + [(n0 + i, 1) for i in range(n1)]
    return spark.createDataFrame(rows, "ticket_id long, fraud int")


def test_stratified_split_quotas(spark):
    sp = sampling.stratified_split(_classes(spark, 90, 10))
    got = {(r["split"], r["fraud"]): r["count"] for r in sp.groupBy("split", "fraud").count().collect()}
    assert got == {("test", 0): 27, ("test", 1): 3, ("train", 0): 63, ("train", 1): 7}


def test_three_way_split_quotas(spark):
    sp = sampling.three_way_split(_classes(spark, 900, 100))
    got = {(r["split"], r["fraud"]): r["count"] for r in sp.groupBy("split", "fraud").count().collect()}
    assert got == {("train", 0): 648, ("train", 1): 72, ("validation", 0): 72, ("validation", 1): 8,
                   ("test", 0): 180, ("test", 1): 20}


def test_split_does_not_depend_on_partitioning(spark):
    df = _classes(spark, 300, 40)
    a = {r["ticket_id"]: r["split"] for r in sampling.stratified_split(df.repartition(1)).collect()}
    b = {r["ticket_id"]: r["split"] for r in sampling.stratified_split(df.repartition(7)).collect()}
    assert a == b


def test_oversample_keeps_every_row_and_hits_the_target(spark):
    df = _classes(spark, 63, 7)
    out = sampling.random_oversample(df, {0: 63, 1: 25})
    assert out.count() == 88
    assert out.where("copy_id = 0").count() == 70
    assert out.where("fraud = 1").count() == 25
    assert out.where("copy_id > 0 AND fraud = 0").count() == 0
    with pytest.raises(ValueError):
        sampling.random_oversample(df, {0: 63, 1: 5})


def test_kfold_sizes(spark):
    folds = sampling.stratified_kfold(_classes(spark, 103, 12))
    per = folds.groupBy("fold", "fraud").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in per if r["fraud"] == c]
        assert max(sizes) - min(sizes) <= 1
    assert folds.count() == 115


def test_binary_metrics_example(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    df = spark.createDataFrame(rows, "fraud int, prediction int")
    m = metrics.binary_metrics(df).collect()[0]
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (5, 1, 2, 2)
    assert m["accuracy"] == pytest.approx(70)
    assert m["precision"] == pytest.approx(66.666667, abs=1e-6)
    assert m["recall"] == pytest.approx(50)
    assert m["specificity"] == pytest.approx(83.333333, abs=1e-6)
    assert m["f1"] == pytest.approx(57.142857, abs=1e-6)


def test_no_positive_prediction_gives_zero_not_an_error(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "fraud int, prediction int")
    m = metrics.binary_metrics(df).collect()[0]
    assert m["precision"] == 0.0 and m["f1"] == 0.0


def test_auc_example_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "fraud int, score double")
    assert metrics.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.875)
    assert metrics.roc_auc_approx(df).collect()[0]["auc"] == pytest.approx(0.875)
    one = spark.createDataFrame([(1, 0.2), (1, 0.4)], "fraud int, score double")
    assert metrics.roc_auc(one).collect()[0]["auc"] is None
    assert metrics.roc_curve(one).count() == 0


def test_auc_equals_pair_count(spark):
    import random

    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "fraud int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df).collect()[0]["auc"] == pytest.approx(pairs)


def test_threshold_is_strict(spark):
    from rareclass.operators.scoring import label_from_score

    df = spark.createDataFrame([(0.5,), (0.5000001,)], "s double")
    assert [r[0] for r in df.select(label_from_score("s")).collect()] == [0, 1]


def test_quantile_bins_sum_to_rows(spark):
    df = spark.createDataFrame([(float(i % 7) if i % 5 else None,) for i in range(100)], "prix double")
    bins = profile.quantile_bins(df, ["prix"]).collect()
    assert sum(r["n_rows"] for r in bins) == 100
    assert max(r["upper"] for r in bins if r["bin"] >= 0) == 6.0
    assert [r["n_rows"] for r in bins if r["bin"] == -1] == [20]


def test_category_profile_counts_exact_text(spark):
    df = spark.createDataFrame([("a",), ("A",), (" a",), (None,), ("a",)], "v string")
    r = profile.category_profile(df, ["v"]).collect()[0]
    assert (r["n_distinct"], r["n_null"], r["embedding_width"]) == (3, 1, 1)
    approx = profile.category_profile_approx(df, ["v"]).collect()[0]
    assert approx["n_null"] == 1 and approx["n_distinct"] == 3
    assert F is not None
