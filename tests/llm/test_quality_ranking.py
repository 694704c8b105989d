"""Quality learnt from every labelled document (texts made up for the tests)."""

import random

import numpy as np

from rareclass.llm import quality_ranking


def test_all_labelled_documents_take_part_without_their_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_ranking, "draw_labelled", None)
    rnd = random.Random(2)
    words = "the of and to river stone window garden letter music".split()
    rows = [(i, " ".join(rnd.choices(words, k=60)) if i % 3 else "#!$ BUY " * rnd.randint(5, 20), int(i % 3 > 0)) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = quality_ranking.measure_texts(docs).drop("text")
    ranking = quality_ranking.fit_ranking(measured)
    got = {r["doc_id"]: r["score"] >= quality_ranking.ACCEPT for r in quality_ranking.score_quality(measured, ranking).collect()}
    assert sum(got[i] == bool(y) for i, _, y in rows) >= 88


def test_quantile_is_exact(spark):
    rnd = random.Random(4)
    values = [round(rnd.gauss(0, 2), 1) for _ in range(301)]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    for share in (0.0, 0.137, 0.5, 1.0):
        assert abs(quality_ranking._quantile(scores, 301, share) - np.quantile(values, share)) < 1e-12
