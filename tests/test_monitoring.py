"""Account history, drift and the monthly backtest on small made-up sales."""

from datetime import datetime, timedelta

import pytest

from rareclass.functions.columns import CATEGORICAL, NUMERIC
from rareclass.operators.drift import feature_drift
from rareclass.operators.history import account_history
from rareclass.plans import monitoring

SALES = "ticket_id long, account_id long, sold_at timestamp, loaded_at timestamp, prix double, fraud int"


def test_history_holds_what_was_known(spark):
    at = lambda hour, minute=0, day=1: datetime(2025, 3, day, hour, minute)
    rows = [(1, 7, at(9), at(9, 30), 10.0, 1), (2, 7, at(10), at(12), 20.0, None), (3, 7, at(11), at(11), None, 0), (4, 7, at(11), at(11), 5.0, 0),
            (5, None, at(13), at(13), 1.0, 1), (6, 7, at(9, day=3), at(9, day=4), 8.0, 0), (7, 7, at(9, 1, day=3), at(9, 2, day=3), 8.0, 0), (8, 9, at(1), at(1), 2.0, 1)]
    past = spark.createDataFrame(rows, SALES)
    got = {r["ticket_id"]: tuple(r)[1:] for r in account_history(past, past, ["ticket_id"]).collect()}
    none = (0, 0, None, None)
    assert got == {1: none, 2: (1, 1, 10.0, at(9)), 3: (1, 1, 10.0, at(9)), 4: (1, 1, 10.0, at(9)), 5: none,
                   6: (4, 1, 35 / 3, at(11)), 7: (4, 1, 35 / 3, at(11)), 8: none}


def test_drift_of_words_and_numbers(spark):
    table = lambda rows: spark.createDataFrame(rows, "w string, x double")
    old, new = table([("a", 1.0), ("a", 2.0), ("b", 3.0), ("b", None)]), table([("a", 2.5), ("c", 9.0)])
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(old, new, ["w"], ["x"]).collect()}
    assert got == {"w": (0.0, 0.0, 0.5, 0.5), "x": (0.25, 0.0, None, pytest.approx(2 / 3))}
    back = {r["feature"]: r["distance"] for r in feature_drift(new, old, ["w"], ["x"]).collect()}
    assert back == {"w": 0.5, "x": pytest.approx(2 / 3)}
    empty = feature_drift(old, new.limit(0), ["w"], ["x"]).collect()
    assert len(empty) == 2 and {r["distance"] for r in empty} == {None}


def test_backtest_learns_only_from_what_was_loaded(spark, tmp_path):
    rows = []
    for i in range(400):
        sold = datetime(2025, 1 + i // 100, 1, 12) + timedelta(hours=5 * (i % 100))
        dear = i % 5 == 0
        row = dict.fromkeys(CATEGORICAL, "x") | {"ticket_id": i, "account_id": None, "sold_at": sold, "loaded_at": sold, "prix": 100.0 + i if dear else 10.0,
                                                 "montant_av": None, "delai_achat_jours": 1.0, "nb_voyageurs": 1, "fraud": int(dear)}
        # Sales with the opposite label that are loaded only after the last month.
        late = row | {"ticket_id": 1000 + i, "loaded_at": datetime(2025, 6, 1), "fraud": 1 - int(dear)}
        rows += [row, row] + ([late, late] if i < 100 else [])
    kinds = {"ticket_id": "long", "account_id": "long", "sold_at": "timestamp", "loaded_at": "timestamp", "nb_voyageurs": "int", "fraud": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'double' if c in NUMERIC else 'string')}" for c in rows[0])
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(f"{tmp_path}/tickets.parquet")
    got = [tuple(r) for r in monitoring.monthly_backtest(spark, str(tmp_path)).orderBy("month").collect()]
    assert [(str(m), *counts) for m, *counts in (r[:5] for r in got)] == [
        ("2025-02-01", 100, 20, 100, 20), ("2025-03-01", 200, 40, 100, 20), ("2025-04-01", 300, 60, 100, 20)]
    assert all(r[5:] == (100.0, 100.0, 100.0, 100.0, 100.0, 1.0) for r in got)
