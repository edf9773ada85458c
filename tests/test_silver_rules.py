"""Arrears and label rules on hand-made edge rows, with ANSI mode on and off.

The rows below are made up for the test; each isolates one rule of the silver layer.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loanlake.operators.arrears import to_silver
from loanlake.operators.labels import label_rows
from loanlake.params import LabelDefinition
from loanlake.sources.feed import FEED_SCHEMA

D = dt.date

# (case, snapshot_date, due_amt, overdue_amt, installments_missed, first_missed_date, dpd, label at 30)
EDGE_ROWS = [
    ("nothing due", "2023-07-01", "0", "0", 0, None, 0, 0),
    ("up to date", "2023-07-01", "1000", "0", 0, None, 0, 0),
    ("at the threshold", "2023-07-01", "1000", "1000", 1, D(2023, 6, 1), 30, 1),
    ("31-day month", "2023-08-01", "1000", "1000", 1, D(2023, 7, 1), 31, 1),
    ("february", "2023-03-01", "1000", "1000", 1, D(2023, 2, 1), 28, 0),
    ("leap february", "2024-03-01", "1000", "1000", 1, D(2024, 2, 1), 29, 0),
    ("tiny arrears", "2023-07-01", "1000", "1", 1, D(2023, 6, 1), 30, 1),
    ("part installment", "2023-07-01", "1000", "2500", 3, D(2023, 4, 1), 91, 1),
    ("arrears zero due", "2023-07-01", "0", "500", 0, None, None, 0),
    ("arrears null due", "2023-07-01", None, "500", 0, None, None, 0),
    ("null arrears", "2023-07-01", "1000", None, 0, None, 0, 0),
    ("overpaid", "2023-07-01", "1000", "-1500", -1, None, 0, 0),
    ("month-end clamp", "2023-03-31", "1000", "1000", 1, D(2023, 2, 28), 31, 1),
    ("float32 drift", "2023-07-01", "0.1", "0.3", 4, D(2023, 3, 1), 122, 1),
    ("nan arrears", "2023-07-01", "1000", "NaN", 0, None, 0, 0),
    ("negative due", "2023-07-01", "-1000", "500", 0, None, None, 0),
    ("both negative", "2023-07-01", "-1000", "-500", 1, D(2023, 6, 1), 0, 0),
    ("absurd ratio", "2023-07-01", "0.001", "1000000", 999999953, D(1023, 7, 1), 365243, 1),
    ("ratio beyond int range", "2023-07-01", "0.0001", "1000000", 0, None, None, 0),
]


def _feed(spark, rows):
    data = [
        (f"L{i}", "C1", "2023-01-01", "10", "6", "10000", due, "0", overdue, "5000", snap, None, 1)
        for i, (_, snap, due, overdue, *_rest) in enumerate(rows)
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_edge_rows(spark, ansi):
    silver = to_silver(_feed(spark, EDGE_ROWS))
    got = {r["loan_id"]: r for r in silver.collect()}
    labels = {r["loan_id"]: r["label"] for r in label_rows(silver, LabelDefinition(30, 6)).collect()}
    for i, (case, _, _, _, missed, first, dpd, label) in enumerate(EDGE_ROWS):
        row = got[f"L{i}"]
        assert (row["installments_missed"], row["first_missed_date"], row["dpd"]) == (missed, first, dpd), case
        assert labels[f"L{i}"] == label, case


def test_silver_keeps_every_row_and_fills_numbers(spark, ansi):
    rows = [
        ("a", "C", "2023-01-01", "10.9", " 7 ", "x", "", None, "NaN", "n/a", "2023-07-01", "note", 5),
        ("b", "C", "1/2/2023", "3000000000", "10.0", "1e3", "1000", "0", "0", "0", " 2023-07-01 ", None, 6),
    ]
    silver = to_silver(spark.createDataFrame(rows, FEED_SCHEMA))
    out = {r["loan_id"]: r for r in silver.collect()}
    assert out["a"]["tenure"] == 10 and out["a"]["installment_num"] == 7 and out["a"]["mob"] == 7
    assert out["a"]["loan_amt"] == 0.0 and out["a"]["due_amt"] == 0.0 and out["a"]["overdue_amt"] == 0.0
    assert out["a"]["remarks"] == "note"
    assert out["b"]["loan_start_date"] is None and out["b"]["tenure"] == 0 and out["b"]["installment_num"] == 10
    assert out["b"]["loan_amt"] == 1000.0 and out["b"]["snapshot_date"] == D(2023, 7, 1)
