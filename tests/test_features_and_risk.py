"""Features without later knowledge, and risk reports, on rows worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.operators.arrears import to_silver
from loanlake.operators.cube import bad_rate_cube
from loanlake.operators.drift import value_bin
from loanlake.operators.features import known_features, training_rows
from loanlake.operators.survival import time_to_default
from loanlake.operators.versions import delivered_states, versions_of
from loanlake.params import STANDARD_LABEL
from loanlake.plans.features import build_features, feature_table
from loanlake.plans.risk import drift_between, summarise_months, summary_table
from loanlake.plans.versions import apply_batches, version_table
from tests.rows import feed_of, feed_row, manifest_of


def test_features_are_those_known_at_the_label_date(spark, tmp_path):
    manifest = manifest_of(spark, {1: "2024-02-02", 2: "2024-03-02", 3: "2024-03-01T00:00:01"})
    february = dict(snapshot_date="2024-02-01", installment_num="5")
    feed = feed_of(spark, [
        feed_row("A", 1, **february, overdue_amt="50"), feed_row("B", 1, **february, overdue_amt="7", due_amt="0", paid_amt="0"),
        feed_row("A", 2, overdue_amt="200"), feed_row("B", 2), feed_row("C", 2),
        # One second late: a correction of February that the features for the first of March must not know.
        feed_row("A", 3, **february, overdue_amt="900"),
    ])
    history, store = version_table(spark, f"{tmp_path}/versions"), feature_table(spark, f"{tmp_path}/features")
    apply_batches(history, feed, manifest)
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    build_features(history, store, [march, april, dt.date(2025, 1, 1)])
    rows = {(r.feature_date.month, r.loan_id): r for r in store.read().collect()}
    assert {k: (r.overdue_amt, r.snapshots_known, r.mob, r.borrower_overdue, r.paid_ratio) for k, r in rows.items()} == {
        (3, "A"): (50.0, 1, 5, 57.0, 1.0), (3, "B"): (7.0, 1, 5, 57.0, None), (4, "A"): (200.0, 2, 6, 200.0, 1.0), (4, "B"): (0.0, 2, 6, 200.0, 1.0), (4, "C"): (0.0, 1, 6, 200.0, 1.0),
    }
    assert store.read([dt.date(2025, 1, 1)]).count() == 0

    labelled = {r.loan_id: r for r in training_rows(history.read([march]).where("valid_to IS NULL"), store.read([march]), STANDARD_LABEL).collect()}
    assert {k: (r.label, r.overdue_amt, r.last_snapshot) for k, r in labelled.items()} == {"A": (1, 50.0, dt.date(2024, 2, 1)), "B": (0, 7.0, dt.date(2024, 2, 1)), "C": (0, None, None)}

    # A rerun of one month leaves the others as they were.
    build_features(history, store, [march])
    assert {(r.feature_date.month, r.loan_id): r for r in store.read().collect()} == rows


def test_versions_are_not_sorted_once_per_feature_date(spark):
    """Rows repeated for every date that they count for fill memory and disk when they are sorted."""
    feed = feed_of(spark, [feed_row("A", 1, snapshot_date="2024-03-01", paid_amt=None), feed_row("A", 2, snapshot_date="2024-04-01", paid_amt="50", overdue_amt="50")])
    versions = versions_of(delivered_states(feed, manifest_of(spark, {1: "2024-03-02T00:00:00", 2: "2024-04-02T00:00:00"}))).localCheckpoint()
    found = known_features(versions, [dt.date(2024, m, 1) for m in (3, 4, 5, 12)])
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    got = {r.feature_date.month: (r.last_snapshot.month, r.snapshots_known, r.snapshots_overdue, r.paid_ratio) for r in found.collect()}
    assert got == {4: (3, 1, 0, 0.0), 5: (4, 2, 1, 0.25)}


def test_time_to_default_with_loans_that_leave_early(spark):
    """Seen at months 1 to 4: A defaults at 3; B is seen up to 2 only; C stays free; D enters at 2 and defaults at
    4; E is in default when first seen; F is seen once. At risk: A, B, C; then A, C, D; then C, D."""
    seen = {"A": [(1, 0), (2, 0), (3, 31), (4, 0)], "B": [(1, 0), (2, 0), (2, 0)], "C": [(1, 0), (4, 29)], "D": [(2, None), (4, 30)], "E": [(1, 60), (3, 0)], "F": [(4, 0)], None: [(1, 0), (9, 0)]}
    silver = spark.createDataFrame([(loan, mob, dpd) for loan, rows in seen.items() for mob, dpd in rows], "loan_id string, mob int, dpd int")
    curve = [tuple(r) for r in time_to_default(silver, 30).orderBy("mob").collect()]
    assert [c[:3] for c in curve] == [(2, 3, 0), (3, 3, 1), (4, 2, 1)]
    assert [c[3] for c in curve] == pytest.approx([1, 2 / 3, 1 / 3])
    assert time_to_default(silver.where("false"), 30).count() == 0


def test_cube_tells_missing_vintages_from_subtotals(spark):
    rows = [("A", dt.date(2024, 1, 5), 10, 1, 40), ("A", dt.date(2024, 1, 9), 10, 2, None), ("B", None, 10, 1, 0), ("", None, 10, 1, 0), (None, None, 12, 1, 30)]
    silver = spark.createDataFrame(rows, "Customer_ID string, loan_start_date date, tenure int, mob int, dpd int")
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in bad_rate_cube(silver, 30).collect()}
    assert cube["", None, None, None] == (5, 0.4, 3)
    assert cube["vintage", None, None, None] == (3, 1 / 3, 2) and cube["vintage", dt.date(2024, 1, 1), None, None] == (2, 0.5, 1)
    assert cube["tenure,mob", None, 12, 1] == (1, 1.0, 0)
    assert {level for level, *_ in cube} == {"", "vintage", "tenure", "mob", "vintage,tenure", "vintage,mob", "tenure,mob", "vintage,tenure,mob"}


def test_bins_at_powers_of_two(spark):
    values = {8.0: "+3", 7.999999: "+2", -8.0: "-3", 0.5: "+-1", 0.0: "zero", float("inf"): "+infinity", float("nan"): "missing", None: "missing", 2.0**60: "+60", 5e-324: "+-1074"}
    df = spark.createDataFrame([(v, b) for v, b in values.items()], "v double, b string").select(value_bin(F.col("v")).alias("bin"), "b")
    assert all(r.bin == r.b for r in df.collect())


def test_drift_from_stored_summaries(spark, tmp_path):
    january, february, march = months = month_spine("2024-01-01", "2024-03-01")
    row = lambda month, balance: feed_row("A", 1, snapshot_date=f"2024-0{month}-01", balance=balance)
    table = summary_table(spark, f"{tmp_path}/summaries")
    summarise_months(feed_of(spark, [row(1, "4"), row(1, "5"), row(2, "7"), row(2, "NaN")]), table, months)
    drift = {(r.column_name, r.snapshot_date): r for r in drift_between(table, [january], months).collect()}
    # All of January is in one bin; of February half, and half is missing: (1/2 - 1) ln(1/2) + (1/2 - 0.0001) ln(5000).
    assert drift["balance", january].drift == 0 and drift["tenure", february].drift == 0
    assert drift["balance", february].drift == pytest.approx(4.604, abs=0.001) and drift["balance", february].missing_share == 0.5
    assert ("balance", march) not in drift
    summarise_months(feed_of(spark, [row(2, "4")]), table, [february])
    assert {r.drift for r in drift_between(table, [january], [february]).collect()} == {0.0}
