"""Reruns, late batches and stops, with expected rows worked out by hand.

The loans, batches and dates here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlake.functions.parsing import parse_int
from loanlake.operators import approx, batches as batch_operators
from loanlake.params import STANDARD_LABEL, LabelDefinition
from loanlake.plans import batches, medallion
from loanlake.sources.feed import FEED_SCHEMA, MANIFEST_SCHEMA, read_feed
from loanlake.sources.layers import BRONZE, LayerStore

MONTHS = [dt.date(2023, 7, 1), dt.date(2023, 8, 1)]
OTHER = LabelDefinition(1, 6)


def feed_row(loan, batch, overdue="200", month="2023-07-01", note=None):
    """A loan of January 2023 at installment 6, by default two installments behind."""
    return (loan, "CUS_00000001", "2023-01-01", "10", "6", "1000", "100", "0", overdue, "900", month, note, batch)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), FEED_SCHEMA)


def manifest(spark, *times):
    rows = [(i, f"f{i}", MONTHS[0], t, None) for i, t in times]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    return LayerStore(spark, str(tmp_path / "store"))


def labels(store, definition=STANDARD_LABEL):
    return {r.loan_id: r.label for r in store.read_gold([MONTHS[0]], [definition.name]).collect()}


def test_resume_after_a_rerun_stopped_between_layers(spark, store):
    medallion.run_backfill(store, feed(spark, feed_row("a", 1)), MONTHS, [STANDARD_LABEL, OTHER])
    newer = feed(spark, feed_row("a", 1), feed_row("b", 2, overdue="0"))
    medallion.build_bronze(store, newer, MONTHS)  # stopped here
    medallion.resume_backfill(store, newer, MONTHS)
    assert store.read_silver(MONTHS).count() == 2
    assert labels(store) == labels(store, OTHER) == {"a": 1, "b": 0}
    assert medallion.resume_backfill(store, newer, MONTHS) == {"bronze": [], "silver": [], "gold": []}


def test_rerun_updates_every_stored_definition(spark, store):
    medallion.run_backfill(store, feed(spark, feed_row("a", 1)), MONTHS, [STANDARD_LABEL, OTHER])
    medallion.rerun_month(store, feed(spark, feed_row("a", 1, overdue="0")), MONTHS[0])
    assert labels(store) == labels(store, OTHER) == {"a": 0}


def test_refresh_picks_up_rows_that_land_after_their_manifest_entry(spark, store):
    listed = manifest(spark, (1, dt.datetime(2023, 7, 2)), (2, dt.datetime(2023, 7, 3)))
    assert batches.refresh_layers(spark, store, feed(spark, feed_row("a", 1)), listed, MONTHS) == MONTHS
    landed = feed(spark, feed_row("a", 1), feed_row("b", 2))
    assert batches.refresh_layers(spark, store, landed, listed, MONTHS) == MONTHS[:1]
    assert set(labels(store)) == {"a", "b"}
    assert batches.refresh_layers(spark, store, landed, listed, MONTHS) == []
    assert store.read_silver(MONTHS[1:]).count() == 0


def test_feed_without_a_required_column_is_an_error(spark, tmp_path):
    feed(spark, feed_row("a", 1)).drop("due_amt").write.parquet(str(tmp_path / "lms_loan_daily.parquet"))
    with pytest.raises(ValueError, match="due_amt"):
        read_feed(spark, str(tmp_path))


def test_fractions_are_cut_off_not_rounded(spark):
    texts = ["9.999999999", "2147483647.999999999", "-0.5", "7.", "3000000000", "1e2", "x", " 12 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [9, 2147483647, 0, 7, None, 100, None, 12]


def test_half_a_second_over_thirty_days_is_late(spark):
    listed = manifest(spark, (1, dt.datetime(2023, 7, 31, 0, 0, 0, 500_000)), (2, dt.datetime(2023, 7, 31)))
    row = batch_operators.late_rows_by_snapshot(feed(spark, feed_row("a", 1), feed_row("b", 2)), listed, 30).first()
    assert (row.row_count, row.late_rows, row.late_batches, row.max_lag_days) == (2, 1, 1, 30)


def test_empty_customer_text_counts_as_a_customer(spark):
    rows = spark.createDataFrame([(MONTHS[0], c) for c in ("a", "b", "", None)], "snapshot_date date, Customer_ID string")
    assert approx.approx_distinct_customers(rows).first().customers == 3


def test_csv_export_keeps_every_text(spark, store, tmp_path):
    notes = ["two\nlines", "\\N", "\\\\N", 'say "so"', "", None, "  spaced ", "a,b", "\r\n", "\\"]
    rows = feed(spark, *(feed_row(f"l{i}", 1, note=n) for i, n in enumerate(notes)))
    medallion.build_bronze(store, rows, MONTHS[:1])
    store.export_csv(BRONZE, [(MONTHS[0],)], str(tmp_path / "csv"))
    back = {r.loan_id: r.remarks for r in store.read_csv_export(BRONZE, str(tmp_path / "csv")).collect()}
    assert back == {f"l{i}": n for i, n in enumerate(notes)}


def test_equal_extraction_times_merge_the_same_in_any_order(spark, tmp_path):
    listed = manifest(spark, (1, dt.datetime(2023, 7, 2)), (2, dt.datetime(2023, 7, 2)))
    one, two = feed(spark, feed_row("a", 1, month="2023-7-1")), feed(spark, feed_row("a", 2, month="2023-07-01"))
    results = []
    for n, order in enumerate([(one, two), (two, one)]):
        for part in order:
            batches.upsert_batches(spark, str(tmp_path / str(n)), part, listed)
        results.append([r.batch_id for r in batches.read_upserted(spark, str(tmp_path / str(n))).collect()])
    assert results == [[1], [1]]  # "2023-7-1" is the greater text
