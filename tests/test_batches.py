"""Merging extract batches into the keyed current table: idempotent and independent of
the order in which batches are applied."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from loanlake.operators.quality import conflicting_versions
from loanlake.plans.batches import read_upserted, upsert_batches
from loanlake.sources.feed import read_feed, read_manifest
from tests.rows import feed_of, feed_row


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _table(spark):
    return tempfile.mkdtemp(prefix="upsert-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")) + "/current"


def test_upsert_in_any_order_and_twice(spark, small_dir):
    feed, manifest = read_feed(spark, small_dir), read_manifest(spark, small_dir)
    whole = _table(spark)
    upsert_batches(spark, whole, feed, manifest)
    expected = _rows(read_upserted(spark, whole))

    late_first = _table(spark)
    upsert_batches(spark, late_first, feed.where(F.col("batch_id") % 2 == 0), manifest)
    upsert_batches(spark, late_first, feed.where(F.col("batch_id") % 2 == 1), manifest)
    assert _rows(read_upserted(spark, late_first)) == expected

    upsert_batches(spark, whole, feed, manifest)
    assert _rows(read_upserted(spark, whole)) == expected


def test_one_row_per_key(spark, small_dir):
    t = _table(spark)
    upsert_batches(spark, t, read_feed(spark, small_dir), read_manifest(spark, small_dir))
    df = read_upserted(spark, t)
    assert df.count() == df.select("loan_id", "snapshot_date").distinct().count()


def test_refresh_rebuilds_only_new_months_then_nothing(spark, small_dir):
    import datetime as dt

    from loanlake.functions.calendar import month_spine
    from loanlake.plans.batches import build_as_of, refresh_layers
    from loanlake.sources.layers import LayerStore

    feed, manifest = read_feed(spark, small_dir), read_manifest(spark, small_dir)
    months = month_spine("2024-03-01", "2024-09-01")
    store = LayerStore(spark, _table(spark).rsplit("/", 1)[0])
    build_as_of(spark, store, feed, manifest, months, dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc))
    first = refresh_layers(spark, store, feed, manifest, months)
    assert first and set(first) <= set(months)
    assert refresh_layers(spark, store, feed, manifest, months) == []
    full = LayerStore(spark, _table(spark).rsplit("/", 1)[0])
    from loanlake.plans.medallion import run_backfill

    run_backfill(full, feed, months)
    assert _rows(store.read_silver(months)) == _rows(full.read_silver(months))


def test_conflicting_versions_are_counted_without_holding_all_rows(spark):
    """Rows nearly all differ, so an aggregation would keep every row of a task in memory."""
    rows = [feed_row("A", 1), feed_row("A", 2, remarks="again"), feed_row("A", 3, balance=None), feed_row("A", 4, balance=None), feed_row("A", 5, balance=""), feed_row("B", 1), feed_row("B", 2), feed_row(None, 1), feed_row(None, 2, balance="1")]
    found = conflicting_versions(feed_of(spark, rows))
    assert [(r.loan_id, str(r.snapshot_date), r.versions, r.copies) for r in found.collect()] == [("A", "2024-03-01", 3, 5)]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
