"""Physical-plan checks: built-in expressions only, filters and partition pruning reach
the scans, and rankings keep only the top rows per task before shuffling."""

from __future__ import annotations

import datetime as dt
import tempfile

from loanlake.plans import inputs, portfolio
from loanlake.plans import medallion
from loanlake.sources.feed import read_feed
from loanlake.sources.layers import SILVER, LayerStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_python_and_prunes_columns(spark, small_dir):
    silver = inputs.silver_range(spark, small_dir).select("snapshot_date", "dpd")
    plan = _plan(silver)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "remarks" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_layer_reads_prune_partitions_and_push_filters(spark, small_dir):
    store = LayerStore(spark, tempfile.mkdtemp(prefix="plans-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")))
    months = [dt.date(2023, 6, 1), dt.date(2023, 7, 1)]
    medallion.run_backfill(store, read_feed(spark, small_dir), months)
    silver = store.read_layer_all(SILVER)
    q = silver.where("snapshot_date = DATE'2023-07-01' AND mob = 6")
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "PushedFilters: [IsNotNull(mob), EqualTo(mob,6)]" in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(portfolio.top_overdue_loans(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_borrower_aggregates_combine_before_shuffling(spark, small_dir):
    plan = _plan(portfolio.customer_exposure_by_snapshot(spark, small_dir))
    # Every exchange on the borrower key is fed by a partial aggregate.
    assert plan.count("partial_") >= 2
    assert "Expand" not in plan


def test_loan_history_combines_copies_before_any_shuffle(spark, small_dir):
    plan = _plan(portfolio.dpd_roll_rate_matrix(spark, small_dir))
    # The first shuffle of raw rows is fed by a partial aggregate, so repeated copies of a
    # loan's rows are combined in each task before they move.
    below_window = plan.split("Window [")[1]
    first_exchange = below_window.index("Exchange hashpartitioning(loan_id#")
    assert "partial_max" in below_window[first_exchange:]


def test_bronze_and_silver_builds_do_not_shuffle(spark, small_dir):
    from loanlake.operators.arrears import to_silver
    from loanlake.operators.snapshots import select_snapshots

    months = [dt.date(2023, 6, 1), dt.date(2023, 7, 1)]
    bronze = select_snapshots(read_feed(spark, small_dir), months, key="snapshot_month")
    assert "Exchange" not in _plan(bronze)
    assert "Exchange" not in _plan(to_silver(bronze))
