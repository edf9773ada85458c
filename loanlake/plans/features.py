"""The monthly feature store and the training set of default models, built from the version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.operators import features
from loanlake.params import BACKFILL_END, BACKFILL_START, STANDARD_LABEL, LabelDefinition
from loanlake.plans.versions import TYPED_VERSIONS, build_history
from loanlake.session import new_workspace
from loanlake.sources.committed import CommittedTable


def feature_table(spark: SparkSession, root: str) -> CommittedTable:
    """The feature store at ``root``, partitioned by feature date."""
    return CommittedTable(spark, root, features.FEATURE_SCHEMA, "feature_date")


def build_features(history: CommittedTable, store: CommittedTable, months: list[dt.date]) -> None:
    """Replace the feature rows of ``months`` only; a month without features becomes empty."""
    if not months:
        return
    earliest = min(months) - dt.timedelta(days=31 * features.LOOK_BACK_MONTHS)
    snapshots = [p for p in history.partitions() if earliest.isoformat() <= p < max(months).isoformat()]
    rows = features.known_features(history.read(snapshots), months)
    store.write(rows.hint("rebalance", "feature_date"), months)


def _built(spark: SparkSession, tables_dir: str, months: list[dt.date], folder: str) -> tuple[CommittedTable, CommittedTable]:
    history, store = build_history(spark, tables_dir, folder), feature_table(spark, f"{folder}/features")
    build_features(history, store, months)
    return history, store


def feature_store_backfill(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, workspace: str | None = None) -> DataFrame:
    """Build the feature store for every month of the range and return its rows."""
    months = month_spine(start, end)
    _, store = _built(spark, tables_dir, months, workspace or new_workspace(spark, "feature_store"))
    return store.read(months)


def point_in_time_training_set(
    spark: SparkSession,
    tables_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Write and return each label of the range with the features known at its date."""
    months, folder = month_spine(start, end), workspace or new_workspace(spark, "training_set")
    history, store = _built(spark, tables_dir, months, folder)
    stored = set(history.partitions())
    current = history.read([m for m in months if str(m) in stored]).where("valid_to IS NULL")
    table = CommittedTable(spark, f"{folder}/training", features.TRAINING_SCHEMA, "snapshot_date")
    table.write(features.training_rows(current, store.read(months), definition).hint("rebalance", F.col("snapshot_date")), months)
    return table.read(months)


_FEATURES_CTE = TYPED_VERSIONS + """
, months AS (SELECT CAST(m AS DATE) AS feature_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
known AS (
    SELECT d.feature_date, s.* FROM silver s JOIN versions v ON v.loan_id = s.loan_id AND v.snapshot_date = s.snapshot_date AND v.version_no = s.batch_id
    JOIN months d ON s.snapshot_date < d.feature_date AND d.feature_date - INTERVAL 6 MONTH <= s.snapshot_date
         AND v.valid_from <= timezone('UTC', CAST(d.feature_date AS TIMESTAMP)) AND (v.valid_to IS NULL OR v.valid_to > timezone('UTC', CAST(d.feature_date AS TIMESTAMP)))),
loans AS (
    SELECT feature_date, loan_id, max(snapshot_date) AS last_snapshot, CAST(count(*) AS INTEGER) AS snapshots_known,
           CAST(count(*) FILTER (WHERE overdue_amt > 0) AS INTEGER) AS snapshots_overdue, max(dpd) AS max_dpd,
           sum(CAST(paid_amt AS DOUBLE)) / nullif(sum(CAST(due_amt AS DOUBLE)), 0) AS paid_ratio
    FROM known GROUP BY ALL),
features AS (
    SELECT l.feature_date, l.loan_id, k.Customer_ID, last_snapshot, k.mob, k.dpd, k.overdue_amt, k.balance, snapshots_known, snapshots_overdue, max_dpd, paid_ratio,
           CASE WHEN k.Customer_ID IS NOT NULL THEN sum(CAST(k.overdue_amt AS DOUBLE)) OVER (PARTITION BY l.feature_date, k.Customer_ID) END AS borrower_overdue
    FROM loans l JOIN known k ON k.feature_date = l.feature_date AND k.loan_id = l.loan_id AND k.snapshot_date = l.last_snapshot)
"""

# Features of every loan on the first of each month of the range, as known then.
FEATURE_STORE_BACKFILL_SQL = _FEATURES_CTE + "SELECT * FROM features"

# Labels at month on book 6 with the features of the same loan and date.
POINT_IN_TIME_TRAINING_SET_SQL = _FEATURES_CTE + """
SELECT s.loan_id, s.snapshot_date, s.Customer_ID, CASE WHEN s.dpd >= 30 THEN 1 ELSE 0 END AS label, f.last_snapshot, f.mob, f.dpd, f.overdue_amt, f.balance,
       f.snapshots_known, f.snapshots_overdue, f.max_dpd, f.paid_ratio, f.borrower_overdue
FROM silver_range s JOIN versions v ON v.loan_id = s.loan_id AND v.snapshot_date = s.snapshot_date AND v.version_no = s.batch_id AND v.valid_to IS NULL
LEFT JOIN features f ON f.loan_id = s.loan_id AND f.feature_date = s.snapshot_date
WHERE s.mob = 6
"""
