"""Jobs on the history of loan snapshots: every version that the extracts delivered, and labels that
later deliveries changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.functions.calendar import month_spine
from loanlake.operators import versions
from loanlake.params import BACKFILL_END, BACKFILL_START, STANDARD_LABEL, LabelDefinition
from loanlake.plans.silver_sql import date_sql, with_silver
from loanlake.session import new_workspace
from loanlake.sources.committed import CommittedTable
from loanlake.sources.feed import read_feed, read_manifest


def version_table(spark: SparkSession, root: str) -> CommittedTable:
    """The history table at ``root``, partitioned by snapshot date."""
    return CommittedTable(spark, root, versions.VERSION_SCHEMA, "snapshot_date")


def apply_batches(table: CommittedTable, feed_rows: DataFrame, manifest: DataFrame) -> None:
    """Add the deliveries of extract batches to the history.

    Only the snapshot dates that they touch are rewritten. The order in which batches are applied does not
    matter, and applying one again changes nothing: versions are worked out anew from all deliveries."""
    new = versions.delivered_states(feed_rows, manifest)
    dates = [r["snapshot_date"] for r in new.select("snapshot_date").distinct().collect()]
    stored = set(table.partitions())
    known = table.read([d for d in dates if str(d) in stored])
    table.write(versions.versions_of(new.unionByName(versions.recorded_states(known))), dates)


def build_history(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> CommittedTable:
    """The history of every batch in the feed, written as a table."""
    table = version_table(spark, f"{workspace or new_workspace(spark, 'loan_version_history')}/versions")
    apply_batches(table, read_feed(spark, tables_dir), read_manifest(spark, tables_dir))
    return table


def loan_version_history(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Every version of each loan snapshot, with the time span in which it was current."""
    return build_history(spark, tables_dir, workspace).read().drop("deliveries")


def label_restatement_audit(
    spark: SparkSession,
    tables_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Labels of the range that later deliveries changed, gave or withdrew."""
    table = build_history(spark, tables_dir, workspace)
    built = set(table.partitions())
    return versions.label_restatements(table.read([m for m in month_spine(start, end) if str(m) in built]), definition)


_VALUES = "Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance"
_DESCENDING = ", ".join(f"{c} DESC NULLS LAST" for c in (*_VALUES.split(", "), "f.snapshot_date", "remarks", "CAST(batch_id AS VARCHAR)"))

# Versions: the greatest row per extraction, joined with those before it that have the same values.
VERSIONS_CTE = f"""
deliveries AS (
    SELECT f.*, m.extracted_at, {date_sql("f.snapshot_date")} AS k,
           row_number() OVER (PARTITION BY loan_id, {date_sql("f.snapshot_date")}, extracted_at ORDER BY {_DESCENDING}) AS rank
    FROM lms_loan_daily f JOIN lms_extract_batches m USING (batch_id)
    WHERE loan_id IS NOT NULL AND {date_sql("f.snapshot_date")} IS NOT NULL),
states AS (SELECT *, row({_VALUES}, remarks) AS state FROM deliveries WHERE rank = 1),
changes AS (
    SELECT * FROM (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS place FROM states WINDOW w AS (PARTITION BY loan_id, k ORDER BY extracted_at))
    WHERE place = 1 OR state IS DISTINCT FROM before),
versions AS (
    SELECT loan_id, k AS snapshot_date, CAST(row_number() OVER w AS INTEGER) AS version_no, extracted_at AS valid_from,
           lead(extracted_at) OVER w AS valid_to, {_VALUES}, remarks
    FROM changes WINDOW w AS (PARTITION BY loan_id, k ORDER BY extracted_at))
"""

# Every version of each loan snapshot.
LOAN_VERSION_HISTORY_SQL = f"WITH {VERSIONS_CTE} SELECT * FROM versions"

# Silver definitions over the versions in place of the feed; a version is told by its number in batch_id.
TYPED_VERSIONS = f"WITH {VERSIONS_CTE}, " + with_silver("").removeprefix("WITH ").replace("remarks, batch_id\n    FROM lms_loan_daily", "remarks, version_no AS batch_id\n    FROM (SELECT * REPLACE (CAST(snapshot_date AS VARCHAR) AS snapshot_date) FROM versions)")

# Labels whose first and current versions differ, and since when the current one holds.
LABEL_RESTATEMENT_AUDIT_SQL = TYPED_VERSIONS + """
, l AS (SELECT s.loan_id, s.snapshot_date, s.batch_id AS version_no, v.valid_from, CASE WHEN mob = 6 THEN CASE WHEN dpd >= 30 THEN 1 ELSE 0 END END AS label
        FROM silver_range s JOIN versions v ON v.loan_id = s.loan_id AND v.snapshot_date = s.snapshot_date AND v.version_no = s.batch_id),
e AS (SELECT *, first_value(label) OVER w AS first_label, last_value(label) OVER w AS current_label
      FROM l WINDOW w AS (PARTITION BY loan_id, snapshot_date ORDER BY version_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
d AS (SELECT loan_id, snapshot_date, max(version_no) AS last_other FROM e WHERE label IS DISTINCT FROM current_label GROUP BY ALL)
SELECT e.loan_id, e.snapshot_date, first_label, current_label, valid_from AS restated_at
FROM e JOIN d ON e.loan_id = d.loan_id AND e.snapshot_date = d.snapshot_date AND e.version_no = d.last_other + 1
WHERE first_label IS DISTINCT FROM current_label
"""
