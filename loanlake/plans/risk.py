"""Risk reports: time to default, bad rates at every level of subtotals, and drift of loan values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.operators import cube, drift, survival
from loanlake.operators.arrears import derive_arrears
from loanlake.operators.schema import enforce_schema
from loanlake.operators.snapshots import select_snapshots
from loanlake.params import BACKFILL_END, BACKFILL_START, DEFAULT_DPD
from loanlake.plans.inputs import bronze_range, silver_range
from loanlake.plans.silver_sql import TYPED_SELECT, with_silver
from loanlake.session import new_workspace
from loanlake.sources.committed import CommittedTable
from loanlake.sources.feed import read_feed

DRIFT_COLUMNS = ("tenure", "installment_num", "loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
# Months that drift is reported for, and those that they are compared with.
DRIFT_START, DRIFT_BASE_END = "2024-01-01", "2023-12-01"


def time_to_default_curve(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Share of loans free of default up to each month on book. Rows without an installment number are
    left out, since filling it would place them at month 0."""
    typed = enforce_schema(bronze_range(spark, tables_dir, start, end)).where("installment_num IS NOT NULL")
    return survival.time_to_default(derive_arrears(typed), threshold)


def bad_rate_cube(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Bad rates and borrowers by start month, tenure and month on book, with every subtotal."""
    return cube.bad_rate_cube(silver_range(spark, tables_dir, start, end), threshold)


def summary_table(spark: SparkSession, root: str) -> CommittedTable:
    """Stored monthly counts of values, partitioned by snapshot date."""
    return CommittedTable(spark, root, drift.SUMMARY_SCHEMA, "snapshot_date")


def summarise_months(feed: DataFrame, table: CommittedTable, months: list[dt.date]) -> None:
    """Replace the stored summaries of ``months`` only."""
    typed = enforce_schema(select_snapshots(feed, months))
    table.write(drift.monthly_summaries(typed, DRIFT_COLUMNS).hint("rebalance", F.col("snapshot_date")), months)


def drift_between(table: CommittedTable, base: list[dt.date], months: list[dt.date]) -> DataFrame:
    """Drift of each of ``months`` from ``base``, from the stored summaries alone."""
    return drift.drift_index(table.read(base), table.read(months))


def monthly_drift_index(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Summarise every month of the range and compare those of the last year with the year before."""
    table = summary_table(spark, f"{workspace or new_workspace(spark, 'drift')}/summaries")
    summarise_months(read_feed(spark, tables_dir), table, month_spine(BACKFILL_START, BACKFILL_END))
    return drift_between(table, month_spine(BACKFILL_START, DRIFT_BASE_END), month_spine(DRIFT_START, BACKFILL_END))


# Kaplan-Meier estimate over loans whose installment number is given.
TIME_TO_DEFAULT_CURVE_SQL = with_silver("").replace("due_amt AS raw_due_amt,", "due_amt AS raw_due_amt, installment_num IS NOT NULL AS placed,") + """
, r AS (SELECT * FROM silver_range WHERE placed AND loan_id IS NOT NULL),
loans AS (SELECT loan_id, min(mob) AS first, min(mob) FILTER (WHERE dpd >= 30) AS def, coalesce(min(mob) FILTER (WHERE dpd >= 30), max(mob)) AS last FROM r GROUP BY loan_id),
m AS (SELECT mob, (SELECT count(*) FROM loans WHERE first < mob AND mob <= last) AS at_risk, (SELECT count(*) FROM loans WHERE first < mob AND def = mob) AS defaults
      FROM (SELECT DISTINCT mob FROM r))
SELECT a.mob, a.at_risk, a.defaults, product(1 - b.defaults / b.at_risk) AS default_free
FROM m a JOIN m b ON b.mob <= a.mob AND b.at_risk > 0 WHERE a.at_risk > 0 GROUP BY ALL
"""

# Every level of subtotals; borrowers are counted exactly.
BAD_RATE_CUBE_SQL = with_silver("""
SELECT concat_ws(',', CASE WHEN grouping(vintage) = 0 THEN 'vintage' END, CASE WHEN grouping(tenure) = 0 THEN 'tenure' END, CASE WHEN grouping(mob) = 0 THEN 'mob' END) AS level,
       vintage, tenure, mob, count(*) AS row_count, avg(CASE WHEN dpd >= 30 THEN 1.0 ELSE 0.0 END) AS bad_rate, count(DISTINCT Customer_ID) AS borrowers
FROM (SELECT *, CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage FROM silver_range) GROUP BY CUBE (vintage, tenure, mob)
""")


def _bin_sql(column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return (
        f"SELECT '{column}' AS column_name, snapshot_date, CASE WHEN {v} IS NULL OR isnan({v}) THEN 'missing' WHEN {v} = 0 THEN 'zero' WHEN isinf({v}) THEN 'infinity' || sign({v}) "
        f"ELSE sign({v}) || ' ' || floor(log2(abs({v}))) END AS bin FROM typed WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1"
    )


# Population stability index of each month of 2024 against 2023.
MONTHLY_DRIFT_INDEX_SQL = f"""
WITH typed AS ({TYPED_SELECT}), b AS ({" UNION ALL ".join(_bin_sql(c) for c in DRIFT_COLUMNS)}),
counted AS (SELECT column_name, snapshot_date, bin, count(*) AS n FROM b GROUP BY ALL),
base AS (SELECT column_name, bin, sum(n) AS n FROM counted WHERE year(snapshot_date) = 2023 GROUP BY ALL),
before AS (SELECT column_name, bin, n / sum(n) OVER (PARTITION BY column_name) AS share_before FROM base),
now AS (SELECT column_name, snapshot_date, bin, n / sum(n) OVER (PARTITION BY column_name, snapshot_date) AS share_now FROM counted WHERE year(snapshot_date) = 2024),
m AS (SELECT column_name, snapshot_date, CAST(sum(n) AS BIGINT) AS row_count, coalesce(sum(n) FILTER (WHERE bin = 'missing'), 0) / sum(n) AS missing_share
      FROM counted WHERE year(snapshot_date) = 2024 GROUP BY ALL),
bins AS (SELECT column_name, snapshot_date, bin FROM m JOIN before USING (column_name) UNION SELECT column_name, snapshot_date, bin FROM now),
s AS (SELECT column_name, snapshot_date, greatest(coalesce(share_before, 0), 0.0001) AS p, greatest(coalesce(share_now, 0), 0.0001) AS q
      FROM bins LEFT JOIN before USING (column_name, bin) LEFT JOIN now USING (column_name, snapshot_date, bin))
SELECT column_name, snapshot_date, row_count, missing_share, sum((q - p) * ln(q / p)) AS drift FROM s JOIN m USING (column_name, snapshot_date) GROUP BY ALL
"""
