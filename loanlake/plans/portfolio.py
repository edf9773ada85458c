"""Portfolio and loan-history reports over the silver rows of the backfill range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.functions.calendar import month_spine
from loanlake.operators import loans, portfolio
from loanlake.params import BACKFILL_END, BACKFILL_START, DEFAULT_DPD
from loanlake.plans.inputs import silver_range
from loanlake.plans.silver_sql import with_silver


def portfolio_arrears_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: rows, distinct loans, balance, and rows and amount in arrears."""
    return portfolio.portfolio_arrears_summary(silver_range(spark, tables_dir))


def dpd_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and days-past-due bucket: rows and arrears amount."""
    return portfolio.dpd_bucket_distribution(silver_range(spark, tables_dir))


def customer_exposure_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower and month: distinct loans, summed balance and worst days past due."""
    return portfolio.customer_exposure_by_snapshot(silver_range(spark, tables_dir))


def top_overdue_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten loans with the largest arrears in each month."""
    return portfolio.top_overdue_loans(silver_range(spark, tables_dir))


def top_exposure_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten borrowers with the largest summed balance in each month."""
    return portfolio.top_exposure_customers(silver_range(spark, tables_dir))


def vintage_balance_runoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start-month vintage and month on book: balance as a share of principal."""
    return portfolio.vintage_balance_runoff(silver_range(spark, tables_dir))


def loan_lifecycle_summary(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_DPD) -> DataFrame:
    """One row per loan: first and last month, rows, oldest month on book, worst days past due, ever bad."""
    return portfolio.loan_lifecycle_summary(silver_range(spark, tables_dir), threshold)


def installment_sequence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose installment number differs from the whole months since the loan started."""
    return portfolio.installment_sequence_check(silver_range(spark, tables_dir))


def snapshot_month_over_month(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Per month: loans present, loans new since the previous month and loans gone since it."""
    return loans.snapshot_month_over_month(spark, silver_range(spark, tables_dir, start, end), month_spine(start, end))


def dpd_roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans moving between days-past-due buckets from each month to the next."""
    return loans.dpd_roll_rate_matrix(silver_range(spark, tables_dir))


def loan_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each loan's history between its first and last observed month."""
    return loans.loan_history_gaps(silver_range(spark, tables_dir))


_BUCKET = (
    "CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd <= 0 THEN 'current' WHEN dpd < 30 THEN '1-29' "
    "WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END"
)

# Rows, distinct loans, balance and arrears per snapshot month.
PORTFOLIO_ARREARS_SUMMARY_SQL = with_silver(
    """SELECT snapshot_date, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
           sum(balance::DOUBLE) AS balance_sum,
           count(*) FILTER (WHERE overdue_amt > 0) AS arrears_rows,
           coalesce(sum(overdue_amt::DOUBLE) FILTER (WHERE overdue_amt > 0), 0)::DOUBLE AS arrears_sum
    FROM silver_range GROUP BY snapshot_date"""
)

# Rows and arrears per snapshot month and days-past-due bucket.
DPD_BUCKET_DISTRIBUTION_SQL = with_silver(
    f"SELECT snapshot_date, {_BUCKET} AS dpd_bucket, count(*) AS row_count, sum(overdue_amt::DOUBLE) AS overdue_sum "
    "FROM silver_range GROUP BY ALL"
)

# Loans, balance and worst days past due per borrower and month.
CUSTOMER_EXPOSURE_BY_SNAPSHOT_SQL = with_silver(
    "SELECT Customer_ID, snapshot_date, count(DISTINCT loan_id) AS loans, sum(balance::DOUBLE) AS balance_sum, "
    "max(dpd) AS max_dpd FROM silver_range GROUP BY ALL"
)

# Ten loans with the largest arrears per month.
TOP_OVERDUE_LOANS_SQL = with_silver(
    """SELECT snapshot_date, rank_no::INTEGER AS rank_no, loan_id, overdue_amt FROM (
        SELECT snapshot_date, loan_id, overdue_amt,
               row_number() OVER (PARTITION BY snapshot_date ORDER BY overdue_amt DESC, loan_id ASC) AS rank_no
        FROM (SELECT snapshot_date, loan_id, max(overdue_amt) AS overdue_amt FROM silver_range
              WHERE loan_id IS NOT NULL GROUP BY ALL))
    WHERE rank_no <= 10"""
)

# Ten borrowers with the largest balance per month.
TOP_EXPOSURE_CUSTOMERS_SQL = with_silver(
    """SELECT snapshot_date, rank_no::INTEGER AS rank_no, Customer_ID, balance_sum FROM (
        SELECT snapshot_date, Customer_ID, balance_sum,
               row_number() OVER (PARTITION BY snapshot_date ORDER BY balance_sum DESC, Customer_ID ASC) AS rank_no
        FROM (SELECT snapshot_date, Customer_ID, sum(balance::DOUBLE) AS balance_sum FROM silver_range
              WHERE Customer_ID IS NOT NULL GROUP BY ALL))
    WHERE rank_no <= 10"""
)

# Balance over principal per start month and month on book.
VINTAGE_BALANCE_RUNOFF_SQL = with_silver(
    """SELECT vintage, mob, row_count, balance_sum, principal_sum,
           CASE WHEN principal_sum <> 0 THEN balance_sum / principal_sum END AS runoff
    FROM (SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, count(*) AS row_count,
                 sum(balance::DOUBLE) AS balance_sum, sum(loan_amt::DOUBLE) AS principal_sum
          FROM silver_range WHERE loan_start_date IS NOT NULL GROUP BY ALL)"""
)

# One summary row per loan.
LOAN_LIFECYCLE_SUMMARY_SQL = with_silver(
    """SELECT loan_id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
           count(*) AS row_count, max(mob) AS max_mob, max(dpd) AS max_dpd,
           max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS ever_bad
    FROM silver_range WHERE loan_id IS NOT NULL GROUP BY loan_id"""
)

# Rows whose installment number differs from whole months since start.
INSTALLMENT_SEQUENCE_CHECK_SQL = with_silver(
    """SELECT loan_id, snapshot_date, installment_num, expected FROM (
        SELECT *, CAST((year(snapshot_date) * 12 + month(snapshot_date)) - (year(loan_start_date) * 12 + month(loan_start_date)) AS INTEGER) AS expected
        FROM silver_range WHERE loan_start_date IS NOT NULL)
    WHERE installment_num <> expected"""
)

# Loans present, new and dropped per month of the range.
SNAPSHOT_MONTH_OVER_MONTH_SQL = with_silver(
    """, p AS (SELECT DISTINCT loan_id, snapshot_date FROM silver_range WHERE loan_id IS NOT NULL),
    months AS (SELECT CAST(m AS DATE) AS snapshot_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))
    SELECT m.snapshot_date,
        (SELECT count(*) FROM p WHERE p.snapshot_date = m.snapshot_date) AS loans,
        (SELECT count(*) FROM p WHERE p.snapshot_date = m.snapshot_date AND NOT EXISTS (
            SELECT 1 FROM p q WHERE q.loan_id = p.loan_id AND q.snapshot_date = CAST(m.snapshot_date - INTERVAL 1 MONTH AS DATE))) AS new_loans,
        (SELECT count(*) FROM p WHERE p.snapshot_date = CAST(m.snapshot_date - INTERVAL 1 MONTH AS DATE) AND NOT EXISTS (
            SELECT 1 FROM p q WHERE q.loan_id = p.loan_id AND q.snapshot_date = m.snapshot_date)) AS dropped_loans
    FROM months m"""
)

# Loans moving between days-past-due buckets from one month to the next.
DPD_ROLL_RATE_MATRIX_SQL = with_silver(
    f""", lm AS (SELECT loan_id, snapshot_date, max(dpd) AS dpd FROM silver_range WHERE loan_id IS NOT NULL GROUP BY ALL),
    b AS (SELECT loan_id, snapshot_date, {_BUCKET} AS bucket FROM lm)
    SELECT cur.snapshot_date, prev.bucket AS from_bucket, cur.bucket AS to_bucket, count(*) AS loans
    FROM b cur JOIN b prev ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE)
    GROUP BY ALL"""
)

# Months missing from a loan's history between its first and last month.
LOAN_HISTORY_GAPS_SQL = with_silver(
    """, p AS (SELECT DISTINCT loan_id, snapshot_date FROM silver_range WHERE loan_id IS NOT NULL),
    span AS (SELECT loan_id, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM p GROUP BY loan_id),
    cand AS (SELECT loan_id, CAST(unnest(range(lo + INTERVAL 1 MONTH, hi, INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM span)
    SELECT loan_id, missing_month FROM cand
    WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.loan_id = cand.loan_id AND p.snapshot_date = cand.missing_month)"""
)
