"""Credit-label analysis: the flagged cohort, bad-rate curves used to choose the label's
month on book, and views of the standard label store.

The cohort is the silver rows of the backfill range whose loans started before the cutoff
(NULL start dates excluded); each row is flagged bad when its days past due reach the
threshold, at every month on book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import curves
from loanlake.operators.approx import sample_loans
from loanlake.operators.labels import cohort, flag_rows
from loanlake.functions.calendar import month_spine
from loanlake.params import BACKFILL_END, BACKFILL_START, COHORT_CUTOFF, DEFAULT_DPD, DEFAULT_MOB, FINAL_INSTALLMENT, THRESHOLD_GRID
from loanlake.plans.inputs import gold_range, silver_range
from loanlake.plans.medallion import run_backfill
from loanlake.session import new_workspace
from loanlake.sources.feed import read_feed
from loanlake.sources.layers import SILVER, LayerStore
from loanlake.plans.silver_sql import SILVER_COLUMNS_SQL, with_silver

PREVIEW_ROWS = 20
SAMPLE_FRACTION = 0.1


def flagged_cohort(spark: SparkSession, tables_dir: str, cutoff: str = COHORT_CUTOFF, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Silver rows of loans started before ``cutoff``, with ``dpd_flag``."""
    return flag_rows(cohort(silver_range(spark, tables_dir), cutoff), threshold)


def final_installment(spark: SparkSession, tables_dir: str, installment: int = FINAL_INSTALLMENT) -> DataFrame:
    """Flagged cohort rows at one installment number, bad and good alike."""
    return flagged_cohort(spark, tables_dir).where(F.col("installment_num") == installment)


def credit_label_curve(silver_history: DataFrame, cutoff: str = COHORT_CUTOFF, threshold: int = DEFAULT_DPD) -> DataFrame:
    """Point-in-time bad rate by month on book over the cohort of a silver history, sorted
    by month on book; every row weighs the same and installment 10 is included."""
    return curves.bad_rate_by_mob(flag_rows(cohort(silver_history, cutoff), threshold)).orderBy("mob")


def credit_label_analysis(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = COHORT_CUTOFF,
    threshold: int = DEFAULT_DPD,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    workspace: str | None = None,
) -> DataFrame:
    """Build bronze and silver for the range, read the whole silver history back as one
    table and return the cohort's bad-rate curve by month on book, sorted by month on book.
    This is the curve the label's month on book is chosen from."""
    store = LayerStore(spark, workspace or new_workspace(spark, "credit_label_analysis"))
    run_backfill(store, read_feed(spark, tables_dir), month_spine(start, end), layers=("bronze", "silver"))
    return credit_label_curve(store.read_layer_all(SILVER), cutoff, threshold)


def bad_rate_by_vintage_mob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort bad rate per start-month vintage and month on book, with the rows behind each rate."""
    return curves.bad_rate_by_vintage_mob(flagged_cohort(spark, tables_dir))


def bad_rate_threshold_grid(spark: SparkSession, tables_dir: str, thresholds: tuple[int, ...] = THRESHOLD_GRID) -> DataFrame:
    """Cohort bad rate per month on book for each days-past-due threshold of the grid, in one pass."""
    return curves.bad_rate_threshold_grid(cohort(silver_range(spark, tables_dir), COHORT_CUTOFF), thresholds)


def ever_bad_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month on book: cohort loans observed there and the share already bad at or before it."""
    return curves.ever_bad_curve(flagged_cohort(spark, tables_dir))


def first_bad_mob_per_loan(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_DPD) -> DataFrame:
    """For every loan that reaches the threshold: the first month on book (and date) at which it does."""
    return curves.first_bad_mob(silver_range(spark, tables_dir), threshold)


def sampled_bad_rate_by_mob(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """The cohort curve estimated from a hash sample of whole loans."""
    return curves.bad_rate_by_mob(sample_loans(flagged_cohort(spark, tables_dir), fraction))


def calendar_sensitive_labels(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_DPD, mob: int = DEFAULT_MOB) -> DataFrame:
    """Rows at the label's month on book in arrears but under the threshold because the
    months just before the snapshot were short."""
    s = silver_range(spark, tables_dir)
    return s.where(
        (F.col("mob") == mob)
        & (F.col("overdue_amt") > 0)
        & (F.col("installments_missed") > 0)
        & (F.col("dpd") < threshold)
    ).select("loan_id", "snapshot_date", "installments_missed", "dpd")


def label_store_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the standard label store of the backfill range."""
    return gold_range(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


def table_preview(spark: SparkSession, tables_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """A repeatable preview: the first rows by snapshot, loan, customer and label."""
    return gold_range(spark, tables_dir).orderBy("snapshot_date", "loan_id", "Customer_ID", "label").limit(rows)


def customer_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borrower: loans labelled, loans labelled bad and the first label date."""
    per_loan = gold_range(spark, tables_dir).groupBy("Customer_ID", "loan_id").agg(
        F.max("label").alias("bad"), F.min("snapshot_date").alias("first_date")
    )
    return per_loan.groupBy("Customer_ID").agg(
        F.count("loan_id").alias("labelled_loans"),
        F.count(F.when(F.col("loan_id").isNotNull() & (F.col("bad") == 1), 1)).alias("bad_loans"),
        F.min("first_date").alias("first_label_date"),
    )


_COHORT = "SELECT *, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag FROM silver_range WHERE loan_start_date < DATE '2024-01-01'"

# Cohort rows (started before 2024-01-01) flagged at threshold 30.
FLAGGED_COHORT_SQL = with_silver(f"SELECT {SILVER_COLUMNS_SQL}, dpd_flag FROM ({_COHORT})")

# Flagged cohort rows at installment 10.
FINAL_INSTALLMENT_SQL = with_silver(f"SELECT {SILVER_COLUMNS_SQL}, dpd_flag FROM ({_COHORT}) WHERE installment_num = 10")

# Cohort bad rate per month on book.
CREDIT_LABEL_ANALYSIS_SQL = with_silver(f"SELECT mob, avg(dpd_flag)::DOUBLE AS bad_rate FROM ({_COHORT}) GROUP BY mob ORDER BY mob")

# Cohort bad rate per start month and month on book.
BAD_RATE_BY_VINTAGE_MOB_SQL = with_silver(
    f"SELECT CAST(date_trunc('month', loan_start_date) AS DATE) AS vintage, mob, count(*) AS row_count, "
    f"avg(dpd_flag)::DOUBLE AS bad_rate FROM ({_COHORT}) GROUP BY ALL"
)

# Cohort bad rate per threshold in (1, 30, 60, 90) and month on book.
BAD_RATE_THRESHOLD_GRID_SQL = with_silver(
    f"SELECT t.t AS dpd_threshold, mob, avg(CASE WHEN dpd >= t.t THEN 1 ELSE 0 END)::DOUBLE AS bad_rate "
    f"FROM ({_COHORT}) c, (VALUES (1), (30), (60), (90)) t(t) GROUP BY ALL"
)

# Loans observed and loans ever bad (dpd >= 30 at or before) per month on book.
EVER_BAD_CURVE_SQL = with_silver(
    f"""SELECT m.mob, count(*) AS observed,
           count(*) FILTER (WHERE f.first_bad IS NOT NULL AND f.first_bad <= m.mob) AS ever_bad,
           (count(*) FILTER (WHERE f.first_bad IS NOT NULL AND f.first_bad <= m.mob) / count(*))::DOUBLE AS ever_bad_rate
    FROM (SELECT DISTINCT loan_id, mob FROM ({_COHORT}) WHERE loan_id IS NOT NULL) m
    LEFT JOIN (SELECT loan_id, min(mob) AS first_bad FROM ({_COHORT}) WHERE dpd >= 30 GROUP BY loan_id) f USING (loan_id)
    GROUP BY m.mob"""
)

# First month on book (and its first date) at which each loan reaches 30 days past due.
FIRST_BAD_MOB_PER_LOAN_SQL = with_silver(
    """SELECT loan_id, min(mob) AS first_bad_mob, arg_min(snapshot_date, (mob, snapshot_date)) AS first_bad_date
    FROM silver_range WHERE loan_id IS NOT NULL AND dpd >= 30 GROUP BY loan_id"""
)

# Rows at month on book 6 in arrears yet under 30 days past due.
CALENDAR_SENSITIVE_LABELS_SQL = with_silver(
    "SELECT loan_id, snapshot_date, installments_missed, dpd FROM silver_range "
    "WHERE mob = 6 AND overdue_amt > 0 AND installments_missed > 0 AND dpd < 30"
)

_GOLD = "SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date FROM silver_range WHERE mob = 6"

# Number of rows in the standard label store of the range.
LABEL_STORE_COUNT_SQL = with_silver(f"SELECT count(*) AS row_count FROM ({_GOLD})")

# First 20 label rows by snapshot_date, loan_id, Customer_ID, label.
TABLE_PREVIEW_SQL = with_silver(
    f"SELECT * FROM ({_GOLD}) ORDER BY snapshot_date NULLS FIRST, loan_id NULLS FIRST, Customer_ID NULLS FIRST, label NULLS FIRST LIMIT 20"
)

# Per borrower: loans labelled, loans labelled bad, first label date.
CUSTOMER_LABEL_SUMMARY_SQL = with_silver(
    f"""SELECT Customer_ID, count(DISTINCT loan_id) AS labelled_loans,
           count(DISTINCT CASE WHEN label = 1 THEN loan_id END) AS bad_loans,
           min(snapshot_date) AS first_label_date
    FROM ({_GOLD}) GROUP BY Customer_ID"""
)
