"""Approximate reports over the silver rows of the backfill range: distinct borrowers per
month, days-past-due quantiles of delinquent rows and the borrowers with the largest shares
of outstanding balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import approx
from loanlake.plans.inputs import silver_range
from loanlake.plans.silver_sql import with_silver
from loanlake.session import shared_root

# Borrowers holding at least this share of all outstanding balance are reported.
MIN_BALANCE_SHARE = 0.01


def approx_distinct_customers_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct borrowers (exact text) per snapshot month of the range."""
    return approx.approx_distinct_customers(silver_range(spark, tables_dir))


def approx_dpd_quantiles_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delinquent rows per month with the estimated median, 90th and 99th percentile of days past due."""
    return approx.approx_dpd_quantiles(silver_range(spark, tables_dir))


def approx_top_customers_by_balance(spark: SparkSession, tables_dir: str, min_share: float = MIN_BALANCE_SHARE) -> DataFrame:
    """Borrowers whose share of the range's summed balance is at least ``min_share``.

    Per-borrower sums are computed once and checkpointed; the grand total is a single
    number taken from them, and the filter runs over the checkpointed sums.
    """
    per_customer = approx.balance_by_customer(silver_range(spark, tables_dir))
    shared_root(spark)
    per_customer = per_customer.checkpoint()
    total = per_customer.agg(F.sum("balance_sum").alias("t")).collect()[0]["t"]
    if not total:
        return per_customer.select("Customer_ID", F.lit(None).cast("double").alias("balance_share")).limit(0)
    return approx.top_balance_shares(per_customer, float(total), min_share)


# Exact distinct non-NULL Customer_ID per month (the estimate must be close to it).
APPROX_DISTINCT_CUSTOMERS_BY_SNAPSHOT_SQL = with_silver(
    "SELECT snapshot_date, count(DISTINCT Customer_ID) AS customers FROM silver_range GROUP BY snapshot_date"
)
