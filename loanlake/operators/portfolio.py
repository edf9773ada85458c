"""Portfolio reports over silver rows: totals, distributions, exposure and rankings.

Distinct-loan counts are computed in two aggregation levels (first per key and loan, then per
key) instead of ``countDistinct`` next to other aggregates, which would make Spark expand
every row once per distinct group. Both levels aggregate partially before their shuffle, so
a borrower holding a large share of all rows does not end up in one task.

Top-k rankings filter ``row_number() <= k``: Spark then keeps only the k best rows per group
in each task before the shuffle (a partial window group limit), so no task sees a whole
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.buckets import dpd_bucket
from loanlake.functions.calendar import month_index

TOP_K = 10


def _double(c: str):
    return F.col(c).cast("double")


def portfolio_arrears_summary(silver: DataFrame) -> DataFrame:
    """Per month: rows, distinct loans, balance, rows in arrears and arrears amount."""
    arrears = F.col("overdue_amt") > 0
    per_loan = silver.groupBy("snapshot_date", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_double("balance")).alias("balance"),
        F.count(F.when(arrears, 1)).alias("arrears_rows"),
        F.sum(F.when(arrears, _double("overdue_amt"))).alias("arrears"),
    )
    return per_loan.groupBy("snapshot_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("loan_id").alias("loans"),
        F.sum("balance").alias("balance_sum"),
        F.sum("arrears_rows").alias("arrears_rows"),
        F.coalesce(F.sum("arrears"), F.lit(0.0)).alias("arrears_sum"),
    )


def dpd_bucket_distribution(silver: DataFrame) -> DataFrame:
    """Per month and bucket: rows and summed arrears."""
    return (
        silver.withColumn("dpd_bucket", dpd_bucket(F.col("dpd")))
        .groupBy("snapshot_date", "dpd_bucket")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(_double("overdue_amt")).alias("overdue_sum"))
    )


def customer_exposure_by_snapshot(silver: DataFrame) -> DataFrame:
    """Per borrower (NULL its own group) and month: distinct loans, balance and worst dpd."""
    per_loan = silver.groupBy("Customer_ID", "snapshot_date", "loan_id").agg(
        F.sum(_double("balance")).alias("balance"), F.max("dpd").alias("dpd")
    )
    return per_loan.groupBy("Customer_ID", "snapshot_date").agg(
        F.count("loan_id").alias("loans"),
        F.sum("balance").alias("balance_sum"),
        F.max("dpd").alias("max_dpd"),
    )


def top_overdue_loans(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per month, the k loans with the largest arrears (each loan at its largest), ties by loan id."""
    per_loan = (
        silver.where(F.col("loan_id").isNotNull())
        .groupBy("snapshot_date", "loan_id")
        .agg(F.max("overdue_amt").alias("overdue_amt"))
    )
    rank = Window.partitionBy("snapshot_date").orderBy(F.col("overdue_amt").desc(), F.col("loan_id").asc())
    return (
        per_loan.withColumn("rank_no", F.row_number().over(rank))
        .where(F.col("rank_no") <= k)
        .select("snapshot_date", "rank_no", "loan_id", "overdue_amt")
    )


def top_exposure_customers(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per month, the k borrowers with the largest summed balance, ties by borrower id."""
    per_customer = (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("snapshot_date", "Customer_ID")
        .agg(F.sum(_double("balance")).alias("balance_sum"))
    )
    rank = Window.partitionBy("snapshot_date").orderBy(F.col("balance_sum").desc(), F.col("Customer_ID").asc())
    return (
        per_customer.withColumn("rank_no", F.row_number().over(rank))
        .where(F.col("rank_no") <= k)
        .select("snapshot_date", "rank_no", "Customer_ID", "balance_sum")
    )


def vintage_balance_runoff(silver: DataFrame) -> DataFrame:
    """Per vintage and month on book: rows, balance, principal and their ratio."""
    return (
        silver.where(F.col("loan_start_date").isNotNull())
        .withColumn("vintage", F.trunc("loan_start_date", "month"))
        .groupBy("vintage", "mob")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(_double("balance")).alias("balance_sum"),
            F.sum(_double("loan_amt")).alias("principal_sum"),
        )
        .withColumn(
            "runoff",
            F.when(F.col("principal_sum") != 0, F.col("balance_sum") / F.col("principal_sum")).cast("double"),
        )
    )


def loan_lifecycle_summary(silver: DataFrame, threshold: int) -> DataFrame:
    """One summary row per loan id."""
    return (
        silver.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("mob").alias("max_mob"),
            F.max("dpd").alias("max_dpd"),
            F.max(F.when(F.col("dpd") >= threshold, 1).otherwise(0)).alias("ever_bad"),
        )
    )


def installment_sequence_check(silver: DataFrame) -> DataFrame:
    """Rows whose installment number differs from whole months since the loan started."""
    expected = (month_index(F.col("snapshot_date")) - month_index(F.col("loan_start_date"))).cast("int")
    return (
        silver.where(F.col("loan_start_date").isNotNull())
        .withColumn("expected", expected)
        .where(F.col("installment_num") != F.col("expected"))
        .select("loan_id", "snapshot_date", "installment_num", "expected")
    )
