"""Loan-history reports: month-over-month movement, roll rates between days-past-due buckets
and gaps in a loan's monthly history.

Each report first reduces silver to one row per loan and month, aggregating partially in
every task so that repeated copies are combined before any shuffle, then looks at a loan's
neighbouring months with ``lag``/``lead`` over a window partitioned by loan. After the
reduction a loan has at most one row per month, so window partitions stay small however
large the portfolio is or however often a row was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.buckets import dpd_bucket
from loanlake.functions.calendar import month_spine_frame


def _by_loan() -> Window:
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def loan_months(silver: DataFrame) -> DataFrame:
    """Distinct (loan, month) pairs of rows with a loan id.

    The reduction combines repeated copies inside every task before its shuffle, so even a
    loan delivered in a very large number of copies reaches the per-loan window as at most
    one row per month.
    """
    return silver.where(F.col("loan_id").isNotNull()).select("loan_id", "snapshot_date").distinct()


def snapshot_month_over_month(spark: SparkSession, silver: DataFrame, months: list[dt.date]) -> DataFrame:
    """Loans present, new and dropped per month of ``months`` (consecutive first days)."""
    present = loan_months(silver)
    w = _by_loan()
    prev = F.lag("snapshot_date").over(w)
    nxt = F.lead("snapshot_date").over(w)
    marked = present.select(
        "snapshot_date",
        F.when(prev.isNull() | (prev != F.add_months("snapshot_date", -1)), 1).otherwise(0).alias("is_new"),
        F.when(nxt.isNull() | (nxt != F.add_months("snapshot_date", 1)), 1).otherwise(0).alias("leaves"),
    )
    events = marked.select(
        F.explode(
            F.array(
                F.struct(F.col("snapshot_date").alias("month"), F.lit(1).alias("loans"), F.col("is_new").alias("new"), F.lit(0).alias("dropped")),
                F.struct(F.add_months("snapshot_date", 1).alias("month"), F.lit(0).alias("loans"), F.lit(0).alias("new"), F.col("leaves").alias("dropped")),
            )
        ).alias("e")
    ).select("e.*")
    counts = events.groupBy("month").agg(
        F.sum("loans").cast("long").alias("loans"),
        F.sum("new").cast("long").alias("new_loans"),
        F.sum("dropped").cast("long").alias("dropped_loans"),
    )
    spine = month_spine_frame(spark, months, "month")
    return spine.join(counts, "month", "left").select(
        F.col("month").alias("snapshot_date"),
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("new_loans", F.lit(0)).cast("long").alias("new_loans"),
        F.coalesce("dropped_loans", F.lit(0)).cast("long").alias("dropped_loans"),
    )


def dpd_roll_rate_matrix(silver: DataFrame) -> DataFrame:
    """Loans moving between buckets from the previous month to each month."""
    per_month = (
        silver.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id", "snapshot_date")
        .agg(F.max("dpd").alias("dpd"))
        .withColumn("bucket", dpd_bucket(F.col("dpd")))
    )
    w = _by_loan()
    moves = per_month.select(
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("bucket").over(w).alias("from_bucket"),
        F.col("bucket").alias("to_bucket"),
    ).where(F.col("prev_date") == F.add_months("snapshot_date", -1))
    return moves.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))


def loan_history_gaps(silver: DataFrame) -> DataFrame:
    """First-of-month dates strictly between a loan's observed months with no row."""
    present = loan_months(silver)
    nxt = F.lead("snapshot_date").over(_by_loan())
    pairs = present.select("loan_id", "snapshot_date", nxt.alias("next_date")).where(
        F.col("next_date") > F.add_months("snapshot_date", 1)
    )
    missing = F.sequence(
        F.trunc(F.add_months("snapshot_date", 1), "month"),
        F.add_months(F.col("next_date"), -1),
        F.expr("INTERVAL 1 MONTH"),
    )
    return pairs.select("loan_id", F.explode(missing).alias("missing_month"))
