"""Approximate reports built on mergeable sketches and hash sampling.

* distinct borrowers: a Theta sketch per month (exact until it holds 2^14 entries, about
  0.8% relative error beyond); sketches merge across tasks, so no distinct set is shuffled;
* days-past-due quantiles: ``percentile_approx`` (a Greenwald-Khanna summary) with a rank
  error of 1/10,000 of the rows;
* largest balance shares: exact per-borrower sums, whose output is one row per borrower;
* sampled curves: whole loans kept by a hash of their id, so a loan is in or out with all of
  its rows and sampling needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THETA_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_customers(silver: DataFrame) -> DataFrame:
    """Per month: distinct non-NULL borrower texts estimated with a Theta sketch.

    Sketches skip empty text, so every text gets a character in front."""
    return silver.groupBy("snapshot_date").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "Customer_ID"), THETA_LG_ENTRIES)).cast("long").alias("customers")
    )


def approx_dpd_quantiles(silver: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per month: delinquent rows and approximate days-past-due quantiles."""
    q = F.percentile_approx("dpd", list(probabilities), QUANTILE_ACCURACY)
    names = ["p50", "p90", "p99"]
    return (
        silver.where(F.col("dpd") > 0)
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("snapshot_date", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def balance_by_customer(silver: DataFrame) -> DataFrame:
    """Summed balance per non-NULL borrower."""
    return (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.sum(F.col("balance").cast("double")).alias("balance_sum"))
    )


def top_balance_shares(per_customer: DataFrame, total: float, min_share: float) -> DataFrame:
    """Borrowers whose share of ``total`` is at least ``min_share``."""
    share = F.col("balance_sum") / F.lit(total)
    return per_customer.select("Customer_ID", share.alias("balance_share")).where(F.col("balance_share") >= min_share)


def sample_loans(rows: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Rows of a pseudo-random ``fraction`` of distinct loan ids, each loan whole."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("loan_id")), F.lit(SAMPLE_BUCKETS))
    return rows.where(F.col("loan_id").isNotNull() & (bucket < int(fraction * SAMPLE_BUCKETS)))
