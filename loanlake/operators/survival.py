"""How long loans stay free of default, counting each only while it is observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_default(silver: DataFrame, threshold: int) -> DataFrame:
    """Per month on book: loans at risk, defaults among them, and the share free of default so far.

    A loan enters the risk set after the first month on book at which it is seen and leaves it after its
    default or the last one seen; one in default when first seen never enters. The share is the product
    of each month's share of loans without default (the Kaplan-Meier estimate). Loans are reduced to
    counts per month on book, so the running sums see one row for each."""
    loans = silver.where("loan_id IS NOT NULL").groupBy("loan_id").agg(
        F.min("mob").alias("first"), F.max("mob").alias("highest"), F.min(F.when(F.col("dpd") >= threshold, F.col("mob"))).alias("default"), F.collect_set("mob").alias("seen")
    )
    enters = F.col("default").isNull() | (F.col("default") > F.col("first"))
    event = lambda mob, **counts: F.struct(mob.alias("mob"), *[F.lit(counts.get(c, 0)).alias(c) for c in ("entered", "left", "defaults")])
    last = F.coalesce("default", "highest")
    risks = F.when(enters, F.array(event(F.col("first"), entered=1), F.struct(last.alias("mob"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.col("default").isNotNull().cast("int").alias("defaults")))).otherwise(F.array())
    events = loans.select(F.inline(F.concat(F.transform("seen", lambda m: event(m)), risks)))
    months = events.groupBy("mob").agg(*[F.sum(c).alias(c) for c in ("entered", "left", "defaults")])
    earlier = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = months.withColumn("at_risk", F.sum(F.col("entered") - F.col("left")).over(earlier)).where("at_risk > 0")
    so_far = F.product(1 - F.col("defaults") / F.col("at_risk")).over(Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("mob", "at_risk", "defaults", so_far.alias("default_free"))
