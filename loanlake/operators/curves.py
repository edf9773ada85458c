"""Bad-rate curves by month on book.

A point-in-time curve averages the bad flag of every row at a month on book, each row
weighted equally and repeats included. The ever-bad curve instead counts loans that have
been bad at or before each month on book, so a cured loan stays bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.labels import bad_flag


def bad_rate_by_mob(flagged: DataFrame) -> DataFrame:
    """``(mob, bad_rate)`` from rows carrying ``dpd_flag``."""
    return flagged.groupBy("mob").agg(F.avg("dpd_flag").cast("double").alias("bad_rate"))


def bad_rate_by_vintage_mob(flagged: DataFrame) -> DataFrame:
    """Curves split by start month (vintage)."""
    return (
        flagged.withColumn("vintage", F.trunc("loan_start_date", "month"))
        .groupBy("vintage", "mob")
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg("dpd_flag").cast("double").alias("bad_rate"))
    )


def bad_rate_threshold_grid(rows: DataFrame, thresholds: tuple[int, ...]) -> DataFrame:
    """One curve per threshold, all computed in a single aggregation."""
    rates = rows.groupBy("mob").agg(
        *[F.avg(bad_flag(F.col("dpd"), t)).cast("double").alias(f"rate_{t}") for t in thresholds]
    )
    grid = F.array(
        *[F.struct(F.lit(t).cast("int").alias("dpd_threshold"), F.col(f"rate_{t}").alias("bad_rate")) for t in thresholds]
    )
    return rates.select("mob", F.explode(grid).alias("g")).select("g.dpd_threshold", "mob", "g.bad_rate")


def ever_bad_curve(flagged: DataFrame) -> DataFrame:
    """Per month on book: loans observed there, and those bad at or before it.

    Rows are reduced to one per loan and month on book (combining repeated copies inside
    every task before the shuffle), then a running maximum over each loan's months marks the
    loan bad from its first bad month onward. No window partition grows with the portfolio
    or with the number of copies of a row.
    """
    per_mob = (
        flagged.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id", "mob")
        .agg(F.max("dpd_flag").alias("bad"))
    )
    so_far = Window.partitionBy("loan_id").orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = per_mob.withColumn("ever", F.max("bad").over(so_far))
    return (
        marked.groupBy("mob")
        .agg(F.count(F.lit(1)).alias("observed"), F.count(F.when(F.col("ever") == 1, 1)).alias("ever_bad"))
        .withColumn("ever_bad_rate", (F.col("ever_bad") / F.col("observed")).cast("double"))
    )


def first_bad_mob(silver: DataFrame, threshold: int) -> DataFrame:
    """Smallest month on book at which each loan reaches the threshold, with its first date."""
    first = (
        silver.where(F.col("loan_id").isNotNull() & (F.col("dpd") >= threshold))
        .groupBy("loan_id")
        .agg(F.min(F.struct("mob", "snapshot_date")).alias("first"))
    )
    return first.select("loan_id", F.col("first.mob").alias("first_bad_mob"), F.col("first.snapshot_date").alias("first_bad_date"))
