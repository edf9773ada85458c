"""Jobs that follow loans from month to month: spells in arrears, arrears that do not add up, and how
well early arrears predict the final outcome.

Rows are first reduced to one per loan and month, partially in every task, so repeated rows change
nothing and a window over one loan stays as small as its number of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_index, month_spine
from loanlake.operators import batches
from loanlake.params import BACKFILL_END, BACKFILL_START, FINAL_INSTALLMENT
from loanlake.plans.analysis import flagged_cohort
from loanlake.plans.inputs import silver_range
from loanlake.plans.silver_sql import with_silver
from loanlake.sources.feed import read_feed, read_manifest

#: Arrears may differ from the expected amount by this much before they are reported.
TOLERANCE = 0.005


def arrears_episodes(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Each loan's unbroken spells of months in arrears: how long, how bad, and whether cured."""
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    months = (
        silver_range(spark, tables_dir, start, end).where("loan_id IS NOT NULL").groupBy("loan_id", "snapshot_date")
        .agg(F.max("overdue_amt").alias("overdue"), F.max("dpd").alias("dpd"))
        .withColumn("followed", F.coalesce(F.lead("snapshot_date").over(by_month) == F.add_months("snapshot_date", 1), F.lit(False)))
    )
    # Consecutive months keep the same distance to their number among the loan's months in arrears.
    spells = months.where("overdue > 0").withColumn("spell", month_index(F.col("snapshot_date")) - F.row_number().over(by_month))
    last = F.lit(month_spine(start, end)[-1])
    outcome = F.when(F.col("end_month") == last, "ongoing").when(F.col("followed"), "cured").otherwise("unobserved")
    return (
        spells.groupBy("loan_id", "spell")
        .agg(
            F.min("snapshot_date").alias("start_month"), F.max("snapshot_date").alias("end_month"), F.count("*").cast("int").alias("months"),
            F.max("overdue").alias("max_overdue"), F.max("dpd").alias("max_dpd"), F.max_by("followed", "snapshot_date").alias("followed"),
        )
        .select("loan_id", "start_month", "end_month", "months", "max_overdue", "max_dpd", outcome.alias("outcome"))
    )


def _amount(name: str) -> Column:
    """The exact source text as a 64-bit number, NULL unless it is a finite one."""
    value = F.trim(F.col(name)).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def arrears_continuity_check(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Loan snapshots whose arrears are not last month's plus the amount due less the amount paid.

    The latest delivery of each snapshot counts. A month with any of the four amounts missing is left out."""
    versions = batches.keyed_versions(read_feed(spark, tables_dir), read_manifest(spark, tables_dir))
    current = batches.latest_versions(versions.where(F.col("snapshot_key").isin(month_spine(start, end))))
    amounts = current.select("loan_id", "snapshot_date", *[_amount(c).alias(c) for c in ("due_amt", "paid_amt", "overdue_amt")])
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    follows = F.lag("snapshot_date").over(by_month) == F.add_months("snapshot_date", -1)
    expected = F.when(follows, F.lag("overdue_amt").over(by_month)) + F.col("due_amt") - F.col("paid_amt")
    checked = amounts.select("loan_id", "snapshot_date", expected.alias("expected_overdue"), "overdue_amt")
    return checked.withColumn("difference", F.col("overdue_amt") - F.col("expected_overdue")).where(F.abs("difference") > TOLERANCE)


def label_month_evaluation(spark: SparkSession, tables_dir: str, final: int = FINAL_INSTALLMENT) -> DataFrame:
    """How well being bad at each earlier month on book predicts being bad at the final installment."""
    rows = flagged_cohort(spark, tables_dir).where(F.col("loan_id").isNotNull() & (F.col("mob") <= final))
    loans = rows.groupBy("loan_id", "mob").agg(F.max("dpd_flag").alias("bad"))
    outcome = F.max(F.when(F.col("mob") == final, F.col("bad"))).over(Window.partitionBy("loan_id"))
    known = loans.withColumn("actual", outcome).where(F.col("actual").isNotNull() & (F.col("mob") < final))
    counts = known.groupBy("mob").agg(
        F.count("*").alias("loans"), F.sum("actual").alias("actual_bad"), F.sum("bad").alias("flagged"), F.sum(F.col("actual") * F.col("bad")).alias("caught")
    )
    return counts.select("*", F.try_divide("caught", "actual_bad").alias("capture_rate"), F.try_divide("caught", "flagged").alias("hit_rate"))


# Spells of consecutive months with arrears per loan, found from months whose predecessor has none.
ARREARS_EPISODES_SQL = with_silver(
    """, m AS (SELECT loan_id, snapshot_date AS d, max(overdue_amt) AS o, max(dpd) AS dpd FROM silver_range WHERE loan_id IS NOT NULL GROUP BY ALL),
    a AS (SELECT * FROM m WHERE o > 0),
    s AS (SELECT loan_id, d AS first FROM a WHERE NOT EXISTS (SELECT 1 FROM a p WHERE p.loan_id = a.loan_id AND p.d = a.d - INTERVAL 1 MONTH)),
    e AS (SELECT a.loan_id, (SELECT max(first) FROM s WHERE s.loan_id = a.loan_id AND first <= a.d) AS start_month, max(d) AS end_month,
                 CAST(count(*) AS INTEGER) AS months, max(o) AS max_overdue, max(dpd) AS max_dpd FROM a GROUP BY ALL)
    SELECT *, CASE WHEN end_month = DATE '2024-12-01' THEN 'ongoing'
                   WHEN EXISTS (SELECT 1 FROM m WHERE m.loan_id = e.loan_id AND m.d = e.end_month + INTERVAL 1 MONTH) THEN 'cured'
                   ELSE 'unobserved' END AS outcome FROM e"""
)

# Loans with a known outcome at installment 10, per earlier month on book: bad then, bad now, bad at both.
LABEL_MONTH_EVALUATION_SQL = with_silver(
    """, l AS (SELECT loan_id, mob, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS bad FROM silver_range
               WHERE loan_start_date < DATE '2024-01-01' AND loan_id IS NOT NULL GROUP BY ALL)
    SELECT l.mob, count(*) AS loans, sum(f.bad) AS actual_bad, sum(l.bad) AS flagged, sum(f.bad * l.bad) AS caught,
           sum(f.bad * l.bad) / nullif(sum(f.bad), 0) AS capture_rate, sum(f.bad * l.bad) / nullif(sum(l.bad), 0) AS hit_rate
    FROM l JOIN l f ON f.loan_id = l.loan_id AND f.mob = 10 WHERE l.mob < 10 GROUP BY l.mob"""
)
