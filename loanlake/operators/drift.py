"""Drift of numeric columns between ranges of months, from stored monthly counts.

A month's summary counts, for each column, the values of every bin: missing, zero, infinite, or one bin
for each sign and power of two. Counts add up, so any two ranges of months can be compared without
reading their rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("bin", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
MISSING = "missing"
#: Shares below this one count as this one, so that a bin which one side lacks has a finite weight.
LEAST_SHARE = 0.0001


def value_bin(value: Column) -> Column:
    """The bin of a number, such as ``+3`` for 8 up to below 16."""
    v = value.cast("double")
    size = F.abs(v)
    near = F.floor(F.log2(size))  # may be off by one next to a power of two
    power = F.when(F.pow(F.lit(2.0), near) > size, near - 1).when(F.pow(F.lit(2.0), near + 1) <= size, near + 1).otherwise(near)
    sign = F.when(v > 0, "+").otherwise("-")
    return F.when(v.isNull() | F.isnan(v), MISSING).when(v == 0, "zero").when(size == float("inf"), F.concat(sign, F.lit("infinity"))).otherwise(F.concat(sign, power.cast("string")))


def monthly_summaries(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values per snapshot date, column and bin."""
    bins = F.array(*[F.struct(F.lit(c).alias("column_name"), value_bin(F.col(c)).alias("bin")) for c in columns])
    return typed.select("snapshot_date", F.inline(bins)).groupBy("snapshot_date", "column_name", "bin").agg(F.count("*").alias("n")).select(*SUMMARY_SCHEMA.fieldNames())


def drift_index(base: DataFrame, summaries: DataFrame) -> DataFrame:
    """How far each month of ``summaries`` is from all of ``base``: the population stability index over
    the bins that either of them has. Also the month's rows and its share of missing values."""
    shares = lambda counts, *keys: counts.join(counts.groupBy("column_name", *keys).agg(F.sum("n").alias("total")), ["column_name", *keys])
    before = shares(base.groupBy("column_name", "bin").agg(F.sum("n").alias("n"))).select("column_name", "bin", (F.col("n") / F.col("total")).alias("p"))
    months = summaries.groupBy("column_name", "snapshot_date").agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("bin") == MISSING, F.col("n")).otherwise(0)).alias("missing"))
    bins = months.join(before.select("column_name", "bin"), "column_name").select("column_name", "snapshot_date", "bin").union(summaries.select("column_name", "snapshot_date", "bin")).distinct()
    p, q = (F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(LEAST_SHARE)) for share in (F.col("p"), F.col("n") / F.col("row_count")))
    compared = bins.join(months, ["column_name", "snapshot_date"]).join(before, ["column_name", "bin"], "left").join(summaries, ["column_name", "snapshot_date", "bin"], "left")
    found = compared.groupBy("column_name", "snapshot_date", "row_count", "missing").agg(F.sum((q - p) * F.log(q / p)).alias("drift"))
    return found.select("column_name", "snapshot_date", "row_count", (F.col("missing") / F.col("row_count")).alias("missing_share"), "drift")
