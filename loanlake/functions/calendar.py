"""Monthly snapshot calendar.

A backfill covers the first days of months from the start date's month through the end
date, inclusive. A mid-month start is rounded down, a mid-month end keeps its month, and a
start month beginning after the end gives no months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.params import parse_day


def month_spine(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """First-of-month dates of a range given as parameters; bad text raises ``ValueError``."""
    first = parse_day(start) if isinstance(start, str) else start
    last = parse_day(end) if isinstance(end, str) else end
    current = first.replace(day=1)
    months = []
    while current <= last:
        months.append(current)
        current = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def month_spine_frame(spark: SparkSession, months: list[dt.date], name: str = "snapshot_date") -> DataFrame:
    """The calendar as a one-column ``DataFrame``; its size is that of the parameter range."""
    schema = T.StructType([T.StructField(name, T.DateType(), False)])
    return spark.createDataFrame([(m,) for m in months], schema)


def month_sequence(start: Column, end: Column) -> Column:
    """Array of first-of-month dates from ``start``'s month through ``end``; empty when the
    start month begins after ``end`` and NULL when either bound is NULL."""
    first = F.trunc(start, "month")
    return F.when(
        first <= end,
        F.sequence(first, end, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def month_index(day: Column) -> Column:
    """Months since year 0, for whole-month differences that ignore the day."""
    return F.year(day) * 12 + F.month(day)
