"""Selecting monthly snapshots from the raw feed.

A feed row belongs to snapshot ``D`` when its ``snapshot_date`` text, trimmed, parses as a
``year-month-day`` date equal to ``D``. Rows dated another day, in another form or NULL
belong to no snapshot. The match is on dates, so it does not depend on a time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.parsing import parse_date

SNAPSHOT_KEY = "snapshot_month"


def snapshot_key() -> Column:
    """The feed row's snapshot date parsed from its trimmed text."""
    return parse_date(F.col("snapshot_date"))


def select_snapshots(feed: DataFrame, months: list[dt.date], key: str | None = None) -> DataFrame:
    """Feed rows of the given snapshot dates, each copy kept; with ``key`` the parsed date is
    added under that name (used to partition the bronze layer)."""
    parsed = snapshot_key()
    if key:
        return feed.withColumn(key, parsed).where(F.col(key).isin(months))
    return feed.where(parsed.isin(months))
