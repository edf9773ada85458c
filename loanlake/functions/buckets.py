"""Days-past-due buckets used by distribution and roll-rate reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dpd_bucket(dpd: Column) -> Column:
    """'current' (0), '1-29', '30-59', '60-89', '90+', or 'unknown' for NULL."""
    return (
        F.when(dpd.isNull(), F.lit("unknown"))
        .when(dpd <= 0, F.lit("current"))
        .when(dpd < 30, F.lit("1-29"))
        .when(dpd < 60, F.lit("30-59"))
        .when(dpd < 90, F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )
