"""Arrears measures of typed snapshot rows (the silver enrichment).

In order: ``mob`` copies ``installment_num``; ``installments_missed`` divides arrears by the
amount due; every NULL or NaN numeric value then becomes 0; finally ``first_missed_date``
and ``dpd`` are derived from the filled values. ``dpd`` is not filled: NULL days past due
stay NULL and are labelled good downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import arrears as A
from loanlake.operators.schema import enforce_schema, numeric_fill

ARREARS_COLUMNS = ("mob", "installments_missed", "first_missed_date", "dpd")


def derive_arrears(typed: DataFrame) -> DataFrame:
    """Add ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``; no row is dropped.

    All measures are built from the typed columns in one projection; the filled amounts and
    the missed count appear in several expressions and are evaluated once by code
    generation's common-subexpression elimination.
    """
    fills = numeric_fill(typed)
    missed = F.coalesce(A.installments_missed(F.col("overdue_amt"), F.col("due_amt")), F.lit(0))
    first = A.first_missed_date(F.col("snapshot_date"), missed)
    dpd = A.days_past_due(fills["overdue_amt"], F.col("snapshot_date"), first)
    return typed.select(
        *[fills.get(c, F.col(c)).alias(c) for c in typed.columns],
        F.coalesce(F.col("installment_num"), F.lit(0)).alias("mob"),
        missed.alias("installments_missed"),
        first.alias("first_missed_date"),
        dpd.alias("dpd"),
    )


def to_silver(feed_rows: DataFrame) -> DataFrame:
    """Type raw feed rows and add the arrears measures: the silver transform of one row."""
    return derive_arrears(enforce_schema(feed_rows))
