"""Arrears arithmetic on typed snapshot rows.

* installments missed: the ceiling of arrears over the amount due, dividing the 32-bit
  amounts as doubles. It is undefined (NULL, later filled with 0) when the amount due is 0
  or NULL, or when the ceiling falls outside the 32-bit range.
* first missed date: the snapshot date moved back by the missed count in calendar months,
  clamped to the end of a shorter month; the offset is capped at 12,000 months so that one
  absurd ratio cannot overflow the date range. NULL unless the count is positive.
* days past due: days from the first missed date to the snapshot date when arrears are
  positive, else 0. It stays NULL when arrears are positive but there is no first missed
  date (zero, NULL or negative amount due), and such rows are labelled good.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.parsing import INT_MAX, INT_MIN

MAX_MONTH_OFFSET = 12000


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Ceiling of arrears over the amount due as doubles; NULL when undefined or beyond 32 bits."""
    ratio = F.try_divide(overdue_amt.cast("double"), due_amt.cast("double"))
    in_range = (ratio > F.lit(INT_MIN - 1.0)) & (ratio <= F.lit(float(INT_MAX)))
    return F.when(in_range, F.ceil(ratio).cast("int"))


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """Snapshot date moved back by the missed count in months (capped); NULL unless positive."""
    offset = F.least(missed, F.lit(MAX_MONTH_OFFSET))
    return F.when(missed > 0, F.add_months(snapshot_date, -offset))


def days_past_due(overdue_amt: Column, snapshot_date: Column, first_missed: Column) -> Column:
    """Days from the first missed date to the snapshot when in arrears, else 0."""
    return F.when(overdue_amt > 0, F.datediff(snapshot_date, first_missed)).otherwise(F.lit(0))
