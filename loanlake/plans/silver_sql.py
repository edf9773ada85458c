"""The silver rules stated as DuckDB SQL over the raw tables.

Tests compare the Spark jobs with these statements, run by DuckDB over the same Parquet
tables registered as views under their table names. ``SILVER_CTE`` defines ``silver`` (all
feed rows typed and measured) and ``silver_range`` (silver rows of the first-of-month
snapshots 2023-01-01 to 2024-12-01); each report's statement builds on them. Both also
carry ``raw_due_amt``, the amount due before the zero fill.

DuckDB differs from Spark in ways the statements correct for: floats are divided as doubles,
division by zero is turned into NULL, integer casts truncate instead of rounding, month
arithmetic is cast back to dates, and NaN is tested with ``isnan``.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """SQL for a trimmed year-month-day text as a date, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_cast(trim({col}) AS DATE) END"
    )


def int_sql(col: str) -> str:
    """SQL for a decimal text truncated to a 32-bit integer, NULL when unparseable or out of range."""
    whole = f"regexp_replace(trim({col}), '^([+-]?[0-9]+)[.][0-9]*$', '\\1')"
    num = f"trunc(try_cast({whole} AS DECIMAL(38,8)))"
    return f"CASE WHEN {num} BETWEEN -2147483648 AND 2147483647 THEN CAST({num} AS INTEGER) END"


def float_sql(col: str) -> str:
    """SQL for a trimmed text as a 32-bit float."""
    return f"try_cast(trim({col}) AS FLOAT)"


def fill_sql(col: str) -> str:
    """SQL replacing NULL and NaN by 0 in a float column."""
    return f"CAST(CASE WHEN {col} IS NULL OR isnan({col}) THEN 0 ELSE {col} END AS FLOAT)"


TYPED_SELECT = f"""
    SELECT loan_id, Customer_ID,
           {date_sql('loan_start_date')} AS loan_start_date,
           {int_sql('tenure')} AS tenure,
           {int_sql('installment_num')} AS installment_num,
           {float_sql('loan_amt')} AS loan_amt,
           {float_sql('due_amt')} AS due_amt,
           {float_sql('paid_amt')} AS paid_amt,
           {float_sql('overdue_amt')} AS overdue_amt,
           {float_sql('balance')} AS balance,
           {date_sql('snapshot_date')} AS snapshot_date,
           remarks, batch_id
    FROM lms_loan_daily
"""

SILVER_CTE = f"""
typed AS ({TYPED_SELECT}),
ratio AS (
    SELECT *, CAST(overdue_amt AS DOUBLE) / nullif(CAST(due_amt AS DOUBLE), 0) AS r FROM typed
),
filled AS (
    SELECT loan_id, Customer_ID, loan_start_date,
           coalesce(tenure, 0) AS tenure,
           coalesce(installment_num, 0) AS installment_num,
           {fill_sql('loan_amt')} AS loan_amt,
           {fill_sql('due_amt')} AS due_amt,
           {fill_sql('paid_amt')} AS paid_amt,
           {fill_sql('overdue_amt')} AS overdue_amt,
           {fill_sql('balance')} AS balance,
           snapshot_date, remarks, batch_id,
           due_amt AS raw_due_amt,
           coalesce(installment_num, 0) AS mob,
           coalesce(CASE WHEN r > -2147483649.0 AND r <= 2147483647.0 THEN CAST(ceil(r) AS INTEGER) END, 0)
               AS installments_missed
    FROM ratio
),
dated AS (
    SELECT *,
           CASE WHEN installments_missed > 0
                THEN CAST(snapshot_date - to_months(least(installments_missed, 12000)) AS DATE) END
               AS first_missed_date
    FROM filled
),
silver AS (
    SELECT *,
           CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER)
                ELSE 0 END AS dpd
    FROM dated
),
silver_range AS (
    SELECT * FROM silver
    WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
)
"""

SILVER_COLUMNS_SQL = (
    "loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, "
    "overdue_amt, balance, snapshot_date, remarks, batch_id, mob, installments_missed, first_missed_date, dpd"
)


def with_silver(select: str) -> str:
    """A full statement: the silver definitions followed by ``select``."""
    return f"WITH {SILVER_CTE}\n{select}"


# Silver rows of one snapshot month (2024-12-01).
SILVER_MONTH_SQL = with_silver(
    f"SELECT {SILVER_COLUMNS_SQL} FROM silver WHERE snapshot_date = DATE '2024-12-01'"
)

# Silver rows of the whole backfill range.
SILVER_RANGE_SQL = with_silver(f"SELECT {SILVER_COLUMNS_SQL} FROM silver_range")

# Every feed row typed and measured, no date filter.
ARREARS_MEASURES_SQL = with_silver(
    "SELECT loan_id, snapshot_date, batch_id, overdue_amt, due_amt, mob, installments_missed, "
    "first_missed_date, dpd FROM silver"
)

# Every feed row typed, before the zero fill.
ENFORCE_SCHEMA_SQL = f"WITH typed AS ({TYPED_SELECT}) SELECT * FROM typed"

# Bronze rows of the range: source text of rows whose trimmed date parses to a month of the range.
BRONZE_RANGE_SQL = f"""
SELECT * FROM lms_loan_daily
WHERE {date_sql('snapshot_date')} BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
  AND day({date_sql('snapshot_date')}) = 1
"""

# Bronze rows of one month (2024-12-01).
BRONZE_MONTH_SQL = f"SELECT * FROM lms_loan_daily WHERE {date_sql('snapshot_date')} = DATE '2024-12-01'"

# Label store of the range for threshold 30 at month on book 6.
GOLD_RANGE_SQL = with_silver(
    "SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, "
    "'30dpd_6mob' AS label_def, snapshot_date FROM silver_range WHERE mob = 6"
)

# Label store of one month (2024-12-01) for threshold 30 at month on book 6.
GOLD_MONTH_SQL = with_silver(
    "SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, "
    "'30dpd_6mob' AS label_def, snapshot_date FROM silver WHERE mob = 6 AND snapshot_date = DATE '2024-12-01'"
)
