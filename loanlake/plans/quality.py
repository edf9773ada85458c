"""Data-quality jobs over the raw feed: typing, arrears of every row, cast-failure profile, column
types per extract file, validation with quarantine, exact duplicates and conflicting snapshot versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import quality
from loanlake.operators.arrears import derive_arrears, to_silver
from loanlake.operators.schema import enforce_schema as type_feed_rows
from loanlake.plans.inputs import bronze_range
from loanlake.plans.silver_sql import date_sql, float_sql, with_silver
from loanlake.session import new_workspace
from loanlake.sources.feed import TYPED_COLUMNS, read_feed, read_manifest


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row typed with the silver types, unparseable values NULL."""
    return type_feed_rows(read_feed(spark, tables_dir))


def arrears_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months on book, missed installments, first missed date and days past due of every
    feed row, whatever its date."""
    return to_silver(read_feed(spark, tables_dir)).select(
        "loan_id", "snapshot_date", "batch_id", "overdue_amt", "due_amt", "mob", "installments_missed", "first_missed_date", "dpd"
    )


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed feed column: rows, missing values and values that fail the silver cast."""
    return quality.cast_failure_profile(read_feed(spark, tables_dir))


def source_validation_quarantine(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Write feed rows with problems to a quarantine table and return it. The layers are
    built from the feed as before; quarantine only reports."""
    target = f"{workspace or new_workspace(spark, 'quarantine')}/quarantine"
    quality.quarantine(read_feed(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once with identical values, with their number of copies."""
    return quality.duplicate_rows(read_feed(spark, tables_dir))


def conflicting_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan snapshots of the range delivered in two or more differing versions."""
    return quality.conflicting_versions(bronze_range(spark, tables_dir))


def undefined_dpd_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in arrears whose days past due are undefined, by snapshot and cause."""
    typed = type_feed_rows(bronze_range(spark, tables_dir))
    due = F.col("due_amt")
    cause = (
        F.when(due.isNull() | F.isnan(due), "due_missing")
        .when(due == 0, "due_zero")
        .when(due < 0, "due_negative")
        .otherwise("other")
    )
    measured = derive_arrears(typed.withColumn("cause", cause))
    return (
        measured.where((F.col("overdue_amt") > 0) & F.col("dpd").isNull())
        .groupBy("snapshot_date", "cause")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def extract_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of extract files whose values suggest another type than silver gives them: batch_id,
    file_name (NULL for a batch that the manifest lacks), column_name and inferred_type."""
    return quality.schema_drift(read_feed(spark, tables_dir), read_manifest(spark, tables_dir))


def _problem_sql() -> str:
    parts = []
    int_cols = ("tenure", "installment_num")
    float_cols = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
    for c in TYPED_COLUMNS:
        parts.append(f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing:{c}' END")
        if c in int_cols:
            num = f"trunc(try_cast(trim({c}) AS DECIMAL(38,8)))"
            bad = f"NOT ({num} BETWEEN -2147483648 AND 2147483647) OR {num} IS NULL"
        elif c in float_cols:
            bad = f"{float_sql(c)} IS NULL"
        elif c in ("loan_start_date", "snapshot_date"):
            bad = f"{date_sql(c)} IS NULL"
        else:
            continue
        parts.append(f"CASE WHEN NOT ({c} IS NULL OR trim({c}) = '') AND ({bad}) THEN 'unparseable:{c}' END")
    parts.append(f"CASE WHEN {date_sql('snapshot_date')} IS NOT NULL AND day({date_sql('snapshot_date')}) <> 1 THEN 'off_calendar' END")
    return "list_sort(list_distinct(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)))"


# Feed rows with at least one problem and their sorted problem codes.
SOURCE_VALIDATION_QUARANTINE_SQL = f"SELECT * FROM (SELECT *, {_problem_sql()} AS problems FROM lms_loan_daily) WHERE len(problems) > 0"

# Missing and unparseable values per typed column.
CAST_FAILURE_PROFILE_SQL = (
    "WITH p AS (SELECT unnest(problems) AS code FROM ("
    f"SELECT {_problem_sql()} AS problems FROM lms_loan_daily)), "
    "cols AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}')" for c in TYPED_COLUMNS) + ") t(column_name)) "
    "SELECT column_name, (SELECT count(*) FROM lms_loan_daily) AS total, "
    "(SELECT count(*) FROM p WHERE code = 'missing:' || column_name) AS missing, "
    "(SELECT count(*) FROM p WHERE code = 'unparseable:' || column_name) AS unparseable FROM cols"
)

# Distinct feed rows occurring at least twice, with their number of copies.
DUPLICATE_ROW_REPORT_SQL = "SELECT *, count(*) AS copies FROM lms_loan_daily GROUP BY ALL HAVING count(*) >= 2"

# Loan snapshots of the range delivered in two or more differing versions.
CONFLICTING_SNAPSHOT_ROWS_SQL = f"""
WITH b AS (SELECT *, {date_sql('snapshot_date')} AS k FROM lms_loan_daily
           WHERE loan_id IS NOT NULL AND {date_sql('snapshot_date')} BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
             AND day({date_sql('snapshot_date')}) = 1),
v AS (SELECT loan_id, k, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
             overdue_amt, balance, snapshot_date, count(*) AS c FROM b GROUP BY ALL)
SELECT loan_id, k AS snapshot_date, count(*) AS versions, CAST(sum(c) AS BIGINT) AS copies
FROM v GROUP BY loan_id, k HAVING count(*) >= 2
"""

# Rows in arrears with undefined days past due, by month and cause.
UNDEFINED_DPD_REPORT_SQL = with_silver(
    """SELECT snapshot_date,
           CASE WHEN raw_due_amt IS NULL OR isnan(raw_due_amt) THEN 'due_missing' WHEN raw_due_amt = 0 THEN 'due_zero'
                WHEN raw_due_amt < 0 THEN 'due_negative' ELSE 'other' END AS cause,
           count(*) AS row_count
    FROM silver_range WHERE overdue_amt > 0 AND dpd IS NULL
    GROUP BY ALL"""
)


def _inferred_sql(column: str) -> str:
    text = f"trim({column})"
    fits = (
        ("int", f"regexp_full_match({text}, '[+-]?[0-9]+') AND try_cast({text} AS INTEGER) IS NOT NULL"),
        ("bigint", f"regexp_full_match({text}, '[+-]?[0-9]+') AND try_cast({text} AS BIGINT) IS NOT NULL"),
        ("double", f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN')"),
        ("date", f"{date_sql(column)} IS NOT NULL"),
    )
    chosen = " ".join(f"WHEN bool_and({test}) THEN '{name}'" for name, test in fits)
    return f"SELECT batch_id, '{column}' AS column_name, CASE {chosen} ELSE 'string' END AS inferred_type FROM lms_loan_daily WHERE {text} <> '' GROUP BY batch_id"


# Columns of each extract file whose inferred type is none that the silver schema expects.
EXTRACT_SCHEMA_DRIFT_SQL = f"""
WITH i AS ({" UNION ALL ".join(_inferred_sql(c) for c in TYPED_COLUMNS)})
SELECT i.batch_id, m.file_name, column_name, inferred_type FROM i LEFT JOIN lms_extract_batches m USING (batch_id)
WHERE NOT CASE WHEN column_name IN ('loan_id', 'Customer_ID') THEN inferred_type = 'string'
               WHEN column_name IN ('loan_start_date', 'snapshot_date') THEN inferred_type = 'date'
               WHEN column_name IN ('tenure', 'installment_num') THEN inferred_type = 'int'
               ELSE inferred_type IN ('int', 'bigint', 'double') END
"""
