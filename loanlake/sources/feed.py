"""Readers for the loan-management tables.

``lms_loan_daily`` is the raw snapshot feed: one row per loan per monthly snapshot, every value
column landed as the text the source system exported, plus the ``batch_id`` of the extract
that delivered it. It is always read with its declared all-text schema, never with inferred
types, so identifiers such as ``000000012885`` stay text.

Companion tables: ``lms_extract_batches`` (manifest of extract files), ``label_definitions``
and ``backfill_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.inference import with_inferred_types
from loanlake.sources.csv_text import read_by_header

# The eleven source columns that silver types, in feed order.
TYPED_COLUMNS = (
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
)
# Columns the feed carries beyond the typed ones.
EXTRA_COLUMNS = ("remarks", "batch_id")
FEED_COLUMNS = TYPED_COLUMNS + EXTRA_COLUMNS

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TYPED_COLUMNS]
    + [T.StructField("remarks", T.StringType(), True), T.StructField("batch_id", T.LongType(), True)]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("extracted_at", T.TimestampType(), False),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

DEFINITIONS_SCHEMA = T.StructType(
    [
        T.StructField("def_id", T.LongType(), False),
        T.StructField("dpd", T.IntegerType(), False),
        T.StructField("mob", T.IntegerType(), False),
        T.StructField("description", T.StringType(), False),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("layer", T.StringType(), False),
        T.StructField("def_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), False),
    ]
)

FEED_TABLE = "lms_loan_daily"
MANIFEST_TABLE = "lms_extract_batches"
DEFINITIONS_TABLE = "label_definitions"
REQUESTS_TABLE = "backfill_requests"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw snapshot feed with its declared all-text schema; a file without a required column
    raises, since reading it by that schema would pass the column off as NULL."""
    present = set(spark.read.parquet(table_path(tables_dir, FEED_TABLE)).columns)
    if missing := [c for c in TYPED_COLUMNS if c not in present]:
        raise ValueError(f"feed file lacks required columns {missing}")
    return _read(spark, tables_dir, FEED_TABLE, FEED_SCHEMA)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None, infer_types: bool = False) -> DataFrame:
    """A CSV file or folder with header rows; files may order their columns differently.

    Columns are bound by name. With ``schema`` they take its types, values that do not fit being
    NULL; with ``infer_types`` each takes the narrowest type that all its values fit (an extra pass,
    and all-digit identifiers such as ``007`` become numbers); otherwise every column is text.
    """
    raw = read_by_header(spark, path, schema.fieldNames() if schema else [])
    if schema is not None:
        return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    return with_inferred_types(raw) if infer_types else raw


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A feed exported as CSV with a header, read by column name as text.

    Columns are bound by header name rather than by position, so a reordered export is
    matched correctly; ``batch_id`` is cast to ``bigint`` and absent extra columns are NULL.
    """
    raw = read_by_header(spark, path, list(TYPED_COLUMNS))
    return raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA])


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract-batch manifest."""
    return _read(spark, tables_dir, MANIFEST_TABLE, MANIFEST_SCHEMA)


def read_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label definitions."""
    return _read(spark, tables_dir, DEFINITIONS_TABLE, DEFINITIONS_SCHEMA)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill requests."""
    return _read(spark, tables_dir, REQUESTS_TABLE, REQUESTS_SCHEMA)
