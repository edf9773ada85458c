"""Extract-batch jobs: reconciliation with the manifest, late arrivals, the merged current
view of the feed, the label store as of a past extraction time and the incremental refresh
of the layers when new batches arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.calendar import month_spine
from loanlake.operators import batches
from loanlake.operators.snapshots import snapshot_key
from loanlake.params import BACKFILL_END, BACKFILL_START, STANDARD_LABEL, LabelDefinition
from loanlake.plans.medallion import run_backfill
from loanlake.plans.silver_sql import GOLD_RANGE_SQL, SILVER_RANGE_SQL
from loanlake.session import new_workspace, path_exists, shared_root
from loanlake.sources.feed import read_feed, read_manifest
from loanlake.sources.layers import LayerStore

LATE_AFTER_DAYS = 30
# Extraction time of the as-of label store and of the first build before a refresh.
AS_OF = dt.datetime(2024, 6, 30, 0, 0, tzinfo=dt.timezone.utc)

UPSERT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in batches.UPSERT_COLUMNS[:10]]
    + [
        T.StructField("snapshot_text", T.StringType(), True),
        T.StructField("remarks", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("extracted_at", T.TimestampType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
    ]
)


def extract_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered per extract batch against the count the source declared, with a status per batch."""
    return batches.reconcile_batches(read_feed(spark, tables_dir), read_manifest(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per batch snapshot month: rows delivered, rows in batches extracted more than the allowed days late, and the largest lag."""
    return batches.late_rows_by_snapshot(read_feed(spark, tables_dir), read_manifest(spark, tables_dir), late_after_days)


# -- keyed current view --------------------------------------------------------------------


def upsert_batches(spark: SparkSession, table: str, feed_rows: DataFrame, manifest: DataFrame) -> None:
    """Merge feed rows into the keyed table at ``table`` (one row per loan and snapshot date,
    partitioned by snapshot date), keeping the version with the latest extraction.

    Only the snapshot dates present in the new rows are rewritten. Their current rows are
    merged with the new ones and the merge is checkpointed to the shared checkpoint folder
    before it overwrites those partitions, so the write never reads the files it replaces.
    Applying the same batches again, or in another order, gives the same table.
    """
    new = batches.keyed_versions(feed_rows, manifest)
    stored = spark.read.schema(UPSERT_SCHEMA).parquet(table) if path_exists(spark, table) else None
    if stored is None:
        merged = batches.latest_versions(new)
    else:
        dates = [r["snapshot_key"] for r in new.select("snapshot_key").distinct().collect()]
        if not dates:
            return
        # Stored rows re-enter the merge with the date text of their source, which decides ties.
        current = stored.where(F.col("snapshot_date").isin(dates)).select(
            *[F.col(c) for c in batches.FEED_COLUMNS[:10]],
            F.col("snapshot_text").alias("snapshot_date"),
            "remarks",
            "batch_id",
            "extracted_at",
            F.col("snapshot_date").alias("snapshot_key"),
        )
        shared_root(spark)
        merged = batches.latest_versions(new.unionByName(current, allowMissingColumns=True)).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(table)
    )


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The keyed current table in feed column order."""
    df = spark.read.schema(UPSERT_SCHEMA).parquet(table)
    return df.select(*batches.FEED_COLUMNS[:10], "snapshot_date", "remarks", "batch_id", "extracted_at")


def loan_snapshot_upsert(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge every extract batch into the keyed current table and return it."""
    table = f"{workspace or new_workspace(spark, 'loan_snapshot_upsert')}/current"
    upsert_batches(spark, table, read_feed(spark, tables_dir), read_manifest(spark, tables_dir))
    return read_upserted(spark, table)


# -- as-of and incremental builds -----------------------------------------------------------


def as_of_label_store(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = AS_OF,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Rebuild the layers from the batches extracted by ``as_of`` only, in a store kept apart
    from the current layers, and return that label store."""
    months = month_spine(start, end)
    tag = as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    store = LayerStore(spark, f"{workspace or new_workspace(spark, 'as_of')}/as_of={tag}")
    feed = batches.rows_extracted_by(read_feed(spark, tables_dir), read_manifest(spark, tables_dir), as_of)
    run_backfill(store, feed, months, [definition])
    return store.read_gold(months, [definition.name])


STATE_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), True), T.StructField("extracted_at", T.TimestampType(), True)])


def processed_batches(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Batches whose rows the store's layers include, with their extraction times."""
    path = f"{store.root}/refreshed_batches"
    return spark.read.schema(STATE_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STATE_SCHEMA)


def processed_through(spark: SparkSession, store: LayerStore):
    """The latest extraction time among the processed batches, or None before any build."""
    return processed_batches(spark, store).agg(F.max("extracted_at").alias("m")).first()["m"]


def _remember(store: LayerStore, found: DataFrame, manifest: DataFrame) -> None:
    """Add batches found in the feed to the processed ones; unlisted batches have no time."""
    listed = found.join(manifest.select("batch_id", "extracted_at"), "batch_id", "left")
    listed.select("batch_id", "extracted_at").coalesce(1).write.mode("append").parquet(f"{store.root}/refreshed_batches")


def refresh_layers(
    spark: SparkSession,
    store: LayerStore,
    feed: DataFrame,
    manifest: DataFrame,
    months: list[dt.date],
    definition: LabelDefinition = STANDARD_LABEL,
) -> list[dt.date]:
    """Rebuild all layers for the months that batches not yet processed touch, and build those
    never built; returns these months. Gold is rebuilt for every definition the store holds.

    A batch counts as processed once its rows were found in the feed, whatever the manifest says,
    so rows that land after their manifest entry are picked up. A further refresh changes nothing."""
    shared_root(spark)
    seen = processed_batches(spark, store).select("batch_id")
    batch_months = feed.select("batch_id", snapshot_key().alias("month")).distinct().join(seen, "batch_id", "left_anti").checkpoint()
    touched = {r["month"] for r in batch_months.where(F.col("month").isin(months)).select("month").distinct().collect()}
    built = {m for layer, _, m in store.completed() if layer == "gold"}
    rebuilt = [m for m in months if m in touched or m not in built]
    if rebuilt:
        run_backfill(store, feed, rebuilt, list(dict.fromkeys([definition, *store.definitions()])))
    found = batch_months.select("batch_id").distinct()
    if not found.isEmpty():
        _remember(store, found, manifest)
    return rebuilt


def build_as_of(
    spark: SparkSession,
    store: LayerStore,
    feed: DataFrame,
    manifest: DataFrame,
    months: list[dt.date],
    as_of: dt.datetime,
    definition: LabelDefinition = STANDARD_LABEL,
) -> None:
    """Build the layers from batches extracted by ``as_of`` and remember those batches."""
    known = batches.rows_extracted_by(feed, manifest, as_of)
    run_backfill(store, known, months, [definition])
    _remember(store, known.select("batch_id").distinct(), manifest)


def incremental_batch_refresh(
    spark: SparkSession,
    tables_dir: str,
    first_build: dt.datetime = AS_OF,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    workspace: str | None = None,
) -> DataFrame:
    """Build the layers as of ``first_build``, refresh them with every later batch and return
    the silver layer of the range."""
    months = month_spine(start, end)
    store = LayerStore(spark, workspace or new_workspace(spark, "incremental_refresh"))
    feed, manifest = read_feed(spark, tables_dir), read_manifest(spark, tables_dir)
    build_as_of(spark, store, feed, manifest, months, first_build)
    refresh_layers(spark, store, feed, manifest, months)
    return store.read_silver(months)


# Delivered versus declared rows per batch, with feed-only batches.
EXTRACT_BATCH_RECONCILIATION_SQL = """
WITH d AS (SELECT batch_id, count(*) AS delivered FROM lms_loan_daily GROUP BY batch_id)
SELECT coalesce(m.batch_id, d.batch_id) AS batch_id, m.snapshot_date, m.declared_rows AS declared,
       coalesce(d.delivered, 0) AS delivered,
       CASE WHEN m.batch_id IS NULL THEN 'unknown_batch' WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(d.delivered, 0) = m.declared_rows THEN 'match'
            WHEN coalesce(d.delivered, 0) < m.declared_rows THEN 'short' ELSE 'over' END AS status
FROM lms_extract_batches m FULL OUTER JOIN d ON m.batch_id = d.batch_id
"""

# Rows, late rows (extracted more than 30 days after the snapshot), late batches and largest lag per snapshot.
LATE_ROW_REPORT_SQL = """
WITH r AS (SELECT m.batch_id, m.snapshot_date,
                  epoch(m.extracted_at) - epoch(CAST(m.snapshot_date AS TIMESTAMP)) AS lag_s
           FROM lms_loan_daily f JOIN lms_extract_batches m USING (batch_id))
SELECT snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE lag_s > 30 * 86400) AS late_rows,
       count(DISTINCT batch_id) FILTER (WHERE lag_s > 30 * 86400) AS late_batches,
       CAST(max(floor(lag_s / 86400)) AS INTEGER) AS max_lag_days
FROM r GROUP BY snapshot_date
"""

_KEYED = """
WITH v AS (
    SELECT f.*, m.extracted_at,
           CASE WHEN regexp_full_match(trim(f.snapshot_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(trim(f.snapshot_date) AS DATE) END AS k
    FROM lms_loan_daily f JOIN lms_extract_batches m USING (batch_id)
    WHERE f.loan_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id, k ORDER BY extracted_at DESC,
        loan_id DESC NULLS LAST, Customer_ID DESC NULLS LAST, loan_start_date DESC NULLS LAST, tenure DESC NULLS LAST,
        installment_num DESC NULLS LAST, loan_amt DESC NULLS LAST, due_amt DESC NULLS LAST, paid_amt DESC NULLS LAST,
        overdue_amt DESC NULLS LAST, balance DESC NULLS LAST, snapshot_date DESC NULLS LAST, remarks DESC NULLS LAST,
        CAST(batch_id AS VARCHAR) DESC NULLS LAST) AS rn
    FROM v WHERE k IS NOT NULL)
"""

# One row per loan and parsed snapshot date: the latest extraction's greatest row.
LOAN_SNAPSHOT_UPSERT_SQL = _KEYED + """
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt,
       balance, k AS snapshot_date, remarks, batch_id, extracted_at
FROM ranked WHERE rn = 1
"""

# Latest versions whose arrears are not last month's plus the amount due less the amount paid.
ARREARS_CONTINUITY_CHECK_SQL = _KEYED + """
, a AS (SELECT loan_id, k, try_cast(trim(due_amt) AS DOUBLE) AS due, try_cast(trim(paid_amt) AS DOUBLE) AS paid, try_cast(trim(overdue_amt) AS DOUBLE) AS overdue
        FROM ranked WHERE rn = 1 AND day(k) = 1 AND k BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'),
c AS (SELECT a.loan_id, a.k AS snapshot_date, p.overdue + a.due - a.paid AS expected_overdue, a.overdue AS overdue_amt
      FROM a JOIN a p ON p.loan_id = a.loan_id AND p.k = a.k - INTERVAL 1 MONTH)
SELECT *, overdue_amt - expected_overdue AS difference FROM c
WHERE isfinite(expected_overdue) AND isfinite(overdue_amt) AND abs(overdue_amt - expected_overdue) > 0.005
"""


def _as_of_statement(statement: str, as_of: str = "2024-06-30 00:00:00+00") -> str:
    """A silver-based statement evaluated over the feed rows extracted by ``as_of``."""
    return statement.replace(
        "FROM lms_loan_daily\n",
        "FROM (SELECT * FROM lms_loan_daily WHERE batch_id IN (SELECT batch_id FROM lms_extract_batches "
        f"WHERE extracted_at <= TIMESTAMPTZ '{as_of}'))\n",
        1,
    )


# Standard label store of the range built only from batches extracted by 2024-06-30 00:00 UTC.
AS_OF_LABEL_STORE_SQL = _as_of_statement(GOLD_RANGE_SQL)

# Silver layer of the range after the refresh: the same as a backfill over every batch.
INCREMENTAL_BATCH_REFRESH_SQL = SILVER_RANGE_SQL
