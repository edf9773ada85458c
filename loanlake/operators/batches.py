"""Extract-batch handling: reconciliation with the manifest, late arrivals, the as-of view
of the feed and the merge of batches into one current row per loan and snapshot.

Feed rows are aggregated per batch before they meet the manifest, so the join sees one row
per batch rather than one per feed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.parsing import parse_date
from loanlake.sources.feed import FEED_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def delivered_per_batch(feed: DataFrame) -> DataFrame:
    """Feed rows per batch id."""
    return feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("delivered"))


def reconcile_batches(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered versus declared rows per batch, including batches known only to the feed."""
    delivered = delivered_per_batch(feed)
    joined = manifest.select("batch_id", "snapshot_date", F.col("declared_rows").alias("declared"), F.lit(True).alias("known")).join(
        delivered, "batch_id", "full_outer"
    )
    delivered_n = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("known").isNull(), "unknown_batch")
        .when(F.col("declared").isNull(), "undeclared")
        .when(delivered_n == F.col("declared"), "match")
        .when(delivered_n < F.col("declared"), "short")
        .otherwise("over")
    )
    return joined.select("batch_id", "snapshot_date", "declared", delivered_n.alias("delivered"), status.alias("status"))


def lag_micros(extracted_at, snapshot_date):
    """Microseconds from midnight UTC of ``snapshot_date`` to ``extracted_at``, time-zone free."""
    return F.unix_micros(extracted_at) - F.unix_date(snapshot_date).cast("long") * MICROS_PER_DAY


def late_rows_by_snapshot(feed: DataFrame, manifest: DataFrame, late_after_days: int) -> DataFrame:
    """Rows, late rows, batches with late rows and the largest lag per batch snapshot date."""
    per_batch = delivered_per_batch(feed).join(manifest.select("batch_id", "snapshot_date", "extracted_at"), "batch_id")
    lag = lag_micros(F.col("extracted_at"), F.col("snapshot_date"))
    late = lag > late_after_days * MICROS_PER_DAY
    return per_batch.groupBy("snapshot_date").agg(
        F.sum("delivered").alias("row_count"),
        F.coalesce(F.sum(F.when(late, F.col("delivered"))), F.lit(0)).cast("long").alias("late_rows"),
        F.count(F.when(late, 1)).alias("late_batches"),
        F.max(F.floor(lag / MICROS_PER_DAY)).cast("int").alias("max_lag_days"),
    )


def rows_extracted_by(feed: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """Feed rows of batches extracted at or before ``as_of``; rows of batches missing from
    the manifest are excluded."""
    batches = manifest.where(F.col("extracted_at") <= F.lit(as_of)).select("batch_id")
    return feed.join(batches, "batch_id", "left_semi").select(*FEED_COLUMNS)


def rows_extracted_after(feed: DataFrame, manifest: DataFrame, after) -> DataFrame:
    """Feed rows of batches extracted after ``after`` or missing from the manifest."""
    old = manifest.where(F.col("extracted_at") <= F.lit(after)).select("batch_id")
    return feed.join(old, "batch_id", "left_anti").select(*FEED_COLUMNS)


UPSERT_COLUMNS = FEED_COLUMNS[:10] + ("snapshot_date", "remarks", "batch_id", "extracted_at")


def keyed_versions(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Feed rows with a loan id and a parseable snapshot date, tagged with their batch's
    extraction time; rows of batches missing from the manifest are skipped."""
    return (
        feed.where(F.col("loan_id").isNotNull())
        .withColumn("snapshot_key", parse_date(F.col("snapshot_date")))
        .where(F.col("snapshot_key").isNotNull())
        .join(manifest.select("batch_id", "extracted_at"), "batch_id")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per (loan_id, snapshot date): the latest extraction wins, and among rows of
    that extraction the greatest comparing the source columns in table order (NULL lowest).

    ``max`` over a struct gives the same result for any batch order. Rows are dealt out by ranges
    of date and loan: that serves the aggregation and leaves each date in few tasks, so a write to
    date partitions needs no second shuffle.
    """
    order = F.struct(
        "extracted_at",
        *[F.col(c).cast("string").alias(c) for c in FEED_COLUMNS],
        "snapshot_key",
    )
    best = versions.repartitionByRange("snapshot_key", "loan_id").groupBy("loan_id", "snapshot_key").agg(F.max(order).alias("best"))
    return best.select(
        *[F.col(f"best.{c}").alias(c) for c in FEED_COLUMNS[:10]],
        F.col("best.snapshot_date").alias("snapshot_text"),
        F.col("snapshot_key").alias("snapshot_date"),
        F.col("best.remarks").alias("remarks"),
        F.col("best.batch_id").cast("long").alias("batch_id"),
        F.col("best.extracted_at").alias("extracted_at"),
    )
