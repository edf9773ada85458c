"""Versions of loan snapshots: which values were current from when to when.

Several extracts may deliver the same loan snapshot. Per extraction time its greatest row counts, in
table order as text. A row that differs from the one before it, other than in batch or in how the
snapshot date is written, opens a version. A version remembers all extractions that delivered it, since
a later found extraction from between two of them splits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.arrears import to_silver
from loanlake.operators.batches import MICROS_PER_DAY, keyed_versions
from loanlake.operators.labels import bad_flag
from loanlake.params import LabelDefinition
from loanlake.sources.feed import FEED_COLUMNS, FEED_SCHEMA

# What makes a version, besides its loan and snapshot date.
_VALUES = FEED_COLUMNS[1:10]
_KEY = ("loan_id", "snapshot_date")
_DELIVERY = T.StructType([T.StructField("extracted_at", T.TimestampType()), T.StructField("snapshot_text", T.StringType()), T.StructField("batch", T.StringType())])

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("version_no", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in (*_VALUES, "remarks")],
        T.StructField("deliveries", T.ArrayType(_DELIVERY)),
    ]
)


def delivered_states(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Feed rows as deliveries of a loan's snapshot; those without loan, date or listed batch are left out."""
    rows = keyed_versions(feed, manifest)
    return rows.select(
        "loan_id", F.col("snapshot_key").alias("snapshot_date"), *_VALUES, "remarks", "extracted_at", F.col("snapshot_date").alias("snapshot_text"), F.col("batch_id").cast("string").alias("batch")
    )


def recorded_states(versions: DataFrame) -> DataFrame:
    """The deliveries that versions were made of."""
    return versions.select(*_KEY, *_VALUES, "remarks", F.inline("deliveries"))


def versions_of(states: DataFrame) -> DataFrame:
    """Versions of all loan snapshots, in time order.

    The states are dealt out by ranges of date and loan. That serves every grouping below and leaves each
    date in few tasks, so the rows are shuffled once, the write to date partitions included."""
    by_time = Window.partitionBy(*_KEY).orderBy("extracted_at")
    by_version = Window.partitionBy(*_KEY).orderBy("version_no")
    greatest = states.repartitionByRange("snapshot_date", "loan_id").groupBy(*_KEY, "extracted_at").agg(F.max(F.struct(*_VALUES, "snapshot_text", "remarks", "batch")).alias("row"))
    state = F.struct(*[F.col(f"row.{c}") for c in (*_VALUES, "remarks")])
    numbered = (
        greatest.withColumn("state", state).withColumn("opens", ~F.col("state").eqNullSafe(F.lag("state").over(by_time)))
        .withColumn("version_no", F.sum(F.col("opens").cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    )
    delivery = F.struct("extracted_at", "row.snapshot_text", "row.batch")
    merged = numbered.groupBy(*_KEY, "version_no").agg(F.min("extracted_at").alias("valid_from"), F.first("state").alias("state"), F.array_sort(F.collect_list(delivery)).alias("deliveries"))
    return merged.withColumn("valid_to", F.lead("valid_from").over(by_version)).select(
        *_KEY, "version_no", "valid_from", "valid_to", *[F.col(f"state.{c}") for c in (*_VALUES, "remarks")], "deliveries"
    )


def as_feed_rows(versions: DataFrame) -> DataFrame:
    """Versions with the columns and types of feed rows, besides version_no, valid_from and valid_to."""
    text = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[:-1]]
    return versions.select(*text, F.lit(None).cast(FEED_SCHEMA["batch_id"].dataType).alias("batch_id"), "version_no", "valid_from", "valid_to")


def typed_versions(versions: DataFrame) -> DataFrame:
    """Versions typed and measured like silver rows; their numbers and times stay as they are."""
    span = ("version_no", "valid_from", "valid_to")
    kept = F.struct(*span).alias("span")
    silver = to_silver(as_feed_rows(versions).select(*FEED_COLUMNS, kept))
    return silver.select("*", "span.*").drop("span")


def current_at(day: Column, version: Column) -> Column:
    """Whether a version was current at midnight UTC of ``day``, whatever the session's time zone."""
    midnight = F.unix_date(day).cast("long") * MICROS_PER_DAY
    return (F.unix_micros(version["valid_from"]) <= midnight) & (version["valid_to"].isNull() | (F.unix_micros(version["valid_to"]) > midnight))


def label_restatements(versions: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Loan snapshots whose first and current versions differ in label, having none counting as one.

    ``restated_at`` is when the current label began to hold without a break. Snapshots that have a
    single version cannot differ and are left out before anything is typed."""
    changed = versions.where("version_no > 1 OR valid_to IS NOT NULL")
    label = F.when(F.col("mob") == definition.mob, bad_flag(F.col("dpd"), definition.dpd))
    labelled = typed_versions(changed).select(*_KEY, F.struct("version_no", "valid_from", label.alias("label")).alias("version"))
    history = labelled.groupBy(*_KEY).agg(F.array_sort(F.collect_list("version")).alias("versions"))
    ends = history.withColumn("first_label", F.get("versions", F.lit(0))["label"]).withColumn("current_label", F.element_at("versions", -1)["label"])
    others = F.filter("versions", lambda v: ~v["label"].eqNullSafe(F.col("current_label")))
    restated = F.get("versions", F.element_at(others, -1)["version_no"])["valid_from"]
    return ends.where(~F.col("first_label").eqNullSafe(F.col("current_label"))).select(*_KEY, "first_label", "current_label", restated.alias("restated_at"))
