"""Streaming jobs over a landing folder of extract files.

* bronze: rows dated the first day of a month are appended, as exact source text, to that
  month's partition through the file sink, whose commit log makes each micro-batch land
  exactly once; late batches simply add files to their month.
* silver and gold: each micro-batch is typed and labelled row by row and written to a folder
  named after its batch id, overwriting it, so a micro-batch replayed after a failure
  replaces its own output instead of doubling it.
* running counts per snapshot date: a stateful aggregation without a watermark, so late
  batches still update earlier dates; each trigger writes only the dates it changed.
* alerts: rows 30 or more days past due, appended through the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlake.functions.parsing import is_first_of_month, parse_date
from loanlake.operators.arrears import to_silver
from loanlake.operators.labels import label_rows
from loanlake.params import DEFAULT_DPD, STANDARD_LABEL, LabelDefinition
from loanlake.session import keep_partitions_open, unsorted_partition_writes
from loanlake.sources.feed import FEED_COLUMNS, FEED_SCHEMA
from loanlake.sources.layers import BRONZE, GOLD_SCHEMA, SILVER_SCHEMA

ALERT_COLUMNS = ("loan_id", "Customer_ID", "snapshot_date", "dpd", "overdue_amt", "batch_id")


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def landed_rows(rows: DataFrame) -> DataFrame:
    """Rows whose trimmed snapshot date parses to the first day of a month, with that month."""
    month = parse_date(F.col("snapshot_date"))
    return rows.withColumn("snapshot_month", month).where(F.col("snapshot_month").isNotNull() & is_first_of_month(F.col("snapshot_month")))


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_bronze_stream(stream: DataFrame, bronze_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append landed rows to their month's bronze partition through the exactly-once file sink.

    The sink asks the session with every micro-batch how many files a task may keep open, so the
    session keeps that setting. Without it each task sorts its rows by month in memory."""
    keep_partitions_open(stream.sparkSession)
    writer = (
        landed_rows(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("snapshot_month")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_root)
    )
    return _start(writer, trigger)


def read_stream_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed bronze rows of the stream (the file sink's log lists the committed files)."""
    return spark.read.schema(BRONZE.read_schema()).parquet(bronze_root).select(*FEED_COLUMNS)


def _batch_schema(schema: T.StructType, partition: str) -> T.StructType:
    fields = [f for f in schema.fields if f.name != partition]
    return T.StructType(fields + [T.StructField("batch", T.LongType(), True), T.StructField(partition, T.DateType(), True)])


def start_label_stream(
    stream: DataFrame,
    silver_root: str,
    gold_root: str,
    checkpoint: str,
    definition: LabelDefinition = STANDARD_LABEL,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Carry each micro-batch through silver to gold."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        silver = to_silver(landed_rows(batch).select(*FEED_COLUMNS))
        silver_dir = f"{silver_root}/batch={batch_id}"
        with unsorted_partition_writes(batch.sparkSession):
            silver.write.mode("overwrite").partitionBy("snapshot_date").parquet(silver_dir)
            written = batch.sparkSession.read.schema(_file_schema(SILVER_SCHEMA, "snapshot_date")).parquet(silver_dir)
            label_rows(written, definition).write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{gold_root}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def _file_schema(schema: T.StructType, partition: str) -> T.StructType:
    fields = [f for f in schema.fields if f.name != partition]
    return T.StructType(fields + [T.StructField(partition, T.DateType(), True)])


def read_stream_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver rows written by the label stream, all micro-batches together."""
    df = spark.read.schema(_batch_schema(SILVER_SCHEMA, "snapshot_date")).parquet(silver_root)
    return df.select(*SILVER_SCHEMA.fieldNames())


def read_stream_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """Label rows written by the label stream, all micro-batches together."""
    df = spark.read.schema(_batch_schema(GOLD_SCHEMA, "snapshot_date")).parquet(gold_root)
    return df.select(*GOLD_SCHEMA.fieldNames())


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("epoch", T.LongType(), True),
    ]
)


def start_snapshot_count_stream(stream: DataFrame, counts_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running row counts per parsed snapshot date (NULL for missing or unparseable dates).

    The aggregation runs in update mode: each trigger writes only the dates whose counts
    changed, to a folder named after its batch id (replaced if the batch is replayed). No
    watermark is set, so late batches keep updating earlier dates.
    """
    counts = stream.groupBy(parse_date(F.col("snapshot_date")).alias("snapshot_date")).agg(F.count(F.lit(1)).alias("row_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{counts_root}/epoch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_snapshot_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The current count of every snapshot date: its value in the latest batch that changed it."""
    df = spark.read.schema(COUNTS_SCHEMA).parquet(counts_root)
    return df.groupBy("snapshot_date").agg(F.max_by("row_count", "epoch").alias("row_count"))


def start_alert_stream(
    stream: DataFrame, alerts_root: str, checkpoint: str, threshold: int = DEFAULT_DPD, trigger: dict | None = None
) -> StreamingQuery:
    """One alert per landed row at or above the threshold; NULL days past due never alert."""
    silver = to_silver(landed_rows(stream).select(*FEED_COLUMNS))
    alerts = silver.where(F.col("dpd") >= threshold).select(*ALERT_COLUMNS)
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", alerts_root)
    )
    return _start(writer, trigger)


ALERT_SCHEMA = T.StructType([f for f in SILVER_SCHEMA.fields if f.name in ALERT_COLUMNS])


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Alerts written by the alert stream."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_root).select(*ALERT_COLUMNS)
