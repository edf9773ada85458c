"""Extract batches enter bronze once all their declared rows are there.

Two streams meet: the rows that extracts deliver, and the manifest that declares their numbers. Either side
of a batch may come first.

* ``start_receiving`` keeps every delivered row apart from bronze, one partition per batch, through the
  exactly-once file sink.
* ``start_gate`` joins both sides by one running aggregation per batch over their union: rows counted so
  far, and what the manifest says. Its state is one row per batch. Each trigger lands the batches that it
  finds complete, and reports those that stayed short for too long.

Landing a batch replaces that batch's own folders in its months, so a repeated trigger changes nothing and
rows that follow later join the rest. What a trigger found is written to folders named after it, and
only reports of earlier triggers keep a batch from being reported again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlake.session import path_exists
from loanlake.sources.feed import FEED_COLUMNS, FEED_SCHEMA, MANIFEST_SCHEMA
from loanlake.streaming.feed_stream import landed_rows

#: Days after its extraction for which a short batch is waited for.
PATIENCE_DAYS = 1

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("delivered_rows", T.LongType()),
        T.StructField("listed", T.StructType([f for f in MANIFEST_SCHEMA if f.name != "batch_id"])),
        T.StructField("epoch", T.LongType()),
    ]
)
_REPORT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("epoch", T.LongType())])


def start_receiving(feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every row of the ``feed`` stream, by batch. Each batch goes to one task, which writes one file for it."""
    writer = feed.withColumn("batch", F.col("batch_id")).repartition("batch").writeStream.format("parquet").partitionBy("batch")
    return writer.option("checkpointLocation", f"{root}/progress/received").option("path", f"{root}/received").trigger(**(trigger or {"availableNow": True})).start()


def _received_schema() -> T.StructType:
    return T.StructType([*FEED_SCHEMA, T.StructField("batch", T.LongType())])


def received_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows delivered so far, those held back included."""
    return spark.read.schema(_received_schema()).parquet(f"{root}/received")


def _complete() -> Column:
    """Whether a batch is listed and has all rows that were declared, if any were."""
    return F.col("listed").isNotNull() & (F.col("listed.declared_rows").isNull() | (F.col("delivered_rows") >= F.col("listed.declared_rows")))


def batch_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest count and manifest entry of every batch, and whether it is complete."""
    if not path_exists(spark, f"{root}/status"):
        return spark.createDataFrame([], T.StructType([*STATUS_SCHEMA.fields[:3], T.StructField("complete", T.BooleanType())]))
    found = spark.read.schema(STATUS_SCHEMA).parquet(f"{root}/status")
    latest = found.groupBy("batch_id").agg(F.max_by(F.struct("delivered_rows", "listed"), "epoch").alias("last"))
    return latest.select("batch_id", "last.*").withColumn("complete", _complete())


def _reports(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/reports"
    return spark.read.schema(_REPORT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _REPORT_SCHEMA)


def start_gate(spark: SparkSession, manifest: DataFrame, root: str, patience_days: int = PATIENCE_DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Land complete batches in ``root``/bronze and report overdue ones; ``manifest`` is a stream."""
    entry = F.struct(*[f.name for f in MANIFEST_SCHEMA if f.name != "batch_id"])
    listed = manifest.select("batch_id", entry.alias("listed"), F.lit(0).alias("delivered"))
    rows = spark.readStream.schema(_received_schema()).parquet(f"{root}/received").select(F.col("batch").alias("batch_id"), F.lit(None).cast(STATUS_SCHEMA["listed"].dataType).alias("listed"), F.lit(1).alias("delivered"))
    batches = listed.unionByName(rows).groupBy("batch_id").agg(F.sum("delivered").alias("delivered_rows"), F.max("listed").alias("listed"))

    def open_gate(changed: DataFrame, epoch: int) -> None:
        session = changed.sparkSession
        changed.write.mode("overwrite").parquet(f"{root}/status/epoch={epoch}")
        now = session.read.schema(T.StructType(STATUS_SCHEMA.fields[:3])).parquet(f"{root}/status/epoch={epoch}")
        complete = [r["batch_id"] for r in now.where(_complete() & (F.col("delivered_rows") > 0)).select("batch_id").collect()]
        if complete:
            bronze = landed_rows(received_rows(session, root).where(F.col("batch").isin(complete)))
            bronze.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_month", "batch").parquet(f"{root}/bronze")
        status = batch_status(session, root)
        latest = status.agg(F.max("listed.extracted_at").alias("latest"))
        overdue = status.where("listed IS NOT NULL AND NOT complete").crossJoin(F.broadcast(latest)).where(F.col("latest") > _overdue_since(patience_days))
        earlier = _reports(session, root).where(F.col("epoch") < epoch)
        overdue.join(earlier, "batch_id", "left_anti").select("batch_id").write.mode("overwrite").parquet(f"{root}/reports/epoch={epoch}")

    writer = batches.writeStream.outputMode("update").foreachBatch(open_gate).option("checkpointLocation", f"{root}/progress/gate")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _overdue_since(patience_days: int) -> Column:
    return F.timestamp_micros(F.unix_micros("listed.extracted_at") + patience_days * 86_400_000_000)


def overdue_batches(spark: SparkSession, root: str, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """Reported batches that are still short, with the rows that have come so far."""
    reported = _reports(spark, root).select("batch_id").distinct()
    return batch_status(spark, root).where("NOT complete").join(reported, "batch_id").select(
        "batch_id", "listed.file_name", "listed.snapshot_date", "listed.declared_rows", "delivered_rows", _overdue_since(patience_days).alias("overdue_since")
    )


def gated_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of all complete batches."""
    schema = T.StructType([*FEED_SCHEMA, T.StructField("snapshot_month", T.DateType()), T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(f"{root}/bronze").select(*FEED_COLUMNS)


def held_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows of batches that are short or that the manifest lacks."""
    complete = batch_status(spark, root).where("complete").select("batch_id")
    return received_rows(spark, root).join(complete, "batch_id", "left_anti").select(*FEED_COLUMNS)
