"""The bronze, silver and gold layers as partitioned Parquet tables.

Layout under a store root::

    bronze/snapshot_month=YYYY-MM-DD/          raw feed text, 13 columns
    silver/snapshot_date=YYYY-MM-DD/           typed rows with arrears measures
    gold/label_def=<T>dpd_<M>mob/snapshot_date=YYYY-MM-DD/
    row_counts/                                append-only log of rows written per partition

Writing a set of months replaces exactly those partitions. The rows are written with
dynamic partition overwrite while observed metrics count them per requested partition
(one number per month comes back to the driver); requested partitions without rows are
then written empty (so a month whose source has no rows ends up empty, not stale), and the
counts are appended to the row-count log. A log record is
written only after its partition, so the log also tells which months of a layer are
complete; partitions without a record are treated as unfinished and are rebuilt.

Reading a set of months names each partition directory explicitly, so a month that was
never built raises instead of silently reading as empty.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.labels import GOLD_COLUMNS
from loanlake.session import make_folder, path_exists, unsorted_partition_writes
from loanlake.params import LabelDefinition
from loanlake.sources.csv_text import read_csv, write_csv
from loanlake.sources.feed import FEED_SCHEMA

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType(), True),
        T.StructField("Customer_ID", T.StringType(), True),
        T.StructField("loan_start_date", T.DateType(), True),
        T.StructField("tenure", T.IntegerType(), True),
        T.StructField("installment_num", T.IntegerType(), True),
        T.StructField("loan_amt", T.FloatType(), True),
        T.StructField("due_amt", T.FloatType(), True),
        T.StructField("paid_amt", T.FloatType(), True),
        T.StructField("overdue_amt", T.FloatType(), True),
        T.StructField("balance", T.FloatType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
        T.StructField("remarks", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("mob", T.IntegerType(), True),
        T.StructField("installments_missed", T.IntegerType(), True),
        T.StructField("first_missed_date", T.DateType(), True),
        T.StructField("dpd", T.IntegerType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType(), True),
        T.StructField("Customer_ID", T.StringType(), True),
        T.StructField("label", T.IntegerType(), True),
        T.StructField("label_def", T.StringType(), True),
        T.StructField("snapshot_date", T.DateType(), True),
    ]
)

ROW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("label_def", T.StringType(), True),
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("recorded_ns", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Layer:
    name: str
    columns: tuple[str, ...]
    schema: T.StructType
    partition_cols: tuple[str, ...]

    def file_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name not in self.partition_cols])

    def read_schema(self) -> T.StructType:
        parts = [T.StructField(p, T.StringType() if p == "label_def" else T.DateType(), True) for p in self.partition_cols]
        return T.StructType(self.file_schema().fields + parts)


BRONZE = Layer("bronze", tuple(FEED_SCHEMA.fieldNames()), FEED_SCHEMA, ("snapshot_month",))
SILVER = Layer("silver", tuple(SILVER_SCHEMA.fieldNames()), SILVER_SCHEMA, ("snapshot_date",))
GOLD = Layer("gold", GOLD_COLUMNS, GOLD_SCHEMA, ("label_def", "snapshot_date"))

# Concurrent Spark jobs used to write empty partitions; each is a tiny job.
_EMPTY_WRITERS = 8
# Row count of a record made when a write starts; its end record holds the rows.
STARTED = -1


def _part_value(v) -> str:
    return v.isoformat() if isinstance(v, dt.date) else str(v)


class LayerStore:
    """Bronze, silver and gold tables plus the row-count log under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------------------
    def layer_root(self, layer: Layer) -> str:
        return f"{self.root}/{layer.name}"

    @property
    def counts_root(self) -> str:
        return f"{self.root}/row_counts"

    def partition_path(self, layer: Layer, values: tuple) -> str:
        parts = "/".join(f"{c}={_part_value(v)}" for c, v in zip(layer.partition_cols, values))
        return f"{self.layer_root(layer)}/{parts}"

    # -- writing -----------------------------------------------------------------------
    def write(self, layer: Layer, rows: DataFrame, partitions: list[tuple], rebalance: bool = False) -> dict[tuple, int]:
        """Replace exactly ``partitions`` of ``layer`` with ``rows``; returns the rows of each.

        ``rows`` must carry the layer's columns including its partition columns, and may
        only hold rows of the listed partitions. With ``rebalance`` the rows are first
        redistributed by partition value into tasks of the advisory size (adaptive execution
        splits large partitions and merges small ones), so a small or shuffled result is
        not written as one file per task and partition. Which partitions received rows is
        observed while they are written; those are then counted from the written files'
        metadata. The log has a record from the start of the write and one from its end.
        """
        partitions = list(dict.fromkeys(partitions))
        if not partitions:
            return {}
        self._record_counts(layer, partitions, dict.fromkeys(partitions, STARTED))
        out = rows.select(*layer.read_schema().fieldNames())
        if rebalance:
            out = out.hint("rebalance", *layer.partition_cols)
        observation = Observation(f"{layer.name}_partitions_{uuid.uuid4().hex}")
        key = F.concat_ws("/", *[F.col(c).cast("string") for c in layer.partition_cols])
        out = out.observe(observation, F.collect_set(key).alias("written"))
        sc = self.spark.sparkContext
        sc.setJobDescription(f"loanlake: write {layer.name} ({len(partitions)} partitions) under {self.root}")
        try:
            with unsorted_partition_writes(self.spark):
                (
                    out.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(*layer.partition_cols)
                    .parquet(self.layer_root(layer))
                )
        finally:
            sc.setJobDescription(None)
        written = set(observation.get["written"])
        by_key = {"/".join(_part_value(v) for v in values): values for values in partitions}
        if stray := sorted(written - set(by_key)):
            raise ValueError(f"rows fall outside the requested {layer.name} partitions: {stray[:5]}")
        self._write_empty(layer, [values for k, values in by_key.items() if k not in written])
        filled = [by_key[k] for k in written]
        counted = self.read(layer, filled).groupBy(*layer.partition_cols).count().collect() if filled else []
        counts = dict.fromkeys(partitions, 0) | {tuple(r[c] for c in layer.partition_cols): int(r["count"]) for r in counted}
        self._record_counts(layer, partitions, counts)
        return counts

    def _write_empty(self, layer: Layer, partitions: list[tuple]) -> None:
        """Leave the listed partitions with no rows.

        A partition that does not exist yet is created as an empty folder, which reads as
        zero rows; one that exists (a rerun) is overwritten by Spark with an empty file, so
        rows from an earlier run do not survive.
        """
        existing = []
        for values in partitions:
            path = self.partition_path(layer, values)
            if path_exists(self.spark, path):
                existing.append(values)
            else:
                make_folder(self.spark, path)
        if not existing:
            return
        empty = self.spark.createDataFrame([], layer.file_schema()).coalesce(1)

        def clear(values: tuple) -> None:
            empty.write.mode("overwrite").parquet(self.partition_path(layer, values))

        with ThreadPoolExecutor(max_workers=min(_EMPTY_WRITERS, len(existing))) as pool:
            list(pool.map(clear, existing))

    def _record_counts(self, layer: Layer, partitions: list[tuple], counts: dict[tuple, int]) -> DataFrame:
        run_id = uuid.uuid4().hex
        now = time.time_ns()
        records = []
        for values in partitions:
            label_def = values[0] if layer is GOLD else None
            records.append((layer.name, label_def, values[-1], counts.get(values, 0), run_id, now))
        log = self.spark.createDataFrame(records, ROW_COUNT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self.counts_root)
        return log

    # -- reading -----------------------------------------------------------------------
    def read(self, layer: Layer, partitions: list[tuple]) -> DataFrame:
        """Rows of the listed partitions; raises when a partition was never built."""
        paths = [self.partition_path(layer, v) for v in dict.fromkeys(partitions)]
        if not paths:
            return self.spark.createDataFrame([], layer.schema)
        df = (
            self.spark.read.schema(layer.read_schema())
            .option("basePath", self.layer_root(layer))
            .parquet(*paths)
        )
        return df.select(*layer.read_schema().fieldNames())

    def read_bronze(self, months: list[dt.date]) -> DataFrame:
        return self.read(BRONZE, [(m,) for m in months]).select(*BRONZE.columns)

    def read_bronze_keyed(self, months: list[dt.date]) -> DataFrame:
        return self.read(BRONZE, [(m,) for m in months])

    def read_silver(self, months: list[dt.date]) -> DataFrame:
        return self.read(SILVER, [(m,) for m in months]).select(*SILVER.columns)

    def read_gold(self, months: list[dt.date], label_defs: list[str]) -> DataFrame:
        return self.read(GOLD, [(d, m) for d in label_defs for m in months]).select(*GOLD.columns)

    def read_layer_all(self, layer: Layer) -> DataFrame:
        """Every partition of a layer, discovered from the folder."""
        df = self.spark.read.schema(layer.read_schema()).parquet(self.layer_root(layer))
        return df.select(*layer.columns)

    def export_csv(self, layer: Layer, partitions: list[tuple], target: str) -> None:
        """Write the listed partitions as CSV files with a header, partitioned as stored.

        Text is written exactly, with its spaces, quotes and line breaks, and NULL stays apart
        from an empty value and from the text that marks it. ``read_csv_export`` reads it back.
        """
        write_csv(self.read(layer, partitions), target, layer.partition_cols)

    def read_csv_export(self, layer: Layer, target: str) -> DataFrame:
        """The rows of a CSV export, equal to those exported."""
        return read_csv(self.spark, target, layer.read_schema()).select(*layer.columns)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every built layer (and the row-count log) as a temporary view named
        ``<prefix>bronze``, ``<prefix>silver``, ``<prefix>gold`` and ``<prefix>row_counts``,
        so the store can be queried with ``spark.sql``; returns the registered names."""
        names = []
        for layer in (BRONZE, SILVER, GOLD):
            if path_exists(self.spark, self.layer_root(layer)):
                self.read_layer_all(layer).createOrReplaceTempView(f"{prefix}{layer.name}")
                names.append(f"{prefix}{layer.name}")
        if self.has_counts():
            self.row_counts().createOrReplaceTempView(f"{prefix}row_counts")
            names.append(f"{prefix}row_counts")
        return names

    def row_counts(self) -> DataFrame:
        """Latest recorded row count per layer, definition and month."""
        log = self.spark.read.schema(ROW_COUNT_SCHEMA).parquet(self.counts_root).where(F.col("row_count") != STARTED)
        latest = log.groupBy("layer", "label_def", "snapshot_date").agg(
            F.max_by(F.struct("row_count", "run_id"), F.struct("recorded_ns", "run_id")).alias("last")
        )
        return latest.select("layer", "label_def", "snapshot_date", F.col("last.row_count").alias("row_count"))

    def completed(self) -> dict[tuple, int]:
        """When each (layer, label_def, month) was last written to the end, in nanoseconds, leaving
        out those whose latest write has only started."""
        if not self.has_counts():
            return {}
        log = self.spark.read.schema(ROW_COUNT_SCHEMA).parquet(self.counts_root)
        last = log.groupBy("layer", "label_def", "snapshot_date").agg(F.max(F.struct("recorded_ns", "row_count")).alias("last")).collect()
        return {(r["layer"], r["label_def"], r["snapshot_date"]): r["last"]["recorded_ns"] for r in last if r["last"]["row_count"] != STARTED}

    def definitions(self) -> list[LabelDefinition]:
        """The label definitions that the gold layer holds."""
        return [LabelDefinition.named(d) for d in sorted({d for layer, d, _ in self.completed() if layer == GOLD.name})]

    def has_counts(self) -> bool:
        return path_exists(self.spark, self.counts_root)
