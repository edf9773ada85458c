"""Tables whose partitions are replaced by commit records.

Layout under a table's root::

    data/run=<id>/<column>=<value>/    the files of one write
    commits/                           one record per partition and write
    notes/run=<id>/                    rows that a write keeps about itself, if any

A write puts its files into a folder of its own and then appends its records, as one small file. A
partition's rows are those of its latest record. So a write that is stopped changes nothing, readers
and the write itself may go on reading the rows that it replaces, and a repeated write is a new record.
Files of earlier writes stay until someone removes folders that no reader uses any more. One writer at
a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.session import path_exists, unsorted_partition_writes

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.StringType(), False),
        T.StructField("run", T.StringType(), False),
        T.StructField("number", T.LongType(), False),
        T.StructField("filled", T.BooleanType(), False),
    ]
)


class CommittedTable:
    """A table at ``root`` with the columns of ``schema``, partitioned by the date ``column``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, column: str):
        self.spark, self.root, self.schema, self.column = spark, root.rstrip("/"), schema, column

    def _latest(self) -> dict[str, tuple[int, str, bool]]:
        """Number, run and whether it has rows, of each partition's latest record."""
        if not path_exists(self.spark, f"{self.root}/commits"):
            return {}
        records = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        last = records.groupBy("partition").agg(F.max(F.struct("number", "run", "filled")).alias("last"))
        return {r["partition"]: tuple(r["last"]) for r in last.collect()}

    def partitions(self) -> list[str]:
        """The partitions written so far, those without rows included."""
        return sorted(self._latest())

    def write(self, rows: DataFrame, partitions: Iterable, notes: DataFrame | None = None) -> None:
        """Replace exactly ``partitions`` by ``rows``; those without rows become empty. ``notes`` take
        effect together with them.

        ``rows`` should arrive with each partition in few tasks, which write one file each per partition."""
        wanted = {str(p) for p in partitions}
        if not wanted:
            return
        run, observation = uuid.uuid4().hex, Observation(f"committed_{uuid.uuid4().hex}")
        observed = rows.select(*self.schema.fieldNames()).observe(observation, F.collect_set(F.col(self.column).cast("string")).alias("filled"))
        with unsorted_partition_writes(self.spark):
            observed.write.partitionBy(self.column).parquet(f"{self.root}/data/run={run}")
        filled = set(observation.get["filled"])
        if stray := sorted(filled - wanted):
            raise ValueError(f"rows fall outside the partitions to write: {stray[:5]}")
        if notes is not None:
            notes.coalesce(1).write.parquet(f"{self.root}/notes/run={run}")
        number = max((n for n, *_ in self._latest().values()), default=0) + 1
        records = self.spark.createDataFrame([(p, run, number, p in filled) for p in sorted(wanted)], COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """The current rows of the listed partitions, or of all; one that was never written is an error."""
        latest = self._latest()
        wanted = sorted(latest) if partitions is None else sorted({str(p) for p in partitions})
        if absent := [p for p in wanted if p not in latest]:
            raise ValueError(f"partitions were never written: {absent[:5]}")
        paths = [f"{self.root}/data/run={latest[p][1]}/{self.column}={p}" for p in wanted if latest[p][2]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([f for f in self.schema if f.name != self.column] + [T.StructField("run", T.StringType()), self.schema[self.column]])
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/data").parquet(*paths).select(*self.schema.fieldNames())

    def notes(self, schema: T.StructType) -> DataFrame:
        """The notes of every write that came to its end."""
        commits = f"{self.root}/commits"
        runs = [r["run"] for r in self.spark.read.schema(COMMIT_SCHEMA).parquet(commits).select("run").distinct().collect()] if path_exists(self.spark, commits) else []
        paths = [path for run in sorted(runs) if path_exists(self.spark, path := f"{self.root}/notes/run={run}")]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
