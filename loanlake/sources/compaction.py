"""Merging the small files that continuous ingestion leaves in each bronze month.

Every micro-batch adds files to the months that it touches. Compaction writes a month's rows again as
few large files, into a table of its own beside the ingested one, and notes which ingested files these
replace. Both take effect with one commit record. So a stopped run neither loses nor doubles rows, the
stream goes on writing to its folder, and :meth:`CompactedBronze.read` gives the rows of both: merged
ones, and files ingested since. Replaced files stay where they are.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.sources.committed import CommittedTable
from loanlake.sources.layers import BRONZE

#: Bytes that one merged file should hold.
FILE_BYTES = 128 << 20

# Replaced files by month folder and name, which no two files share.
_NOTES = T.StructType([T.StructField("file", T.StringType())])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("files_before", T.LongType()),
        T.StructField("files_after", T.LongType()),
    ]
)
_MONTH = BRONZE.partition_cols[0]


class CompactedBronze:
    """Bronze rows that a stream writes to ``ingested``, merged into the table at ``merged``."""

    def __init__(self, spark: SparkSession, ingested: str, merged: str):
        self.spark, self.ingested = spark, ingested
        self.table = CommittedTable(spark, merged, BRONZE.read_schema(), _MONTH)

    def _parts(self) -> list[DataFrame]:
        """Merged rows, and those of ingested files that no merged ones replace. The list of files is
        fixed here, so what is ingested later does not change the rows."""
        schema = BRONZE.read_schema()
        replaced = {r["file"] for r in self.table.notes(_NOTES).collect()}
        files = [f for f in self.spark.read.schema(schema).parquet(self.ingested).inputFiles() if "/".join(f.split("/")[-2:]) not in replaced]
        fresh = [self.spark.read.schema(schema).option("basePath", self.ingested).parquet(*files)] if files else []
        return [self.table.read(), *fresh]

    def read(self) -> DataFrame:
        """All bronze rows with their month, each copy once."""
        first, *rest = [part.select(*BRONZE.read_schema().fieldNames()) for part in self._parts()]
        return first.union(rest[0]) if rest else first

    def _files(self) -> DataFrame:
        """The files that hold rows, with month, size and number of rows; only footers are read."""
        found = [
            part.groupBy(_MONTH, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).agg(F.count("*").alias("n"))
            for part in self._parts() if part.inputFiles()
        ]
        empty = self.spark.createDataFrame([], f"{_MONTH} date, file string, bytes long, n long")
        return empty.union(found[0]).union(found[1]) if len(found) > 1 else empty.union(found[0]) if found else empty

    def _months(self, files: DataFrame) -> dict:
        return {r[_MONTH]: r for r in files.groupBy(_MONTH).agg(F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()}

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge every month that has more files than its size calls for; the others are left alone.

        Returns for each month with rows: snapshot_date, row_count, files_before and files_after."""
        files = self._files()
        before = self._months(files)
        wanted = {month: max(1, -(-r["bytes"] // file_bytes)) for month, r in before.items()}
        due = {month: n for month, n in wanted.items() if before[month]["files"] > n}
        if due:
            # Each row goes to one of its month's tasks by its place in the file that it comes from, so a
            # task that runs again sends it the same way.
            first = dict(zip(due, accumulate(due.values(), initial=0)))
            number = lambda per_month: F.create_map(*[F.lit(x) for item in per_month.items() for x in item])[F.col(_MONTH)]
            task = (number(first) + F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), number(due))).cast("int")
            parts = [p.where(F.col(_MONTH).isin(list(due))).select(*BRONZE.read_schema().fieldNames(), task.alias("task")) for p in self._parts() if p.inputFiles()]
            rows = parts[0].union(parts[1]) if len(parts) > 1 else parts[0]
            merged = files.where(F.col(_MONTH).isin(list(due))).select(F.substring_index("file", "/", -2).alias("file"))
            self.table.write(rows.repartitionById(sum(due.values()), F.col("task")), due, merged)
        after = self._months(self._files()) if due else before
        return self.spark.createDataFrame([(m, r["rows"], before[m]["files"], r["files"]) for m, r in sorted(after.items()) if m in before], REPORT_SCHEMA)
