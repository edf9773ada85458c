"""CSV files that keep every text exactly: spaces, quotes, line breaks, and NULL apart from empty.

Every value is quoted and quotes inside are doubled. NULL alone is written as the marker; a text that
looks like the marker gets one more backslash in front, which reading takes off again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.session import first_line, is_folder, unsorted_partition_writes

OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N", "emptyValue": "",
}


def write_csv(rows: DataFrame, target: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``rows`` with a header; with ``partition_cols`` only the partitions that get rows are replaced."""
    text = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType) and f.name not in partition_cols]
    marked = {c: F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in text}
    writer = rows.withColumns(marked).write.mode("overwrite").options(**OPTIONS, quoteAll=True)
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    with unsorted_partition_writes(rows.sparkSession):
        writer.csv(target)


def read_by_header(spark: SparkSession, path: str, required: list[str], within: list[str] | None = None, **options) -> DataFrame:
    """The CSV files at ``path`` (or in its subfolders ``within``) as text columns, bound by header name.

    Spark binds the columns of all files by position, so files are grouped by their header line first and
    each group is read by itself. A file without a ``required`` column is an error; other columns may be
    missing from some files and are NULL there.
    """
    paths = [f"{path}/{folder}" for folder in within] if within is not None else [path]
    files = spark.read.text(paths).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: first_line(spark, file), files))
    reader = spark.read.options(**options).option("header", True).option("inferSchema", False)
    if is_folder(spark, path):
        reader = reader.option("basePath", path)
    groups = [paths] if len(set(headers)) < 2 else [[f for f, h in zip(files, headers) if h == header] for header in dict.fromkeys(headers)]
    frames = []
    for group in groups:
        frame = reader.csv(group)
        if missing := [c for c in required if c not in frame.columns]:
            raise ValueError(f"CSV file lacks required columns {missing}: {group[0]}")
        frames.append(frame)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, within: list[str] | None = None) -> DataFrame:
    """Read files written by ``write_csv`` by header name, in any column order, from ``path`` or only its
    subfolders ``within``; a column that a file lacks is an error."""
    raw = read_by_header(spark, path, schema.fieldNames(), within, **OPTIONS)
    return raw.select(*[
        (F.when(F.col(f.name).rlike(r"^\\\\+N$"), F.substring(f.name, 2, 1 << 30)).otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema
    ])
