"""Where jobs keep the layers and state they write.

Jobs that persist layers write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the folder set with ``SparkContext.setCheckpointDir``), never in
a machine-local temporary folder: every executor and a restarted driver must see the same
files. Each job run takes its own subfolder unless the caller passes one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When the session names none and runs in local mode (one machine, as in tests), a fresh
    local folder is set as the checkpoint folder; on a cluster this raises instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
        "(for example an object-store or HDFS path) before running jobs that write layers"
    )


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_root(spark)}/loanlake/{job}-{uuid.uuid4().hex[:12]}"


#: Partitions whose files one task keeps open while it writes; a range of backfill months fits.
OPEN_PARTITIONS = 64
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_partition_writes(spark: SparkSession) -> Iterator[None]:
    """Writes to partition folders that start inside keep a file open per partition.

    Otherwise each task sorts its rows by partition first and holds all of them in memory for that. Only
    rows of partitions beyond OPEN_PARTITIONS are still sorted. The session's own setting comes back afterwards.
    """
    before = spark.conf.get(_WRITERS)
    keep_partitions_open(spark)
    try:
        yield
    finally:
        spark.conf.set(_WRITERS, before)


def keep_partitions_open(spark: SparkSession) -> None:
    """From now on, writes of this session keep a file open per partition, up to OPEN_PARTITIONS."""
    spark.conf.set(_WRITERS, str(max(OPEN_PARTITIONS, int(spark.conf.get(_WRITERS)))))


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents) on the file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    fs.mkdirs(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of the file system that serves it."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, unpacked if its name tells that it is compressed."""
    fs, hadoop_path = _file_system(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
