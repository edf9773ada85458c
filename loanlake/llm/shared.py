"""Helpers the text operators share: results kept between stages, and the hold-out rule."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    What follows reads these files: an expensive pass over the texts runs once however often its
    result is used, and a lost executor repeats only its own later work. Spark deletes them when
    nothing refers to them any more, if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def slot_filter(slots: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits with those set that the only column of ``slots`` names.

    Tasks set the bits, and a few bitmaps reach the driver, whatever the number of rows."""

    def pack(batches):
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    total = np.zeros(size // 8, np.uint8)
    for row in slots.distinct().repartition(4).mapInArrow(pack, "bits binary").toLocalIterator():
        total |= np.frombuffer(row.bits, np.uint8)
    return total


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
