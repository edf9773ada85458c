"""Layer rows computed on the fly from the raw feed, for reports that need no stored layer.

Silver is a row-by-row function of bronze, and bronze a filter of the feed, so a report
over "the silver rows of the backfill range" can be planned straight from the feed: Catalyst
prunes the feed scan to the columns the report uses and fuses the typing into the same
stage. Reports that must read the stored layers use ``loanlake.sources.layers`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.operators.arrears import to_silver
from loanlake.operators.labels import label_rows_many
from loanlake.operators.snapshots import select_snapshots
from loanlake.params import BACKFILL_END, BACKFILL_START, STANDARD_LABEL, LabelDefinition
from loanlake.sources.feed import read_definitions, read_feed
from loanlake.sources.layers import LayerStore


def bronze_range(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Feed rows of the range's snapshot months, as exact text."""
    return select_snapshots(read_feed(spark, tables_dir), month_spine(start, end))


def silver_range(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Silver rows of the range's snapshot months, planned straight from the feed."""
    return to_silver(bronze_range(spark, tables_dir, start, end))


def stored_silver_range(spark: SparkSession, store_root: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Silver rows of a range read from a built layer store (typed columns, pruned to the
    months' partitions); every report operator accepts it in place of ``silver_range``."""
    return LayerStore(spark, store_root).read_silver(month_spine(start, end))


def gold_range(
    spark: SparkSession,
    tables_dir: str,
    definitions: list[LabelDefinition] | None = None,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
) -> DataFrame:
    """Label rows of the range for the given definitions (the standard one by default)."""
    return label_rows_many(silver_range(spark, tables_dir, start, end), definitions or [STANDARD_LABEL])


def label_definitions(spark: SparkSession, tables_dir: str) -> list[LabelDefinition]:
    """Distinct (threshold, month on book) pairs of the definitions table."""
    pairs = (
        read_definitions(spark, tables_dir)
        .select("dpd", "mob")
        .distinct()
        .orderBy("mob", "dpd")
        .collect()
    )
    return [LabelDefinition(int(r["dpd"]), int(r["mob"])) for r in pairs]
