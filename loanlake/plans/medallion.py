"""Bronze, silver and gold jobs over a set of snapshot months.

A single snapshot is a backfill of one month, so the per-month jobs and the range backfills
share one code path. Each layer is written in one Spark job covering all requested months
(not one job per month), and each layer is built from the layer before it:

* bronze: feed rows whose trimmed ``snapshot_date`` parses to a requested month, kept as the
  exact source text, partitioned by that month;
* silver: bronze rows typed and enriched row by row (``loanlake.operators.arrears``);
* gold: silver rows at each definition's month on book, labelled, partitioned by label
  definition and month, so definitions never replace each other.

Reruns replace exactly the requested months; months whose source has no rows are written
empty. Row counts per layer and month are recorded in the store's row-count log.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.operators.arrears import to_silver
from loanlake.operators.labels import label_rows_many
from loanlake.operators.snapshots import SNAPSHOT_KEY, select_snapshots
from loanlake.params import BACKFILL_END, BACKFILL_START, STANDARD_LABEL, LabelDefinition, parse_day
from loanlake.plans.silver_sql import with_silver
from loanlake.session import new_workspace
from loanlake.sources.csv_text import read_csv, write_csv
from loanlake.sources.feed import FEED_SCHEMA, read_feed
from loanlake.sources.layers import BRONZE, GOLD, SILVER, LayerStore

LAYERS = ("bronze", "silver", "gold")


def build_bronze(store: LayerStore, feed: DataFrame, months: list[dt.date]) -> dict[tuple, int]:
    """Land the feed rows of ``months`` in bronze; returns the rows per month."""
    rows = select_snapshots(feed, months, key=SNAPSHOT_KEY)
    return store.write(BRONZE, rows, [(m,) for m in months])


def build_silver(store: LayerStore, months: list[dt.date]) -> dict[tuple, int]:
    """Type the bronze partitions of ``months``; fails if one was never built."""
    return store.write(SILVER, to_silver(store.read_bronze(months)), [(m,) for m in months])


def build_gold(store: LayerStore, months: list[dt.date], definitions: list[LabelDefinition]) -> dict[tuple, int]:
    """Label the silver partitions of ``months`` for every definition in one pass."""
    definitions = list(dict.fromkeys(definitions))
    labels = label_rows_many(store.read_silver(months), definitions)
    return store.write(GOLD, labels, [(d.name, m) for d in definitions for m in months], rebalance=True)


def build_gold_pairs(store: LayerStore, pairs: list[tuple[LabelDefinition, dt.date]]) -> dict[tuple, int]:
    """Label only the listed (definition, month) pairs, all in one pass over silver."""
    pairs = list(dict.fromkeys(pairs))
    months = sorted({m for _, m in pairs})
    definitions = list(dict.fromkeys(d for d, _ in pairs))
    wanted = [f"{d.name}|{m.isoformat()}" for d, m in pairs]
    labels = label_rows_many(store.read_silver(months), definitions).where(
        F.concat_ws("|", F.col("label_def"), F.col("snapshot_date").cast("string")).isin(wanted)
    )
    return store.write(GOLD, labels, [(d.name, m) for d, m in pairs], rebalance=True)


def run_backfill(
    store: LayerStore,
    feed: DataFrame,
    months: list[dt.date],
    definitions: list[LabelDefinition] | None = None,
    layers: tuple[str, ...] = LAYERS,
) -> None:
    """Build the requested layers for ``months`` in order: bronze, then silver, then gold."""
    definitions = definitions or [STANDARD_LABEL]
    if "bronze" in layers:
        build_bronze(store, feed, months)
    if "silver" in layers:
        build_silver(store, months)
    if "gold" in layers:
        build_gold(store, months, definitions)


def resume_backfill(
    store: LayerStore,
    feed: DataFrame,
    months: list[dt.date],
    definition: LabelDefinition = STANDARD_LABEL,
) -> dict[str, list[dt.date]]:
    """Finish a stopped backfill or rerun: rebuild only the months each layer has not completed.

    A month is complete in a layer when its latest write there has ended, and later than the
    layer before it was written; otherwise its rows are missing, partial or stale. Gold is
    rebuilt for every definition that the store holds. Returns the months rebuilt per layer.
    """
    done = store.completed()
    definitions = list(dict.fromkeys([definition, *store.definitions()]))

    def fresh(layer: str, label_def: str | None, month: dt.date, source: str | None) -> bool:
        written = done.get((layer, label_def, month))
        return written is not None and (source is None or written > done.get((source, None, month), written))

    bronze = [m for m in months if not fresh("bronze", None, m, None)]
    silver = [m for m in months if m in bronze or not fresh("silver", None, m, "bronze")]
    pairs = [(d, m) for d in definitions for m in months if m in silver or not fresh("gold", d.name, m, "silver")]
    if bronze:
        build_bronze(store, feed, bronze)
    if silver:
        build_silver(store, silver)
    if pairs:
        build_gold_pairs(store, pairs)
    stale = {m for _, m in pairs}
    return {"bronze": bronze, "silver": silver, "gold": [m for m in months if m in stale]}


def rerun_month(store: LayerStore, feed: DataFrame, month: dt.date, definition: LabelDefinition = STANDARD_LABEL) -> None:
    """Rebuild bronze, silver and gold of one month from the current feed, for ``definition`` and
    every other that the store holds."""
    run_backfill(store, feed, [month], list(dict.fromkeys([definition, *store.definitions()])))


def land_csv(spark: SparkSession, source: str, months: list[dt.date], target: str) -> DataFrame:
    """Land the feed rows of ``months`` from a CSV source as bronze CSV, one folder per month, and return
    these months as they read back. Only they are replaced; one without rows holds a header alone."""
    observation = Observation(f"landed_{uuid.uuid4().hex}")
    rows = select_snapshots(read_csv(spark, source, FEED_SCHEMA), months, key=SNAPSHOT_KEY)
    write_csv(rows.observe(observation, F.collect_set(SNAPSHOT_KEY).alias("months")), target, (SNAPSHOT_KEY,))
    filled = set(observation.get["months"])
    for month in months:
        if month not in filled:
            write_csv(spark.createDataFrame([], FEED_SCHEMA).coalesce(1), f"{target}/{SNAPSHOT_KEY}={month}")
    return read_csv(spark, target, FEED_SCHEMA, [f"{SNAPSHOT_KEY}={month}" for month in months])


# -- jobs over a tables folder ------------------------------------------------------------


def _store(spark: SparkSession, job: str, workspace: str | None) -> LayerStore:
    return LayerStore(spark, workspace or new_workspace(spark, job))


def bronze_ingest(spark: SparkSession, tables_dir: str, date: str = BACKFILL_END, workspace: str | None = None) -> DataFrame:
    """Land one monthly snapshot of the feed in bronze and return its rows."""
    month = parse_day(date)
    store = _store(spark, "bronze_ingest", workspace)
    build_bronze(store, read_feed(spark, tables_dir), [month])
    return store.read_bronze([month])


def silver_loan_daily(spark: SparkSession, tables_dir: str, date: str = BACKFILL_END, workspace: str | None = None) -> DataFrame:
    """Land one snapshot in bronze, type it into silver and return the silver rows."""
    month = parse_day(date)
    store = _store(spark, "silver_loan_daily", workspace)
    build_bronze(store, read_feed(spark, tables_dir), [month])
    build_silver(store, [month])
    return store.read_silver([month])


def gold_label_store(
    spark: SparkSession,
    tables_dir: str,
    date: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Carry one snapshot through bronze and silver to gold and return its labels."""
    month = parse_day(date)
    store = _store(spark, "gold_label_store", workspace)
    run_backfill(store, read_feed(spark, tables_dir), [month], [definition])
    return store.read_gold([month], [definition.name])


def bronze_backfill(
    spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, workspace: str | None = None
) -> DataFrame:
    """Land every month of a range in bronze in one job and return the bronze rows."""
    months = month_spine(start, end)
    store = _store(spark, "bronze_backfill", workspace)
    build_bronze(store, read_feed(spark, tables_dir), months)
    return store.read_bronze(months)


def silver_backfill(
    spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, workspace: str | None = None
) -> DataFrame:
    """Build bronze, then silver, for every month of a range; return the silver rows."""
    months = month_spine(start, end)
    store = _store(spark, "silver_backfill", workspace)
    run_backfill(store, read_feed(spark, tables_dir), months, layers=("bronze", "silver"))
    return store.read_silver(months)


def gold_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Build all three layers for a range and return the label store of one definition."""
    return monthly_backfill(spark, tables_dir, start, end, definition, workspace)


def monthly_backfill(
    spark: SparkSession,
    tables_dir: str,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    definition: LabelDefinition = STANDARD_LABEL,
    workspace: str | None = None,
) -> DataFrame:
    """Build bronze, silver and gold for every month of a range; return the label store."""
    months = month_spine(start, end)
    store = _store(spark, "monthly_backfill", workspace)
    run_backfill(store, read_feed(spark, tables_dir), months, [definition])
    return store.read_gold(months, [definition.name])


def snapshot_rerun_replace(
    spark: SparkSession,
    tables_dir: str,
    date: str = BACKFILL_END,
    start: str = BACKFILL_START,
    end: str = BACKFILL_END,
    workspace: str | None = None,
) -> DataFrame:
    """Backfill a range, then rerun one month of all layers from the current feed; return
    the whole silver layer of the range after the rerun."""
    months = month_spine(start, end)
    store = _store(spark, "snapshot_rerun_replace", workspace)
    feed = read_feed(spark, tables_dir)
    run_backfill(store, feed, months)
    rerun_month(store, feed, parse_day(date))
    return store.read_silver(months)


def snapshot_row_counts(
    spark: SparkSession, tables_dir: str, start: str = BACKFILL_START, end: str = BACKFILL_END, workspace: str | None = None
) -> DataFrame:
    """Backfill a range and report the rows each layer holds per month, zeros included."""
    months = month_spine(start, end)
    store = _store(spark, "snapshot_row_counts", workspace)
    run_backfill(store, read_feed(spark, tables_dir), months)
    counts = store.row_counts().where(
        (F.col("layer") != "gold") | (F.col("label_def") == STANDARD_LABEL.name)
    )
    return counts.where(F.col("snapshot_date").isin(months)).select("layer", "snapshot_date", "row_count")


# Rows per layer and month of the range after the standard backfill, zeros included.
SNAPSHOT_ROW_COUNTS_SQL = with_silver(
    """, months AS (SELECT CAST(m AS DATE) AS snapshot_date FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
    layers AS (SELECT * FROM (VALUES ('bronze'), ('silver'), ('gold')) t(layer))
    SELECT l.layer, m.snapshot_date,
           (SELECT count(*) FROM silver_range s WHERE s.snapshot_date = m.snapshot_date AND (l.layer <> 'gold' OR s.mob = 6)) AS row_count
    FROM layers l, months m"""
)
