"""Storage semantics of the layers: reruns replace exactly their months, empty months are
written empty, never-built months fail to read, definitions are kept apart, and a
backfill equals the same months built one at a time."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_spine
from loanlake.params import LabelDefinition
from loanlake.plans import medallion
from loanlake.sources.csv_text import write_csv
from loanlake.sources.feed import read_feed
from loanlake.sources.layers import LayerStore
from tests.rows import feed_of, feed_row

D = dt.date


def _store(spark):
    return LayerStore(spark, tempfile.mkdtemp(prefix="layers-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rerun_changes_nothing_and_leaves_other_months(spark, small_dir):
    store = _store(spark)
    feed = read_feed(spark, small_dir)
    months = month_spine("2023-05-01", "2023-08-01")
    medallion.run_backfill(store, feed, months)
    before = _rows(store.read_silver(months))
    medallion.rerun_month(store, feed, months[1])
    medallion.rerun_month(store, feed, months[1])
    assert _rows(store.read_silver(months)) == before


def test_empty_rerun_clears_the_month(spark, small_dir):
    store = _store(spark)
    feed = read_feed(spark, small_dir)
    month = D(2023, 6, 1)
    medallion.run_backfill(store, feed, [month, D(2023, 7, 1)])
    assert store.read_silver([month]).count() > 0
    medallion.rerun_month(store, feed.where(F.lit(False)), month)
    assert store.read_bronze([month]).count() == 0
    assert store.read_silver([month]).count() == 0
    assert store.read_gold([month], ["30dpd_6mob"]).count() == 0
    assert store.read_silver([D(2023, 7, 1)]).count() > 0


def test_never_built_month_fails(spark, small_dir):
    store = _store(spark)
    medallion.run_backfill(store, read_feed(spark, small_dir), [D(2023, 6, 1)])
    with pytest.raises(Exception):
        store.read_silver([D(2023, 9, 1)]).count()
    with pytest.raises(Exception):
        medallion.build_silver(store, [D(2023, 9, 1)])


def test_backfill_equals_monthly_runs(spark, small_dir):
    feed = read_feed(spark, small_dir)
    months = month_spine("2023-06-01", "2023-09-01")
    together, apart = _store(spark), _store(spark)
    medallion.run_backfill(together, feed, months)
    for m in months:
        medallion.run_backfill(apart, feed, [m])
    assert _rows(together.read_gold(months, ["30dpd_6mob"])) == _rows(apart.read_gold(months, ["30dpd_6mob"]))
    assert _rows(together.read_bronze(months)) == _rows(apart.read_bronze(months))


def test_two_definitions_are_both_kept(spark, small_dir):
    store = _store(spark)
    feed = read_feed(spark, small_dir)
    months = month_spine("2023-06-01", "2023-08-01")
    medallion.run_backfill(store, feed, months, [LabelDefinition(30, 6)])
    first = _rows(store.read_gold(months, ["30dpd_6mob"]))
    medallion.build_gold(store, months, [LabelDefinition(60, 6)])
    assert _rows(store.read_gold(months, ["30dpd_6mob"])) == first
    assert store.read_gold(months, ["60dpd_6mob"]).count() == len(first)


def test_row_counts_cover_every_month(spark, small_dir):
    store = _store(spark)
    months = month_spine("2022-11-01", "2023-02-01")
    medallion.run_backfill(store, read_feed(spark, small_dir), months)
    counts = {(r["layer"], r["snapshot_date"]): r["row_count"] for r in store.row_counts().collect()}
    assert len(counts) == 3 * len(months)
    for m in months:
        assert counts[("bronze", m)] == store.read_bronze([m]).count()
        assert counts[("silver", m)] == counts[("bronze", m)]
        assert counts[("gold", m)] == store.read_gold([m], ["30dpd_6mob"]).count()


def test_resume_rebuilds_only_unfinished_months(spark, small_dir):
    store = _store(spark)
    feed = read_feed(spark, small_dir)
    months = month_spine("2023-05-01", "2023-08-01")
    medallion.build_bronze(store, feed, months)
    medallion.build_silver(store, months[:2])
    todo = medallion.resume_backfill(store, feed, months)
    assert todo["bronze"] == [] and todo["silver"] == months[2:] and todo["gold"] == months
    expected = _store(spark)
    medallion.run_backfill(expected, feed, months)
    assert _rows(store.read_gold(months, ["30dpd_6mob"])) == _rows(expected.read_gold(months, ["30dpd_6mob"]))
    assert medallion.resume_backfill(store, feed, months) == {"bronze": [], "silver": [], "gold": []}


def test_bronze_csv_export_round_trips(spark, data_dir):
    import os

    from loanlake.sources.layers import BRONZE

    tables = os.path.join(data_dir, "odd")
    store = _store(spark)
    months = month_spine("2023-01-01", "2023-04-01")
    medallion.build_bronze(store, read_feed(spark, tables), months)
    target = store.root + "/bronze_csv"
    store.export_csv(BRONZE, [(m,) for m in months], target)
    assert _rows(store.read_csv_export(BRONZE, target)) == _rows(store.read_bronze(months))


def test_reports_run_over_the_stored_silver(spark, small_dir):
    from loanlake.operators import portfolio
    from loanlake.plans.inputs import silver_range, stored_silver_range

    store = _store(spark)
    medallion.run_backfill(store, read_feed(spark, small_dir), month_spine("2023-01-01", "2024-12-01"))
    stored = portfolio.portfolio_arrears_summary(stored_silver_range(spark, store.root))
    planned = portfolio.portfolio_arrears_summary(silver_range(spark, small_dir))
    assert _rows(stored) == _rows(planned)


def test_layers_are_queryable_with_sql(spark, small_dir):
    store = _store(spark)
    months = month_spine("2023-06-01", "2023-08-01")
    medallion.run_backfill(store, read_feed(spark, small_dir), months)
    assert set(store.register_views("t_")) == {"t_bronze", "t_silver", "t_gold", "t_row_counts"}
    got = spark.sql("SELECT count(*) AS n FROM t_gold WHERE label_def = '30dpd_6mob'").collect()[0]["n"]
    assert got == store.read_gold(months, ["30dpd_6mob"]).count()
    logged = spark.sql("SELECT sum(row_count) AS n FROM t_row_counts WHERE layer = 'silver'").collect()[0]["n"]
    assert logged == store.read_silver(months).count()


def test_layer_writes_keep_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    """A task that sorts its rows by month first holds all of them in memory."""
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (seen.append((path, int(spark.conf.get(setting)))), write(self, path, *a, **b))[1])
    before, months = spark.conf.get(setting), month_spine("2023-01-01", "2024-12-01")
    rows = feed_of(spark, [feed_row("A", 1, snapshot_date=str(m)) for m in months])
    store = LayerStore(spark, str(tmp_path))
    medallion.build_bronze(store, rows, months)
    medallion.build_silver(store, months)
    assert [n >= len(months) for path, n in seen if path.endswith(("/bronze", "/silver"))] == [True, True]
    assert spark.conf.get(setting) == before and store.read_silver(months).count() == len(months)


def test_csv_months_are_written_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.csv
    monkeypatch.setattr(DataFrameWriter, "csv", lambda self, path, *a, **b: (seen.append(int(spark.conf.get(setting))), write(self, path, *a, **b))[1])
    months = month_spine("2023-01-01", "2024-12-01")
    rows = feed_of(spark, [feed_row("A", 1, snapshot_date=str(m)) for m in months])
    write_csv(rows, f"{tmp_path}/csv", ("snapshot_date",))
    assert seen[0] >= len(months) and len(spark.read.text(f"{tmp_path}/csv").inputFiles()) >= len(months)
