"""Streaming jobs over a landing folder: arrivals in several files, restarts between them,
no batch lost or repeated."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrameWriter

from loanlake.session import OPEN_PARTITIONS
from loanlake.sources.feed import FEED_SCHEMA
from loanlake.streaming import feed_stream as S
from tests.rows import feed_of, feed_row


def _row(i, snap, due="1000", overdue="0", inst="6", batch=1):
    return (f"L{i}", "C1", "2023-01-01", "10", inst, "10000", due, "0", overdue, "5000", snap, None, batch)


# Made-up arrivals: a regular batch, a late batch for an earlier month, and odd dates.
WAVES = [
    [_row(1, "2023-07-01", overdue="1000"), _row(2, "2023-07-01"), _row(3, "2023-07-15"), _row(4, None)],
    [_row(5, "2023-06-01", overdue="3000", batch=2), _row(5, "2023-06-01", overdue="3000", batch=2), _row(6, "bad", batch=2)],
    [_row(7, " 2023-08-01 ", due="0", overdue="500", batch=3)],
]


def _replay(spark, start):
    ws = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    for wave in WAVES:
        spark.createDataFrame(wave, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{ws}/landing")
        q = start(S.feed_stream(spark, f"{ws}/landing"), ws)
        q.awaitTermination()
        assert q.exception() is None
    return ws


def test_bronze_lands_first_of_month_rows_once(spark):
    ws = _replay(spark, lambda s, w: S.start_bronze_stream(s, f"{w}/bronze", f"{w}/ck"))
    rows = S.read_stream_bronze(spark, f"{ws}/bronze").collect()
    assert sorted(r["loan_id"] for r in rows) == ["L1", "L2", "L5", "L5", "L7"]
    # A restart with nothing new lands nothing.
    S.start_bronze_stream(S.feed_stream(spark, f"{ws}/landing"), f"{ws}/bronze", f"{ws}/ck").awaitTermination()
    assert S.read_stream_bronze(spark, f"{ws}/bronze").count() == 5


def test_labels_counts_and_alerts(spark):
    ws = _replay(spark, lambda s, w: S.start_label_stream(s, f"{w}/silver", f"{w}/gold", f"{w}/ck"))
    gold = {(r["loan_id"], r["label"]) for r in S.read_stream_gold(spark, f"{ws}/gold").collect()}
    assert gold == {("L1", 1), ("L2", 0), ("L5", 1), ("L7", 0)}

    ws = _replay(spark, lambda s, w: S.start_snapshot_count_stream(s, f"{w}/counts", f"{w}/ck"))
    counts = {(r["snapshot_date"].isoformat() if r["snapshot_date"] else None): r["row_count"] for r in S.read_snapshot_counts(spark, f"{ws}/counts").collect()}
    assert counts == {"2023-07-01": 2, "2023-07-15": 1, None: 2, "2023-06-01": 2, "2023-08-01": 1}

    ws = _replay(spark, lambda s, w: S.start_alert_stream(s, f"{w}/alerts", f"{w}/ck"))
    alerts = sorted(r["loan_id"] for r in S.read_alerts(spark, f"{ws}/alerts").collect())
    assert alerts == ["L1", "L5", "L5"]


def test_late_batch_updates_an_earlier_date(spark):
    ws = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    # Made-up arrivals: the third file resends rows for a month counted two files earlier.
    waves = [[_row(1, "2023-07-01"), _row(2, "2023-08-01")], [_row(3, "2023-08-01")], [_row(4, "2023-07-01"), _row(5, "2023-07-01")]]
    for wave in waves:
        spark.createDataFrame(wave, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{ws}/landing")
        q = S.start_snapshot_count_stream(S.feed_stream(spark, f"{ws}/landing"), f"{ws}/counts", f"{ws}/ck")
        q.awaitTermination()
    counts = {r["snapshot_date"].isoformat(): r["row_count"] for r in S.read_snapshot_counts(spark, f"{ws}/counts").collect()}
    assert counts == {"2023-07-01": 3, "2023-08-01": 2}


def test_label_stream_keeps_files_open_instead_of_sorting(spark, tmp_path, monkeypatch):
    """A task that sorts its rows by month first holds all of them in memory."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    feed_of(spark, [feed_row("A", 1), feed_row("B", 1, snapshot_date="2024-04-01")]).write.parquet(f"{tmp_path}/landing")
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (seen.append(int(self._spark.conf.get(setting))), write(self, path, *a, **b))[1])
    S.start_label_stream(S.feed_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/silver", f"{tmp_path}/gold", f"{tmp_path}/labels").awaitTermination()
    assert seen == [OPEN_PARTITIONS] * 2


def test_bronze_stream_keeps_files_open_instead_of_sorting(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    feed_of(spark, [feed_row("A", 1), feed_row("B", 1, snapshot_date="2024-04-01")]).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get(setting)
    try:
        S.start_bronze_stream(S.feed_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/bronze", f"{tmp_path}/ingest").awaitTermination()
        assert int(spark.conf.get(setting)) == OPEN_PARTITIONS and S.read_stream_bronze(spark, f"{tmp_path}/bronze").count() == 2
    finally:
        spark.conf.set(setting, before)
