"""Merging the small files of streamed bronze months; all rows are made up."""

from __future__ import annotations

import pytest

from loanlake.sources.compaction import CompactedBronze
from loanlake.sources.feed import FEED_COLUMNS
from loanlake.streaming.feed_stream import feed_stream, start_bronze_stream
from tests.rows import feed_of, feed_row


def land(spark, folder, rows: list[tuple]) -> None:
    """Two more extract files, ingested by the stream."""
    feed_of(spark, rows).repartition(2).write.mode("append").parquet(f"{folder}/landing")
    start_bronze_stream(feed_stream(spark, f"{folder}/landing"), f"{folder}/bronze", f"{folder}/progress").awaitTermination()


def contents(store: CompactedBronze) -> list[tuple]:
    return sorted((tuple(r) for r in store.read().select(*FEED_COLUMNS).collect()), key=repr)


def report(df) -> dict[int, tuple]:
    return {r.snapshot_date.month: (r.row_count, r.files_before, r.files_after) for r in df.collect()}


def test_compaction_between_and_after_ingestion(spark, tmp_path, monkeypatch):
    march = [feed_row(f"A{i}", 1, remarks=' "x"\n') for i in range(20)] + [feed_row("A1", 1)] * 3
    april = [feed_row("B", 2, snapshot_date=" 2024-4-1"), feed_row("C", 2, snapshot_date="2024-04-15")]
    land(spark, tmp_path, march)
    land(spark, tmp_path, march[:5] + april)
    expected = march + march[:5] + april[:1]
    store = CompactedBronze(spark, f"{tmp_path}/bronze", f"{tmp_path}/merged")

    def stopped(*args, **kwargs):
        raise RuntimeError("made-up failure before the commit")

    create = spark.createDataFrame
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", lambda self, data, schema=None, **kw: stopped() if data and "run" in getattr(schema, "names", []) else create(data, schema, **kw))
        with pytest.raises(RuntimeError):
            store.compact()
    assert contents(store) == sorted(expected, key=repr)

    assert report(store.compact()) == {3: (28, 4, 1), 4: (1, 1, 1)}
    assert contents(store) == sorted(expected, key=repr)
    assert report(store.compact()) == {3: (28, 1, 1), 4: (1, 1, 1)}

    land(spark, tmp_path, april[:1] + march[:1])
    assert contents(store) == sorted(expected + april[:1] + march[:1], key=repr)
    assert report(store.compact()) == {3: (29, 2, 1), 4: (2, 2, 1)}
    assert contents(store) == sorted(expected + april[:1] + march[:1], key=repr)


def test_large_months_keep_several_files(spark, tmp_path):
    for _ in range(3):
        land(spark, tmp_path, [feed_row(f"A{i}", 1) for i in range(200)])
    store = CompactedBronze(spark, f"{tmp_path}/bronze", f"{tmp_path}/merged")
    size = sum(f.stat().st_size for f in (tmp_path / "bronze").rglob("*.parquet"))
    ((rows, before, after),) = report(store.compact(file_bytes=size // 2)).values()
    assert (rows, before) == (600, 6) and after in (2, 3)
