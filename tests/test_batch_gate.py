"""Streamed batches enter bronze only when complete; all rows and entries are made up."""

from __future__ import annotations

from loanlake.sources.feed import MANIFEST_SCHEMA
from loanlake.streaming.batch_gate import gated_bronze, held_rows, overdue_batches, received_rows, start_gate, start_receiving
from loanlake.streaming.feed_stream import feed_stream
from tests.rows import feed_of, feed_row, manifest_of


def arrive(spark, folder, rows: list[tuple], entries=None) -> None:
    """Deliver rows and manifest entries, then restart both queries."""
    root = f"{folder}/gate"
    feed_of(spark, rows).write.mode("append").parquet(f"{folder}/feed")
    (entries if entries is not None else spark.createDataFrame([], MANIFEST_SCHEMA)).write.mode("append").parquet(f"{folder}/manifest")
    start_receiving(feed_stream(spark, f"{folder}/feed"), root).awaitTermination()
    start_gate(spark, spark.readStream.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest"), root).awaitTermination()


def loans(df) -> list[str]:
    return sorted(r.loan_id for r in df.collect())


def test_batches_wait_for_their_declared_rows(spark, tmp_path):
    root = f"{tmp_path}/gate"
    report = lambda: {(r.batch_id, r.declared_rows, r.delivered_rows, r.overdue_since.day) for r in overdue_batches(spark, root).collect()}
    # Batch 1 lacks a row, 2 is complete with a repeated row, 3 came before its entry, 4 has no declared number.
    arrive(spark, tmp_path, [feed_row("A", 1), feed_row("B", 2), feed_row("B", 2), feed_row("C", 3), feed_row("X", 99)], manifest_of(spark, {1: "2024-03-02", 2: "2024-03-02"}, {1: 2, 2: 2}))
    assert loans(gated_bronze(spark, root)) == ["B", "B"] and loans(held_rows(spark, root)) == ["A", "C", "X"]
    assert report() == set()

    arrive(spark, tmp_path, [feed_row("D", 4)], manifest_of(spark, {3: "2024-03-03T00:00:00", 4: "2024-03-03T00:00:01", 5: "2024-03-03"}, {3: 1, 5: 7}))
    assert loans(gated_bronze(spark, root)) == ["B", "B", "C", "D"]
    assert report() == {(1, 2, 1, 3)}

    # The report stays single, the batch is landed when its last row comes, and later rows follow it.
    arrive(spark, tmp_path, [feed_row("D2", 4), feed_row("D3", 4, snapshot_date="2024-03-15")])
    assert report() == {(1, 2, 1, 3)}
    arrive(spark, tmp_path, [feed_row("A2", 1)], manifest_of(spark, {6: "2024-03-09"}))
    assert loans(gated_bronze(spark, root)) == ["A", "A2", "B", "B", "C", "D", "D2"]
    assert loans(held_rows(spark, root)) == ["X"]
    assert report() == {(5, 7, 0, 4)}
    assert spark.read.parquet(f"{root}/reports").groupBy("batch_id").count().where("count > 1").count() == 0


def test_status_is_written_by_the_tasks_that_count(spark, tmp_path):
    """One task for all counts would hold the memory of every partition; all rows are made up."""
    batches = range(1, 41)
    feed_of(spark, [feed_row("A", b) for b in batches]).repartition(4).write.parquet(f"{tmp_path}/feed")
    manifest_of(spark, {b: "2024-03-02" for b in batches}, {b: 1 for b in batches}).write.parquet(f"{tmp_path}/manifest")
    start_receiving(feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/gate").awaitTermination()
    assert len(received_rows(spark, f"{tmp_path}/gate").inputFiles()) == len(batches)
    start_gate(spark, spark.readStream.schema(MANIFEST_SCHEMA).parquet(f"{tmp_path}/manifest"), f"{tmp_path}/gate").awaitTermination()
    assert len(spark.read.parquet(f"{tmp_path}/gate/status/epoch=0").inputFiles()) > 1
    assert gated_bronze(spark, f"{tmp_path}/gate").count() == len(batches)
