"""Loan version history and restated labels on rows worked out by hand, batches in any order."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.versions import delivered_states, label_restatements, versions_of
from loanlake.params import LabelDefinition
from loanlake.plans.versions import apply_batches, version_table
from loanlake.session import OPEN_PARTITIONS
from loanlake.sources.committed import CommittedTable
from tests.rows import feed_of, feed_row, manifest_of

EXTRACTED = {1: "2024-03-02", 2: "2024-04-02", 3: "2024-05-02", 4: "2024-06-02", 5: "2024-06-02", 9: "2024-03-15"}


@pytest.fixture(scope="module")
def manifest(spark):
    return manifest_of(spark, EXTRACTED)


@pytest.fixture(scope="module")
def feed(spark):
    """Loan A: in arrears, resent unchanged with its date written otherwise, paid, in arrears again. Between
    its first two deliveries a late batch, 9, had it paid. Loan B changes its label and back."""
    return feed_of(spark, [
        feed_row("A", 1, overdue_amt="100"), feed_row("A", 1, overdue_amt="100"), feed_row("A", 2, overdue_amt="100", snapshot_date=" 2024-3-1"), feed_row("A", 3),
        feed_row("A", 4, overdue_amt="100"), feed_row("A", 5, overdue_amt="0100"), feed_row("A", 9, remarks="paid"),
        feed_row("B", 1), feed_row("B", 2, overdue_amt="150"), feed_row("B", 3), feed_row("B", 3, snapshot_date="2024-04-01", installment_num="7"), feed_row("B", 4, snapshot_date="2024-04-01"),
        feed_row(None, 1), feed_row("C", 1, snapshot_date="3/1/2024"), feed_row("D", 77),
    ])


def rows_of(table: CommittedTable) -> list[tuple]:
    rows = table.read().select("loan_id", F.month("snapshot_date"), "version_no", F.date_format("valid_from", "MM-dd"), F.date_format("valid_to", "MM-dd"), "overdue_amt", "remarks")
    return sorted((tuple(r) for r in rows.collect()), key=repr)


EXPECTED = [
    ("A", 3, 1, "03-02", "03-15", "100", None), ("A", 3, 2, "03-15", "04-02", "0", "paid"), ("A", 3, 3, "04-02", "05-02", "100", None), ("A", 3, 4, "05-02", "06-02", "0", None),
    ("A", 3, 5, "06-02", None, "100", None),
    ("B", 3, 1, "03-02", "04-02", "0", None), ("B", 3, 2, "04-02", "05-02", "150", None), ("B", 3, 3, "05-02", None, "0", None),
    ("B", 4, 1, "05-02", "06-02", "0", None), ("B", 4, 2, "06-02", None, "0", None),
]


@pytest.mark.parametrize("order", [[(1, 2, 3, 4, 5, 9, 77)], [(1, 3), (5,), (9, 2), (4,), (9, 1)], [(4, 5), (3,), (2,), (1,), (9,), (1, 2, 3, 4, 5, 9, 77)]])
def test_versions_whatever_the_order_of_batches(spark, feed, manifest, tmp_path, order):
    table = version_table(spark, str(tmp_path / "history"))
    for batches in order:
        apply_batches(table, feed.where(F.col("batch_id").isin(*batches)), manifest)
    assert rows_of(table) == sorted(EXPECTED, key=repr)


def test_restated_labels(spark, feed, manifest, tmp_path):
    table = version_table(spark, str(tmp_path / "history"))
    apply_batches(table, feed.where("batch_id != 4 AND batch_id != 5 OR loan_id = 'B'"), manifest)
    found = label_restatements(table.read(), LabelDefinition(30, 6)).select("loan_id", F.month("snapshot_date"), "first_label", "current_label", F.date_format("restated_at", "MM-dd"))
    # A was in arrears for 29 days only. B's April snapshot first had another month on book, and no label.
    assert {tuple(r) for r in found.collect()} == {("B", 4, None, 0, "06-02")}
    found = label_restatements(table.read(), LabelDefinition(29, 6)).select("loan_id", F.month("snapshot_date"), "first_label", "current_label", F.date_format("restated_at", "MM-dd"))
    assert {tuple(r) for r in found.collect()} == {("A", 3, 1, 0, "05-02"), ("B", 4, None, 0, "06-02")}


def test_full_rows_are_shuffled_once(spark, feed, manifest):
    plan = versions_of(delivered_states(feed, manifest))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1
    assert plan.count("hashpartitioning(loan_id") == 0


SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])
DAYS = [dt.date(2024, m, 1) for m in (1, 2, 3)]


def test_a_stopped_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    table.write(spark.createDataFrame([(1, DAYS[0]), (2, DAYS[1])], SCHEMA), DAYS)
    # Made up: a write that ended before its records were made.
    spark.createDataFrame([(9, DAYS[0])], SCHEMA).write.partitionBy("day").parquet(f"{table.root}/data/run=stopped")
    assert {r.n for r in table.read().collect()} == {1, 2}
    table.write(table.read([DAYS[0]]).withColumn("n", F.col("n") + 10), [DAYS[0], DAYS[1]])
    assert {tuple(r) for r in table.read().collect()} == {(11, DAYS[0])}
    assert table.read([DAYS[1]]).count() == 0 and len(table.partitions()) == 3
    with pytest.raises(ValueError, match="never written"):
        table.read([dt.date(2025, 1, 1)])
    with pytest.raises(ValueError, match="outside"):
        table.write(spark.createDataFrame([(1, DAYS[2])], SCHEMA), DAYS[:1])
    assert {r.n for r in table.read().collect()} == {11}


def test_committed_writes_keep_files_open_instead_of_sorting(spark, feed, manifest, tmp_path, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (seen.append((path, int(spark.conf.get(setting)))), write(self, path, *a, **b))[1])
    apply_batches(version_table(spark, str(tmp_path)), feed, manifest)
    assert [n for path, n in seen if "/data/run=" in path] == [OPEN_PARTITIONS]
