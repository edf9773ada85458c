"""Collections cases over restarts and long gaps; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlake.streaming.collection_cases import read_cases, start_case_stream
from loanlake.streaming.feed_stream import feed_stream
from tests.rows import feed_of, feed_row, manifest_of


def test_cases_open_and_close(spark, tmp_path):
    manifest = manifest_of(spark, {1: "2024-01-02", 2: "2024-02-02", 3: "2024-03-02", 4: "2024-04-02", 5: "2024-07-02", 6: "2024-08-02"})
    row = lambda loan, batch, month, overdue: feed_row(loan, batch, snapshot_date=f"2024-0{month}-01", overdue_amt=overdue)
    triggers = [
        # A is cured and falls behind again; its late older snapshot in batch 3 changes nothing. B is corrected.
        [row("A", 1, 1, "10"), row("A", 1, 1, "30"), row("B", 1, 1, "5"), row("C", 1, 1, "7"), row("D", 1, 1, "0"), row("X", 99, 1, "9"), row(None, 1, 1, "9")],
        [row("A", 2, 2, "0"), row("B", 2, 1, "-5")],
        [row("A", 3, 1, "99"), row("A", 4, 3, "20"), row("D", 4, 4, "n/a")],
        # 91 days after batch 4: A's case ends by the gap, and its next snapshot opens another one.
        [row("A", 5, 2, "40"), row("D", 5, 7, "1")],
        [row("D", 6, 8, "3")],
    ]
    for rows in triggers:
        feed_of(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        start_case_stream(feed_stream(spark, f"{tmp_path}/feed"), manifest, f"{tmp_path}/out").awaitTermination()
    cases = read_cases(spark, f"{tmp_path}/out", manifest)
    assert cases.columns == ["loan_id", "opened_by", "opened_at", "closed_at", "peak_overdue", "outcome"]
    found = {tuple(r) for r in cases.select("loan_id", "opened_by", F.date_format("opened_at", "MM-dd"), F.date_format("closed_at", "MM-dd"), "peak_overdue", "outcome").collect()}
    assert found == {
        ("A", 1, "01-02", "02-02", 30.0, "cured"), ("A", 4, "04-02", "07-01", 20.0, "silent"), ("A", 5, "07-02", None, 40.0, "open"),
        ("B", 1, "01-02", "02-02", 5.0, "cured"), ("C", 1, "01-02", "04-01", 7.0, "silent"), ("D", 5, "07-02", None, 3.0, "open"),
    }


def test_silent_loans_are_forgotten_and_not_reopened_by_late_rows(spark, tmp_path):
    """What is known of all loans is one table; a silent loan leaves it in the trigger that shows its silence."""
    manifest = manifest_of(spark, {1: "2024-01-02", 2: "2024-01-09", 3: "2024-05-02", 4: "2024-05-09"})
    kept = []
    for rows in [[feed_row("A", 1, overdue_amt="5"), feed_row("B", 1, overdue_amt="0")], [feed_row("C", 3, overdue_amt="7")], [feed_row("A", 2, overdue_amt="9"), feed_row("C", 4, overdue_amt="8")]]:
        feed_of(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        start_case_stream(feed_stream(spark, f"{tmp_path}/feed"), manifest, f"{tmp_path}/out").awaitTermination()
        known = spark.read.parquet(f"{tmp_path}/out/loans/turn={len(kept) % 2}").where("loan IS NOT NULL")
        kept.append({r["loan_id"] for r in known.collect()})
    assert kept == [{"A", "B"}, {"C"}, {"C"}]
    found = {tuple(r) for r in read_cases(spark, f"{tmp_path}/out", manifest).select("loan_id", "opened_by", "peak_overdue", "outcome").collect()}
    assert found == {("A", 1, 5.0, "silent"), ("C", 3, 8.0, "open")}
