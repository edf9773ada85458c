"""The command line runs a job with its parameters and writes its rows."""

from __future__ import annotations

import tempfile

from loanlake.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"monthly_backfill", "credit_label_analysis", "gold_label_store", "loan_snapshot_upsert"} <= set(jobs)


def test_runs_a_job_with_parameters(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-", dir=spark.sparkContext.getCheckpointDir().replace("file:", "")) + "/labels"
    assert main(["gold_label_store", small_dir, "--date", "2024-06-01", "--dpd", "60", "--mob", "6", "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r["label_def"] for r in rows} == {"60dpd_6mob"}
    assert {r["snapshot_date"].isoformat() for r in rows} == {"2024-06-01"}
