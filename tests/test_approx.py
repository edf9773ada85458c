"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake.operators.curves import bad_rate_by_mob
from loanlake.plans import analysis, approx
from loanlake.plans.inputs import silver_range


def test_distinct_customers(spark, medium_dir):
    est = {r["snapshot_date"]: r["customers"] for r in approx.approx_distinct_customers_by_snapshot(spark, medium_dir).collect()}
    exact = {
        r["snapshot_date"]: r["n"]
        for r in silver_range(spark, medium_dir).groupBy("snapshot_date").agg(F.countDistinct("Customer_ID").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        if n < 1000:
            assert est[month] == n
        else:
            assert abs(est[month] - n) <= 0.05 * n


def test_dpd_quantiles_rank_error(spark, medium_dir):
    got = approx.approx_dpd_quantiles_by_snapshot(spark, medium_dir).collect()
    rows = silver_range(spark, medium_dir).where("dpd > 0").select("snapshot_date", "dpd").collect()
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r["snapshot_date"], []).append(r["dpd"])
    assert {r["snapshot_date"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["snapshot_date"]])
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["snapshot_date"], col)


def test_top_balance_shares(spark, medium_dir):
    got = {r["Customer_ID"]: r["balance_share"] for r in approx.approx_top_customers_by_balance(spark, medium_dir).collect()}
    sums = (
        silver_range(spark, medium_dir)
        .where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(F.sum(F.col("balance").cast("double")).alias("b"))
        .collect()
    )
    total = sum(r["b"] for r in sums)
    for r in sums:
        share = r["b"] / total
        if share >= 0.01:
            assert r["Customer_ID"] in got
            assert abs(got[r["Customer_ID"]] - share) <= 0.01 * share
        if share < 0.005:
            assert r["Customer_ID"] not in got


def test_sampled_curve_is_close(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    flagged = analysis.flagged_cohort(spark, tables)
    exact = {r["mob"]: r["bad_rate"] for r in bad_rate_by_mob(flagged).collect()}
    rows = {r["mob"]: r["n"] for r in flagged.groupBy("mob").agg(F.count(F.lit(1)).alias("n")).collect()}
    sampled = {r["mob"]: r["bad_rate"] for r in analysis.sampled_bad_rate_by_mob(spark, tables).collect()}
    checked = [m for m, n in rows.items() if n >= 10_000]
    assert checked
    for m in checked:
        assert abs(sampled[m] - exact[m]) <= 0.02, m


def test_sample_keeps_whole_loans(spark, small_dir):
    from loanlake.operators.approx import sample_loans

    silver = silver_range(spark, small_dir)
    kept = sample_loans(silver, 0.1)
    per_loan = kept.groupBy("loan_id").count().join(silver.groupBy("loan_id").count().withColumnRenamed("count", "all"), "loan_id")
    assert per_loan.where("count != all").count() == 0
    share = kept.select("loan_id").distinct().count() / silver.where("loan_id IS NOT NULL").select("loan_id").distinct().count()
    assert 0.03 < share < 0.2
