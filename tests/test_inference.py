"""Typing of unusual texts, types inferred from values, and CSV files that order their columns
differently. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanlake.functions.parsing import parse_float, parse_int
from loanlake.operators.inference import inferred_types, with_inferred_types
from loanlake.operators.quality import schema_drift
from loanlake.plans.medallion import land_csv
from loanlake.sources.csv_text import read_csv, write_csv
from loanlake.sources.feed import FEED_SCHEMA, read_csv_table, read_feed_csv
from tests.rows import feed_of, feed_row, manifest_of

INTEGERS = {
    ".999999999": 0, "-.9": 0, "0.999999999": 0, "9.999999999e0": 9, "-9.999999999e0": -9, "1.5e3": 1500, "12345e-2": 123, "0.00123e4": 12, "1e10": None, "0e99": 0,
    "1e-99999999999999999999": 0, "1e99999999999999999999": None, "2147483647.9": 2147483647, "2147483648": None, "-2147483648e0": -2147483648, "21474836470e-1": 2147483647,
    "12d": None, "0x10": None, ".": None, "": None, "+": None, "e5": None, " 7. ": 7, "+3": 3, "NaN": None,
}
AMOUNTS = {"12d": None, "0x1p3": None, "12f": None, "Infinity": None, "nan": None, "1e3": 1000.0, ".5": 0.5, " 720 ": 720.0, "-3.": -3.0, "": None, "n/a": None}


def test_unusual_numbers(spark):
    rows = spark.createDataFrame([(t,) for t in INTEGERS.keys() | AMOUNTS.keys() | {"NaN"}], "t string").select("t", parse_int("t").alias("i"), parse_float("t").alias("f")).collect()
    assert {r.t: r.i for r in rows if r.t in INTEGERS} == INTEGERS
    assert {r.t: r.f for r in rows if r.t in AMOUNTS} == AMOUNTS
    assert all(math.isnan(r.f) for r in rows if r.t == "NaN")


def test_narrowest_type_that_all_values_fit(spark):
    columns = {
        "a": ["1", " +2 ", None, ""], "b": ["1", "3000000000", "-1", None], "c": ["1", "1e3", "NaN", ".5"], "d": ["2024-1-2", "2024-01-31", None, " "],
        "e": ["2024-02-30", "2024-01-31", "", None], "f": ["1", "2024-01-31", "1", "1"], "g": [None, " ", "", None], "h": ["99999999999999999999", "1", "1", "1"],
    }
    rows = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    found = {r.column_name: r.inferred_type for r in inferred_types(rows, rows.columns).collect()}
    assert found == {"a": "int", "b": "bigint", "c": "double", "d": "date", "e": "string", "f": "string", "g": None, "h": "double"}
    typed = with_inferred_types(rows)
    assert [typed.schema[c].dataType.simpleString() for c in "abcdefg"] == ["int", "bigint", "double", "date", "string", "string", "string"]
    assert typed.first()["d"] == dt.date(2024, 1, 2)


def test_drift_of_single_files(spark):
    feed = feed_of(spark, [
        feed_row("LN1", 1), feed_row("007", 1, tenure="10.0"), feed_row("007", 2), feed_row("008", 2, snapshot_date="3/1/2024"), feed_row("LN1", 3, balance="n/a", tenure=""), feed_row("LN1", 3, tenure=None),
    ])
    manifest = manifest_of(spark, {1: "2024-03-02", 2: "2024-03-03"})
    found = {tuple(r) for r in schema_drift(feed.union(feed), manifest).collect()}
    assert found == {(1, "file_1", "tenure", "double"), (2, "file_2", "loan_id", "int"), (2, "file_2", "snapshot_date", "string"), (3, None, "balance", "string")}


def test_csv_files_that_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "a.csv").write_text("loan_id,tenure,note\n007,10,x\n")
    (tmp_path / "b.csv").write_text("tenure,loan_id\n12,008\n")
    rows = {tuple(r) for r in read_csv_table(spark, str(tmp_path)).collect()}
    assert rows == {("007", "10", "x"), ("008", "12", None)}
    assert {tuple(r) for r in read_csv_table(spark, str(tmp_path), infer_types=True).collect()} == {(7, 10, "x"), (8, 12, None)}
    with pytest.raises(ValueError, match="Customer_ID"):
        read_feed_csv(spark, str(tmp_path))


def test_land_csv_replaces_and_returns_only_its_months(spark, tmp_path):
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    source, target = str(tmp_path / "source"), str(tmp_path / "bronze")
    feed = feed_of(spark, [feed_row("LN1", 1, snapshot_date="2024-01-01", remarks='a "b",\n\\N'), feed_row("LN2", 1, snapshot_date="2024-02-01", remarks="")])
    write_csv(feed.where("loan_id = 'LN1'").coalesce(1), f"{source}/one")
    write_csv(feed.where("loan_id = 'LN2'").select(*reversed(FEED_SCHEMA.fieldNames())).coalesce(1), f"{source}/two")
    both = f"{source}/*"
    assert {tuple(r) for r in read_csv(spark, both, FEED_SCHEMA).collect()} == {tuple(r) for r in feed.collect()}
    assert [r.loan_id for r in land_csv(spark, both, [january], target).collect()] == ["LN1"]
    assert [r.loan_id for r in land_csv(spark, both, [february, march], target).collect()] == ["LN2"]
    assert land_csv(spark, both, [march], target).count() == 0
