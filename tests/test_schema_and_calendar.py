"""Typing by name, lenient casts and the monthly calendar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.functions.calendar import month_sequence, month_spine
from loanlake.operators.schema import enforce_schema
from loanlake.sources.feed import FEED_SCHEMA, read_feed_csv

D = dt.date


def test_casts(spark):
    # Made-up feed rows with typical export defects.
    rows = [
        ("007", " C1 ", "2023-01-01", "10.0", "10.9", " 720 ", "-5", "1083.33", "NaN", "", "2023-01-15", "r", 1),
        ("x", "c", "2023/01/01", "x", "", "3000000000", "n/a", None, "0", "1", "bad", None, 2),
    ]
    typed = enforce_schema(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("batch_id").collect()
    a, b = typed
    assert a["loan_id"] == "007" and a["Customer_ID"] == " C1 "
    assert (a["tenure"], a["installment_num"]) == (10, 10)
    assert a["loan_amt"] == 720.0 and a["due_amt"] == -5.0
    assert a["overdue_amt"] != a["overdue_amt"]  # NaN
    assert a["balance"] is None and a["snapshot_date"] == D(2023, 1, 15)
    assert b["loan_start_date"] is None and b["tenure"] is None and b["installment_num"] is None
    assert b["loan_amt"] == 3e9 and b["due_amt"] is None and b["snapshot_date"] is None


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("L1",)], "loan_id string")
    with pytest.raises(ValueError):
        enforce_schema(df)


def test_csv_feed_is_matched_by_header(spark, tmp_path):
    # A made-up CSV export with columns in another order and an extra column.
    path = tmp_path / "feed.csv"
    cols = [f.name for f in FEED_SCHEMA.fields]
    order = list(reversed(cols)) + ["extra"]
    values = {c: c.upper() for c in cols} | {"batch_id": "3", "loan_id": "007", "extra": "x"}
    path.write_text(",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n")
    df = spark.read.option("header", True).csv(str(path))
    assert "extra" in df.columns
    feed = read_feed_csv(spark, str(path))
    row = feed.collect()[0]
    assert feed.columns == cols and row["loan_id"] == "007" and row["batch_id"] == 3 and row["tenure"] == "TENURE"


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2023-01-15", "2023-03-01", [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]),
        ("2023-01-20", "2023-01-10", [D(2023, 1, 1)]),
        ("2023-03-01", "2023-01-01", []),
    ],
)
def test_month_spine(spark, start, end, expected):
    assert month_spine(start, end) == expected
    got = spark.range(1).select(month_sequence(F.lit(start).cast("date"), F.lit(end).cast("date")).alias("m")).collect()[0]["m"]
    assert got == expected


def test_spine_of_the_backfill_range():
    assert len(month_spine("2023-01-01", "2024-12-01")) == 24


def test_bad_date_argument_raises():
    with pytest.raises(ValueError):
        month_spine("2023-13-01", "2024-01-01")


def test_csv_table_reader_modes(spark, tmp_path):
    # A made-up CSV with an all-digit identifier.
    from loanlake.sources.feed import read_csv_table
    from pyspark.sql import types as T

    path = tmp_path / "t.csv"
    path.write_text("loan_id,tenure\n007,10\n")
    assert read_csv_table(spark, str(path)).collect()[0]["loan_id"] == "007"
    assert read_csv_table(spark, str(path), infer_types=True).collect()[0]["loan_id"] == 7
    typed = read_csv_table(spark, str(path), schema=T.StructType([T.StructField("loan_id", T.StringType()), T.StructField("tenure", T.IntegerType())]))
    assert typed.collect()[0]["tenure"] == 10
