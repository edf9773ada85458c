"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("lms_loan_daily", "lms_extract_batches", "label_definitions", "backfill_requests")


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    cols, expected = duck(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    g = [tuple(_norm(v, digits) for v in r) for r in got]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    if ordered:
        assert g == e
        return
    cg, ce = Counter(g), Counter(e)
    if cg != ce:
        extra = list((cg - ce).items())[:5]
        lacking = list((ce - cg).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in spark: {extra}; only in duckdb: {lacking}")
