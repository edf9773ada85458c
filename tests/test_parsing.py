"""Lenient parsing checked against a plain-Python statement of the rules on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlake.functions.parsing import parse_date, parse_int


def expected_int(text):
    if text is None:
        return None
    try:
        number = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not number.is_finite():
        return None
    whole = int(number)  # truncates toward zero
    return whole if -(2**31) <= whole <= 2**31 - 1 else None


def expected_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
        return None
    y, m, d = (int(x) for x in t.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


numbers = st.one_of(
    st.integers(-(2**33), 2**33).map(str),
    st.decimals(min_value=-(10**10), max_value=10**10, allow_nan=False, allow_infinity=False, places=3).map(str),
    st.sampled_from(["", " ", "10.0", "10.9", "-10.9", " 7 ", "+5", "1e3", "2147483647", "2147483648", "-2147483648", "-2147483649", "n/a", "NaN", "x1"]),
    st.none(),
)
dates = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2023-02-30", "2023-13-01", " 2023-07-01 ", "2023/07/01", "7/1/2023", "2023-7-1", "2023", ""]),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(numbers, dates), min_size=1, max_size=40))
def test_parsing_matches_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "n string, d string")
    got = df.select("n", "d", parse_int(F.col("n")).alias("i"), parse_date(F.col("d")).alias("day")).collect()
    for r in got:
        assert r["i"] == expected_int(r["n"]), r["n"]
        assert r["day"] == expected_date(r["d"]), r["d"]


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def expected_arrears(due_text, overdue_text, snapshot: dt.date):
    import math

    import numpy as np

    def amount(text):
        if text is None:
            return None
        try:
            return float(np.float32(float(text.strip(" "))))
        except ValueError:
            return None

    due, overdue = amount(due_text), amount(overdue_text)
    missed = None
    if due is not None and overdue is not None and due != 0 and not math.isnan(due) and not math.isnan(overdue):
        ratio = overdue / due
        if -2147483649.0 < ratio <= 2147483647.0:
            missed = math.ceil(ratio)
    missed = missed or 0
    overdue_filled = 0.0 if overdue is None or math.isnan(overdue) else overdue
    first = _add_months(snapshot, -min(missed, 12000)) if missed > 0 else None
    if overdue_filled > 0:
        dpd = (snapshot - first).days if first is not None else None
    else:
        dpd = 0
    return missed, first, dpd


amounts = st.one_of(
    st.none(),
    st.sampled_from(["", "NaN", "n/a", "0", " 0.1 ", "0.3", "-1000", "1e-3", "1000000"]),
    st.decimals(min_value=-5000, max_value=50000, allow_nan=False, allow_infinity=False, places=2).map(str),
)
snapshots = st.dates(min_value=dt.date(2022, 1, 1), max_value=dt.date(2025, 12, 31))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(amounts, amounts, snapshots), min_size=1, max_size=40))
def test_arrears_match_the_rules(spark, rows):
    from loanlake.operators.arrears import to_silver
    from loanlake.sources.feed import FEED_SCHEMA

    data = [(f"L{i}", "C", None, "10", "3", "0", due, "0", over, "0", snap.isoformat(), None, 1) for i, (due, over, snap) in enumerate(rows)]
    got = {r["loan_id"]: r for r in to_silver(spark.createDataFrame(data, FEED_SCHEMA)).collect()}
    for i, (due, over, snap) in enumerate(rows):
        r = got[f"L{i}"]
        assert (r["installments_missed"], r["first_missed_date"], r["dpd"]) == expected_arrears(due, over, snap), (due, over, snap)
