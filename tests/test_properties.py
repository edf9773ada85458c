"""Properties of the silver and gold rules on generated rows: silver keeps every row,
labels are 0 or 1, and raising the threshold never adds a bad label."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlake.operators.arrears import to_silver
from loanlake.operators.labels import label_rows
from loanlake.params import LabelDefinition
from loanlake.sources.feed import FEED_SCHEMA

amount = st.one_of(
    st.none(),
    st.sampled_from(["", "NaN", "n/a", " 10 ", "3000000000", "-5", "0"]),
    st.integers(-5000, 50000).map(str),
    st.floats(-1000, 10000, allow_nan=False).map(lambda x: f"{x:.2f}"),
)
day = st.one_of(st.none(), st.sampled_from(["2023-03-01", "2023-07-01", "2024-02-29", "2023-03-31", "1/1/2023", "x"]))
row = st.tuples(amount, amount, st.sampled_from(["6", "6.0", None, "5"]), day)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.integers(0, 120), st.integers(0, 120))
def test_silver_and_label_properties(spark, rows, t1, t2):
    data = [(f"L{i}", "C", "2023-01-01", "10", inst, "1000", due, "0", over, "0", snap, None, 1) for i, (due, over, inst, snap) in enumerate(rows)]
    silver = to_silver(spark.createDataFrame(data, FEED_SCHEMA))
    assert silver.count() == len(rows)
    low, high = sorted((t1, t2))
    a = {r["loan_id"]: r["label"] for r in label_rows(silver, LabelDefinition(low, 6)).collect()}
    b = {r["loan_id"]: r["label"] for r in label_rows(silver, LabelDefinition(high, 6)).collect()}
    assert a.keys() == b.keys()
    assert set(a.values()) <= {0, 1}
    assert all(b[k] <= a[k] for k in a)
