"""Made-up feed rows and manifest entries for tests."""

from __future__ import annotations

import datetime as dt

from loanlake.sources.feed import FEED_SCHEMA, MANIFEST_SCHEMA


def feed_row(loan_id: str | None, batch_id: int, **values) -> tuple:
    row = {
        "loan_id": loan_id, "Customer_ID": "CUS_1", "loan_start_date": "2023-09-01", "tenure": "10", "installment_num": "6", "loan_amt": "1000", "due_amt": "100", "paid_amt": "100",
        "overdue_amt": "0", "balance": "400", "snapshot_date": "2024-03-01", "remarks": None, "batch_id": batch_id,
    }
    return tuple((row | values).values())


def feed_of(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def manifest_of(spark, extracted: dict[int, str], declared: dict[int, int] | None = None):
    """A manifest with the extraction time of each batch, in UTC."""
    entries = [(b, f"file_{b}", dt.date.fromisoformat(t[:8] + "01"), dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), (declared or {}).get(b)) for b, t in extracted.items()]
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)
