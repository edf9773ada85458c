"""Features of loans as they were known on a given day, and labels joined with them.

A feature row has two dates to respect: the snapshot that a value describes, and the time from which the
extracts had delivered it. Only versions of earlier snapshots that were current at midnight UTC of the
feature date count, so nothing extracted later changes a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.labels import bad_flag
from loanlake.operators.versions import current_at, typed_versions
from loanlake.params import LabelDefinition

#: Snapshots that features look back on, in months before the feature date.
LOOK_BACK_MONTHS = 6

_MEASURES = [
    T.StructField("last_snapshot", T.DateType()),
    T.StructField("mob", T.IntegerType()),
    T.StructField("dpd", T.IntegerType()),
    T.StructField("overdue_amt", T.FloatType()),
    T.StructField("balance", T.FloatType()),
    T.StructField("snapshots_known", T.IntegerType()),
    T.StructField("snapshots_overdue", T.IntegerType()),
    T.StructField("max_dpd", T.IntegerType()),
    T.StructField("paid_ratio", T.DoubleType()),
    T.StructField("borrower_overdue", T.DoubleType()),
]
MEASURES = tuple(f.name for f in _MEASURES)
_TEXT = {name: T.StructField(name, T.StringType()) for name in ("loan_id", "Customer_ID")}
FEATURE_SCHEMA = T.StructType([T.StructField("feature_date", T.DateType()), *_TEXT.values(), *_MEASURES])
TRAINING_SCHEMA = T.StructType([_TEXT["loan_id"], T.StructField("snapshot_date", T.DateType()), _TEXT["Customer_ID"], T.StructField("label", T.IntegerType()), *_MEASURES])


def known_features(versions: DataFrame, feature_dates: list[dt.date]) -> DataFrame:
    """One row per feature date and loan with snapshots known at that date from the months before it."""
    dates = F.array(*[F.lit(d).cast("date") for d in feature_dates])
    counts_at = lambda d, v: (v["snapshot_date"] < d) & (F.add_months(d, -LOOK_BACK_MONTHS) <= v["snapshot_date"]) & current_at(d, v)
    total = lambda name: F.aggregate(F.col("known")[name].cast("array<double>"), F.lit(None).cast("double"), lambda a, x: F.coalesce(a + x, a, x))
    # Versions count for several dates each. They are gathered by loan once, so that no task sorts repeated rows.
    version = F.struct("snapshot_date", "valid_from", "valid_to", "Customer_ID", "mob", "dpd", "overdue_amt", "balance", "paid_amt", "due_amt")
    gathered = typed_versions(versions).select("loan_id", version.alias("version")).repartition("loan_id").groupBy("loan_id").agg(F.collect_list("version").alias("versions"))
    known_at = F.transform(dates, lambda d: F.struct(d.alias("feature_date"), F.filter("versions", lambda v: counts_at(d, v)).alias("known")))
    loans = gathered.select("loan_id", F.inline(F.filter(known_at, lambda at: F.size(at["known"]) > 0))).select(
        "feature_date", "loan_id", F.array_max("known").alias("last"), F.size("known").alias("snapshots_known"), F.size(F.filter("known", lambda v: v["overdue_amt"] > 0)).alias("snapshots_overdue"),
        F.array_max(F.col("known")["dpd"]).alias("max_dpd"), F.try_divide(total("paid_amt"), total("due_amt")).alias("paid_ratio"),
    ).select("*", *[F.col("last")[c].alias(c) for c in ("Customer_ID", "mob", "dpd", "overdue_amt", "balance")], F.col("last.snapshot_date").alias("last_snapshot"))
    # A borrower may hold a large share of all loans: sums are combined before they are shuffled.
    borrowers = loans.where("Customer_ID IS NOT NULL").groupBy("feature_date", "Customer_ID").agg(F.sum("overdue_amt").alias("borrower_overdue"))
    return loans.join(borrowers, ["feature_date", "Customer_ID"], "left").select(*FEATURE_SCHEMA.fieldNames())


def training_rows(current: DataFrame, features: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Labels of current loan snapshots, each with the features of its loan at the label's own date. A
    label without features keeps its row, with NULLs."""
    labels = typed_versions(current).where(F.col("mob") == definition.mob).select("loan_id", "snapshot_date", "Customer_ID", bad_flag(F.col("dpd"), definition.dpd).alias("label"))
    known = features.select("loan_id", F.col("feature_date").alias("snapshot_date"), *MEASURES)
    return labels.join(known, ["loan_id", "snapshot_date"], "left").select(*TRAINING_SCHEMA.fieldNames())
