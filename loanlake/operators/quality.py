"""Data-quality checks of the raw feed: cast failures, validation problems, drifting column types,
exact duplicates and loan snapshots delivered in several differing versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.parsing import is_blank, is_first_of_month, parse_date
from loanlake.operators.inference import inferred_types
from loanlake.operators.schema import SILVER_TYPES, _typed
from loanlake.sources.feed import FEED_COLUMNS, TYPED_COLUMNS


def _unparseable(name: str) -> Column:
    """Non-blank text that the silver cast turns into NULL (text columns never fail)."""
    t = SILVER_TYPES[name]
    if isinstance(t, T.StringType):
        return F.lit(False)
    return ~is_blank(F.col(name)) & _typed(name, t).isNull()


def cast_failure_profile(feed: DataFrame) -> DataFrame:
    """Per typed column: all rows, missing values and values that fail to parse.

    One pass over the feed computes every count; the single result row is then turned into
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    for name in TYPED_COLUMNS:
        aggs.append(F.count(F.when(is_blank(F.col(name)), 1)).alias(f"missing__{name}"))
        aggs.append(F.count(F.when(_unparseable(name), 1)).alias(f"unparseable__{name}"))
    totals = feed.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("total").alias("total"),
                F.col(f"missing__{name}").alias("missing"),
                F.col(f"unparseable__{name}").alias("unparseable"),
            )
            for name in TYPED_COLUMNS
        ]
    )
    return totals.select(F.explode(per_column).alias("c")).select("c.*")


def validation_problems(feed: DataFrame) -> Column:
    """Sorted distinct problem codes of a feed row; empty when the row is clean."""
    codes = []
    for name in TYPED_COLUMNS:
        codes.append(F.when(is_blank(F.col(name)), F.lit(f"missing:{name}")))
        codes.append(F.when(_unparseable(name), F.lit(f"unparseable:{name}")))
    snapshot = parse_date(F.col("snapshot_date"))
    codes.append(F.when(snapshot.isNotNull() & ~is_first_of_month(snapshot), F.lit("off_calendar")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*codes), lambda c: c.isNotNull())))


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows with at least one problem, source columns unchanged plus ``problems``."""
    checked = feed.select(*FEED_COLUMNS, validation_problems(feed).alias("problems"))
    return checked.where(F.size("problems") > 0)


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once with identical values, with their copy count."""
    return (
        feed.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def conflicting_versions(bronze: DataFrame) -> DataFrame:
    """(loan, snapshot) keys delivered in two or more differing versions of the typed
    source columns, compared as exact text; remarks and batch are ignored."""
    keyed = bronze.where(F.col("loan_id").isNotNull()).withColumn("snapshot_key", parse_date(F.col("snapshot_date")))
    # Nearly all rows differ, so each key's rows are sorted and counted in passing: its last row has both counts.
    in_order = Window.partitionBy("loan_id", "snapshot_key").orderBy(*TYPED_COLUMNS[1:])
    counted = keyed.select(
        "loan_id", F.col("snapshot_key").alias("snapshot_date"), F.dense_rank().over(in_order).cast("long").alias("versions"),
        F.row_number().over(in_order).cast("long").alias("copies"), F.lead(F.lit(True)).over(in_order).alias("more"),
    )
    return counted.where("more IS NULL AND versions >= 2").drop("more")


#: Types that the values of an extract file may suggest for a column of each silver type.
EXPECTED_TYPES = {T.StringType: ["string"], T.DateType: ["date"], T.IntegerType: ["int"], T.FloatType: ["int", "bigint", "double"]}


def schema_drift(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Columns of single extract files whose values suggest another type than the silver schema has.

    An identifier column of digits alone is among them: a reader that infers types would drop its
    leading zeros. Columns without values in a file suggest nothing."""
    suggested = inferred_types(feed, TYPED_COLUMNS, ["batch_id"])
    expected = F.create_map(*[F.lit(x) for name in TYPED_COLUMNS for x in (name, EXPECTED_TYPES[type(SILVER_TYPES[name])])])
    departing = suggested.where(~F.array_contains(expected[F.col("column_name")], F.col("inferred_type")))
    return departing.join(manifest.select("batch_id", "file_name"), "batch_id", "left").select("batch_id", "file_name", "column_name", "inferred_type")
