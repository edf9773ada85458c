"""Credit-default labels and flags.

A row is bad when its days past due reach the threshold (inclusive); NULL days past due are
good. Labels describe one moment: a loan is labelled from its row at the chosen month on book
only, so a cured loan is good and a loan without a row at that month has no label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.params import LabelDefinition

GOLD_COLUMNS = ("loan_id", "Customer_ID", "label", "label_def", "snapshot_date")


def bad_flag(dpd: Column, threshold: int | Column) -> Column:
    """1 when days past due reach the threshold, else 0 (NULL days past due give 0)."""
    return F.when(dpd >= threshold, F.lit(1)).otherwise(F.lit(0))


def flag_rows(silver: DataFrame, threshold: int) -> DataFrame:
    """Silver rows with ``dpd_flag`` at every month on book."""
    return silver.withColumn("dpd_flag", bad_flag(F.col("dpd"), threshold))


def label_rows(silver: DataFrame, definition: LabelDefinition) -> DataFrame:
    """Gold rows of one label definition: rows at the chosen month on book, labelled."""
    return silver.where(F.col("mob") == definition.mob).select(
        "loan_id",
        "Customer_ID",
        bad_flag(F.col("dpd"), definition.dpd).alias("label"),
        F.lit(definition.name).alias("label_def"),
        "snapshot_date",
    )


def label_rows_many(silver: DataFrame, definitions: list[LabelDefinition]) -> DataFrame:
    """Gold rows of several definitions in one pass over silver.

    Each silver row is matched to the definitions observed at its month on book through a
    literal map from mob to the list of (threshold, name) pairs; the definition list is a
    parameter, so its size is bounded by the caller, not by the data.
    """
    definitions = sorted(set(definitions), key=lambda d: (d.mob, d.dpd))
    if len(definitions) == 1:
        return label_rows(silver, definitions[0])
    by_mob: dict[int, list[LabelDefinition]] = {}
    for d in definitions:
        by_mob.setdefault(d.mob, []).append(d)
    pairs = F.create_map(
        *[
            x
            for mob, defs in by_mob.items()
            for x in (
                F.lit(mob),
                F.array(*[F.struct(F.lit(d.dpd).alias("dpd"), F.lit(d.name).alias("name")) for d in defs]),
            )
        ]
    )
    matched = silver.where(F.col("mob").isin(list(by_mob))).select(
        "loan_id", "Customer_ID", "dpd", "snapshot_date", F.explode(pairs[F.col("mob")]).alias("d")
    )
    return matched.select(
        "loan_id",
        "Customer_ID",
        bad_flag(F.col("dpd"), F.col("d.dpd")).alias("label"),
        F.col("d.name").alias("label_def"),
        "snapshot_date",
    )


def cohort(silver: DataFrame, cutoff: str) -> DataFrame:
    """Rows of loans that started strictly before ``cutoff``; NULL start dates are excluded.
    Tenure and balance are not consulted."""
    return silver.where(F.col("loan_start_date") < F.lit(cutoff).cast("date"))
