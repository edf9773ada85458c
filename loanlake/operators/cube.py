"""Bad rates and numbers of borrowers at every level of subtotals, from one pass over the rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.approx import THETA_LG_ENTRIES
from loanlake.operators.labels import bad_flag

DIMENSIONS = ("vintage", "tenure", "mob")


def bad_rate_cube(silver: DataFrame, threshold: int) -> DataFrame:
    """One row per choice of dimensions and combination of their values.

    The finest level is computed from the rows, with a Theta sketch of each group's borrowers; the other
    levels merge its counts and sketches, since distinct borrowers cannot be added up. ``level`` names the
    dimensions that a row is split by, so a missing vintage is told apart from a subtotal."""
    # Sketches skip empty text, so every text gets a character in front.
    borrower = F.concat(F.lit("="), "Customer_ID")
    finest = silver.withColumn("vintage", F.trunc("loan_start_date", "month")).groupBy(*DIMENSIONS).agg(
        F.count("*").alias("row_count"), F.sum(bad_flag(F.col("dpd"), threshold)).alias("bad"), F.theta_sketch_agg(borrower, THETA_LG_ENTRIES).alias("borrowers")
    )
    levels = [level for size in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, size)]
    types = {f.name: f.dataType for f in finest.schema}
    value = lambda level, d: (F.col(d) if d in level else F.lit(None).cast(types[d])).alias(d)
    views = F.array(*[F.struct(F.lit(",".join(level)).alias("level"), *[value(level, d) for d in DIMENSIONS]) for level in levels])
    merged = finest.select(F.inline(views), "row_count", "bad", "borrowers").groupBy("level", *DIMENSIONS).agg(
        F.sum("row_count").alias("row_count"), F.sum("bad").alias("bad"), F.theta_union_agg("borrowers", THETA_LG_ENTRIES).alias("borrowers")
    )
    return merged.select("level", *DIMENSIONS, "row_count", (F.col("bad") / F.col("row_count")).alias("bad_rate"), F.theta_sketch_estimate("borrowers").alias("borrowers"))
