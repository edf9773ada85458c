"""Column types inferred from text values, in one aggregation.

Each value has one bit for every type that it fits. ``bit_and`` over a column leaves the types that all
its values fit, so the work combines partially in every task and any grouping costs one pass. NULL and
blank values say nothing about a type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.parsing import NUMBER_PATTERN, is_blank, parse_date

#: Types from the narrowest; a column gets the first that all its values fit.
TYPES = ("int", "bigint", "double", "date", "string")


def fitting_types(text: Column) -> Column:
    """A bit for each of ``TYPES`` that the trimmed text fits; NULL for NULL and blank texts."""
    t = F.trim(text)
    digits = t.rlike(r"^[+-]?[0-9]+$")
    fits = {
        "int": digits & t.try_cast("int").isNotNull(),
        "bigint": digits & t.try_cast("bigint").isNotNull(),
        "double": t.rlike(NUMBER_PATTERN) | (t == "NaN"),
        "date": parse_date(text).isNotNull(),
        "string": F.lit(True),
    }
    return F.when(~is_blank(text), sum((F.when(fits[name], 1 << i).otherwise(0) for i, name in enumerate(TYPES)), F.lit(0)))


def inferred_types(rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """The inferred type of each of the text ``columns`` per combination of ``keys``: the keys,
    column_name and inferred_type, which is NULL for a column without values."""
    common = rows.groupBy(*keys).agg(*[F.bit_and(fitting_types(F.col(c))).alias(f"fits_{i}") for i, c in enumerate(columns)])
    by_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"fits_{i}").alias("fits")) for i, c in enumerate(columns)])
    first = F.coalesce(*[F.when(F.col("fits").bitwiseAND(1 << i) > 0, name) for i, name in enumerate(TYPES)])
    return common.select(*keys, F.inline(by_column)).select(*keys, "column_name", first.alias("inferred_type"))


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """``rows`` of text columns with every column cast to the type that its values fit."""
    types = {r["column_name"]: r["inferred_type"] or "string" for r in inferred_types(rows, rows.columns).collect()}
    cast = {"string": lambda c: F.col(c), "date": parse_date}
    return rows.select(*[cast.get(types[c], lambda c: F.trim(F.col(c)).try_cast(types[c]))(c).alias(c) for c in rows.columns])
