"""Silver typing of feed rows.

``enforce_schema`` casts the eleven typed columns by name: dates, integers and 32-bit
amounts parse leniently (see ``loanlake.functions.parsing``), the loan and customer keys
keep their exact text, and any other column passes through unchanged in place. A missing
typed column is an error.

``fill_numeric_nulls`` sets NULL and NaN to 0 in every numeric column, leaving strings and
dates untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.parsing import parse_date, parse_float, parse_int

# Silver types of the typed source columns, in feed order.
SILVER_TYPES: dict[str, T.DataType] = {
    "loan_id": T.StringType(),
    "Customer_ID": T.StringType(),
    "loan_start_date": T.DateType(),
    "tenure": T.IntegerType(),
    "installment_num": T.IntegerType(),
    "loan_amt": T.FloatType(),
    "due_amt": T.FloatType(),
    "paid_amt": T.FloatType(),
    "overdue_amt": T.FloatType(),
    "balance": T.FloatType(),
    "snapshot_date": T.DateType(),
}


def _typed(name: str, data_type: T.DataType):
    c = F.col(name)
    if isinstance(data_type, T.StringType):
        return c.cast("string")
    if isinstance(data_type, T.DateType):
        return parse_date(c.cast("string"))
    if isinstance(data_type, T.IntegerType):
        return parse_int(c.cast("string"))
    if isinstance(data_type, T.FloatType):
        return parse_float(c.cast("string"))
    raise TypeError(f"unsupported silver type {data_type!r}")


def enforce_schema(df: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Type the source columns by name; extra columns stay as they are."""
    types = types or SILVER_TYPES
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"feed rows lack required columns: {', '.join(missing)}")
    return df.withColumns({name: _typed(name, t).alias(name) for name, t in types.items()})


def numeric_fill(df: DataFrame) -> dict:
    """Expressions that replace NULL and NaN by 0 in every numeric column of ``df``."""
    fills = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            fills[field.name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0).cast(field.dataType)).otherwise(c)
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)):
            fills[field.name] = F.coalesce(c, F.lit(0).cast(field.dataType))
    return fills


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """The rows with NULL and NaN replaced by 0 in every numeric column."""
    return df.withColumns(numeric_fill(df))
