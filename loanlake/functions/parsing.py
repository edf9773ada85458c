"""Lenient parsing of the feed's text values.

The feed delivers every value as text. Casting follows the silver rules and never raises,
whatever the session's ANSI setting: text is trimmed, and a value that does not parse
becomes NULL.

* dates parse only from ``year-month-day`` text with dashes;
* integers accept any decimal number, truncated toward zero, and are NULL outside the
  32-bit range;
* amounts become 32-bit floats; ``NaN`` parses as NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

#: A decimal number: plain, and with an exponent or without.
PLAIN_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when the value is NULL or empty after trimming."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == "")


def parse_date(text: Column | str) -> Column:
    """``year-month-day`` text with dashes, trimmed, as a date; anything else is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def parse_int(text: Column | str) -> Column:
    """A decimal number truncated toward zero, as a 32-bit integer; NULL when unparseable
    or outside the 32-bit range.

    Fractions are cut off as text, so no digit of them can round the number up. An exponent
    moves the point among the digits before the cut.
    """
    t = F.trim(_col(text))
    plain = F.substring_index(t, ".", 1)
    whole = F.when(plain.isin("", "+", "-"), F.lit(0)).otherwise(plain.try_cast("int"))
    return F.when(t.rlike(PLAIN_PATTERN), whole).when(t.rlike(NUMBER_PATTERN), _whole_of_exponent(t))


def _whole_of_exponent(t: Column) -> Column:
    """The whole part of a number text with an exponent."""
    part = lambda i: F.regexp_extract(t, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)$", i)
    written = F.concat(part(2), part(3))
    digits = F.ltrim(written, F.lit("0"))
    # An exponent beyond 18 digits puts the point far outside any digits, on its sign's side.
    exponent = F.coalesce(part(4).try_cast("long"), F.when(part(4).startswith("-"), -(1 << 60)).otherwise(1 << 60))
    point = F.length(part(2)) - (F.length(written) - F.length(digits)) + exponent
    shifted = F.rpad(F.substr(digits, F.lit(1), F.least(point, F.lit(10)).cast("int")), F.lit(10), F.lit("0"))
    whole = F.concat(part(1), F.substr(shifted, F.lit(1), F.least(point, F.lit(10)).cast("int"))).try_cast("int")
    return F.when((digits == "") | (point <= 0), F.lit(0)).when(point <= 10, whole)


def parse_float(text: Column | str) -> Column:
    """A 32-bit float from a decimal number, exponent allowed; ``NaN`` parses as NaN, any other
    text is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN) | (t == "NaN"), t.try_cast("float"))


def is_first_of_month(day: Column | str) -> Column:
    """True when the date is the first day of its month."""
    return F.dayofmonth(_col(day)) == 1
