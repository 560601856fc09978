"""Strict text-to-number parsing as JVM-side column expressions.

Spark's casts are lenient (they trim white space and, under ANSI mode, raise
on bad input), so each parser first checks the exact shape with a regular
expression and only then uses ``try_cast``; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits; leading zeros are allowed.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent: 4, 4.0, -2, .5, 3.5e0.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def integer_text(c: Column | str) -> Column:
    """The signed 64-bit value of a text made only of an optional sign and digits, else null.

    Values that do not fit in 64 bits are null as well.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def finite_number(c: Column | str) -> Column:
    """The double value of a plain decimal number text, else null.

    ``NaN``, ``Infinity`` and numbers that overflow a double are null.
    """
    c = _col(c)
    v = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def is_finite(c: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def price_text(c: Column | str) -> Column:
    """The exact value of a price text, digits with at most two decimals, else null."""
    c = strip_space(c)
    return F.when(c.rlike(r"\A[0-9]+(\.[0-9]{1,2})?\z"), c.try_cast("decimal(38,2)"))


def day_text(c: Column | str) -> Column:
    """The date written as eight digits, yyyyMMdd, or null if there is no such day."""
    c = _col(c)
    parts = F.regexp_replace(c, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(c.rlike(r"\A[0-9]{8}\z"), parts.try_cast("date"))


def utc_day(ts: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
