"""Lenient parsing of exported text cells into typed values.

A cell that does not parse becomes null; the row's fate is decided by the cleaning step.
All expressions are built-in (``try_to_date``, ``rlike``, ``try_cast``), so parsing stays
in generated JVM code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.text import strip_ws

# Order-date formats tried in turn; the first that yields a real calendar day wins.
# Month-first US dates, ISO dates, European dotted dates and US dates with a time of day.
ORDER_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "dd.MM.yyyy", "M/d/yyyy H:mm")

# A plain decimal number: optional sign, digits, optional fraction.  Thousands
# separators, 'NaN', exponents and currency marks are not numbers here.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same, restricted to integral values ('3', '3.0', '-2.000').
PLAIN_INTEGRAL = r"^([+-]?[0-9]+)(\.0+)?$"


# The shape each format accepts; a format is only tried on text of its shape, so no row
# pays for failed parse attempts.
_FORMAT_SHAPES = {
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "dd.MM.yyyy": r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$",
    "M/d/yyyy H:mm": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
}


def parse_date(col: Column, formats: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """The first format that parses the text as a valid date; null if none does."""
    attempts = []
    for fmt in formats:
        parsed = F.try_to_date(col, fmt)
        shape = _FORMAT_SHAPES.get(fmt)
        attempts.append(F.when(col.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def parse_number(col: Column) -> Column:
    """Trimmed plain decimal text as a double; anything else is null."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_integral(col: Column) -> Column:
    """Trimmed plain decimal text with an integral value as an int; else null."""
    text = strip_ws(col)
    return F.when(text.rlike(PLAIN_INTEGRAL), F.regexp_extract(text, PLAIN_INTEGRAL, 1).try_cast("int"))


def integral_double_to_int(col: Column) -> Column:
    """A typed double with an integral, finite value as an int; fractions and NaN are null."""
    finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(2.0**31))
    return F.when(finite & (col == F.floor(col)), col.try_cast("int"))


def finite_or_null(col: Column) -> Column:
    """NaN and infinities become null, so comparisons and sums behave as SQL expects."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
