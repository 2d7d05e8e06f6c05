"""Strict number parsing and rounding on text columns.

The patterns are deliberately narrower than Spark's casts: ``try_cast('1e3' AS
BIGINT)`` or a cast of ``'nan'`` to double would succeed, but an integer field
must be a plain digit string and a decimal field a finite number in positional
or exponent notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed ASCII digit string.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed decimal with optional fraction and optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A real calendar date written YYYY-MM-DD (range checked by the parse).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Whitespace stripped from submitted values: spaces, tabs and line breaks.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_spaces(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def parse_integer(col: Column, type_name: str = "bigint") -> Column:
    """The integer value of a digit string, or NULL if it is not one or overflows."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(type_name))


def parse_decimal(col: Column) -> Column:
    """The finite double value of a decimal string, or NULL."""
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_iso_date(col: Column) -> Column:
    """The date of a YYYY-MM-DD string naming a real day, or NULL."""
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_date(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The date of a text in just that format; null for null, and an error that names the text for any other."""
    found = F.try_to_date(col, fmt)
    exact = F.date_format(found, fmt) == col
    return F.when(exact, found).when(col.isNotNull(), F.raise_error(F.concat(F.lit(f"not a date in the format {fmt}: "), col)))


def round_half_even(col: Column | str) -> Column:
    """Nearest whole number with halves to even (2.5 -> 2, 3.5 -> 4), as bigint."""
    return F.bround(col, 0).cast("bigint")
