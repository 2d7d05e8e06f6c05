"""Column types inferred from text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import DECIMAL_PATTERN, parse_integer, parse_iso_date


def inferred_type(value: Column) -> Column:
    """An aggregate: the first of bigint, double and date that every non-null text fits, else string.

    Without any non-null text it is double.
    """

    def all_fit(fits: Column) -> Column:
        return F.count_if(value.isNotNull() & ~fits) == 0

    return (
        F.when(F.count(value) == 0, "double")
        .when(all_fit(parse_integer(value).isNotNull()), "bigint")
        .when(all_fit(value.rlike(DECIMAL_PATTERN)), "double")
        .when(all_fit(parse_iso_date(value).isNotNull()), "date")
        .otherwise("string")
    )
