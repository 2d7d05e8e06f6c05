"""Calendar parts of a date column, as JVM-side expressions.

``dayofweek`` counts Monday as 0 (Spark's own ``dayofweek`` starts at Sunday = 1),
``weekofyear`` is the ISO week and ``year`` the calendar year, so 2023-01-01
is week 52 of year 2023.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dayofweek(col: Column | str) -> Column:
    return F.weekday(col)


def dayofyear(col: Column | str) -> Column:
    return F.dayofyear(col)


def weekofyear(col: Column | str) -> Column:
    return F.weekofyear(col)


def month(col: Column | str) -> Column:
    return F.month(col)


def year(col: Column | str) -> Column:
    return F.year(col)


def calendar_columns(date: str) -> list[Column]:
    """The five calendar features of ``date``, named as the model expects."""
    d = F.col(date)
    return [
        dayofweek(d).alias("dayofweek"),
        dayofyear(d).alias("dayofyear"),
        weekofyear(d).alias("weekofyear"),
        month(d).alias("month"),
        year(d).alias("year"),
    ]
