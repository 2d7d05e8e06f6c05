"""Forecasts of series that sell now and then: Croston's smoothing of sale sizes and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.spec import DATE, TARGET

SMOOTHING = 0.1


def smoothed(value: Column, place: Column, places: Column, smoothing: float = SMOOTHING) -> Column:
    """An aggregate: exponential smoothing of ``value``, which starts at the first of its ``places``.

    Every value keeps its own weight in the end, so the smoothing is a sum that tasks add up in any order.
    """
    first = F.when(place == 1, F.lit(1.0)).otherwise(smoothing)
    return F.sum(value * first * F.pow(F.lit(1 - smoothing), places - place))


def croston(daily: DataFrame, keys: Sequence[str], date: str = DATE, target: str = TARGET) -> DataFrame:
    """Per series of a daily table: first_date, last_date, days, demand_days, size, gap and forecast.

    Days with units above 0 are demand days; the other days of the span, with rows or
    without, have none. size is the smoothed number of units on a demand day, gap that of
    days from one to the next, the first counted from the series' start. forecast is what to
    expect on each later day, 0 without demand days.
    """
    series = Window.partitionBy(*keys)
    by_date = series.orderBy(date)
    sold = F.col(target) > 0
    before = F.last(F.when(sold, F.col(date)), ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    since = F.datediff(date, before)
    rows = daily.select(
        *keys,
        date,
        F.when(sold, F.col(target)).alias("_units"),
        F.when(sold, F.coalesce(since, F.datediff(date, F.min(date).over(series)) + 1)).alias("_gap"),
        F.count_if(sold).over(by_date.rowsBetween(Window.unboundedPreceding, 0)).alias("_place"),
        F.count_if(sold).over(series).alias("_places"),
    )
    found = rows.groupBy(*keys).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count("*").alias("days"),
        F.count("_units").alias("demand_days"),
        smoothed(F.col("_units"), F.col("_place"), F.col("_places")).alias("size"),
        smoothed(F.col("_gap"), F.col("_place"), F.col("_places")).alias("gap"),
    )
    return found.withColumn("forecast", F.coalesce(F.col("size") / F.col("gap"), F.lit(0.0)))
