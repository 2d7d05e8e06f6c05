"""Daily rollups of sales facts into one row per series and date.

All daily aggregates are fused into a single ``groupBy(*keys, date).agg(...)``:
Spark computes partial sums, means and mode counts on the map side, so the
shuffle carries at most one row per (series, date, map task) whatever the skew
of a store. The carry-forward that follows runs over the already-aggregated
daily rows, partitioned by the series keys; with ``keys=()`` that window sees a
single partition, which is safe only because it holds one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.spec import DATE, MEAN_COLUMNS, MODE_COLUMNS, TARGET


def _series_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date) if keys else Window.orderBy(date)


def sum_or_zero(col: str) -> Column:
    """Sum of the non-null values; 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def modal(col: str) -> Column:
    """Most frequent non-null value; a tie goes to the smallest value."""
    return F.mode(col, deterministic=True)


def _dated(df: DataFrame, date: str) -> DataFrame:
    return df.where(F.col(date).isNotNull())


def daily_sum(df: DataFrame, date: str = DATE, target: str = TARGET, keys: Sequence[str] = ()) -> DataFrame:
    """Total of ``target`` per series and date; an all-null group gives 0."""
    return _dated(df, date).groupBy(*keys, date).agg(sum_or_zero(target).alias(target))


def daily_mean(df: DataFrame, date: str = DATE, cols: Sequence[str] = MEAN_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of each column per series and date, over non-null values."""
    return _dated(df, date).groupBy(*keys, date).agg(*[F.avg(c).cast("double").alias(c) for c in cols])


def daily_mode(df: DataFrame, date: str = DATE, cols: Sequence[str] = MODE_COLUMNS, keys: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value of each column per series and date."""
    return _dated(df, date).groupBy(*keys, date).agg(*[modal(c).alias(c) for c in cols])


def forward_fill(df: DataFrame, cols: Sequence[str], date: str = DATE, keys: Sequence[str] = ()) -> DataFrame:
    """Carry the latest earlier non-null value forward within each series.

    Leading nulls stay null and no dates are added.
    """
    w = _series_window(keys, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = set(cols)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in filled else F.col(c) for c in df.columns]
    )


def daily_rollup(
    df: DataFrame,
    date: str = DATE,
    target: str = TARGET,
    means: Sequence[str] = MEAN_COLUMNS,
    modes: Sequence[str] = MODE_COLUMNS,
    keys: Sequence[str] = (),
    fill: bool = True,
) -> DataFrame:
    """Daily total, means and modes side by side, gaps carried forward per series."""
    daily = (
        _dated(df, date)
        .groupBy(*keys, date)
        .agg(
            sum_or_zero(target).alias(target),
            *[F.avg(c).cast("double").alias(c) for c in means],
            *[modal(c).alias(c) for c in modes],
        )
    )
    if fill:
        daily = forward_fill(daily, [*means, *modes], date, keys)
    return daily.select(*keys, date, target, *means, *modes)


def align(left: DataFrame, others: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Left equi-join of per-date frames on the series keys and date."""
    out = left
    for other in others:
        out = out.join(other, list(on), "left")
    return out
