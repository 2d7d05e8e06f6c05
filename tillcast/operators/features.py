"""Model features over daily series: calendar parts, row lags, trailing means.

Lags and the trailing mean count **rows**, not calendar days, so a missing date
shifts them; this keeps the features well defined on irregular series. Every
window shares ``partitionBy(*keys).orderBy(date)``, so the calendar, lag,
rolling and carry-forward expressions compile into one ``Window`` operator and a
single exchange on the series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns
from tillcast.operators.rollup import daily_rollup
from tillcast.spec import DATE, LAGS, ROLLING_WINDOW, TARGET, SeriesSpec


def _series_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(date) if keys else Window.orderBy(date)


def add_calendar(df: DataFrame, date: str = DATE) -> DataFrame:
    return df.select("*", *calendar_columns(date))


def lag_columns(target: str, date: str, keys: Sequence[str], lags: Sequence[int] = LAGS):
    w = _series_window(keys, date)
    return [F.lag(target, k).over(w).alias(f"lag_{k}") for k in lags]


def rolling_mean_column(target: str, date: str, keys: Sequence[str], size: int = ROLLING_WINDOW):
    """Mean of the ``size`` rows before the current one; null unless all exist."""
    prev = _series_window(keys, date).rowsBetween(-size, -1)
    return (
        F.when(F.count(target).over(prev) == size, F.avg(target).over(prev))
        .cast("double")
        .alias(f"rolling_mean_{size}")
    )


def add_lags(df: DataFrame, target: str = TARGET, date: str = DATE, keys: Sequence[str] = (), lags: Sequence[int] = LAGS) -> DataFrame:
    return df.select("*", *lag_columns(target, date, keys, lags))


def add_rolling_mean(df: DataFrame, target: str = TARGET, date: str = DATE, keys: Sequence[str] = (), size: int = ROLLING_WINDOW) -> DataFrame:
    return df.select("*", rolling_mean_column(target, date, keys, size))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def feature_columns(df: DataFrame, spec: SeriesSpec) -> list[str]:
    """Every column but the target, the date and the series keys."""
    skip = {spec.target, spec.date, *spec.keys}
    return [c for c in df.columns if c not in skip]


def build_features(daily: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Calendar, lag and rolling features on a daily table, in model order."""
    return daily.select(
        *spec.keys,
        spec.date,
        spec.target,
        *[c for c in daily.columns if c not in {*spec.keys, spec.date, spec.target}],
        *calendar_columns(spec.date),
        *lag_columns(spec.target, spec.date, spec.keys),
        rolling_mean_column(spec.target, spec.date, spec.keys),
    )


def model_days(sales: DataFrame, spec: SeriesSpec) -> DataFrame:
    """The daily rollup that features are built from: without weather."""
    return daily_rollup(
        sales,
        date=spec.date,
        target=spec.target,
        means=spec.means,
        modes=tuple(m for m in spec.modes if m != "weather_condition"),
        keys=spec.keys,
    )


def model_rows(days: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Features of ``model_days``, without the rows that miss one."""
    return drop_incomplete(build_features(days, spec)).select(*spec.keys, spec.date, spec.target, *spec.features)


def feature_table(sales: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Model-ready rows of a sales table."""
    return model_rows(model_days(sales, spec), spec)


def holdout_split(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``rows_back`` (1 on a series' latest date) and ``is_test`` (its last ``holdout`` rows)."""
    latest_first = (
        Window.partitionBy(*spec.keys).orderBy(F.col(spec.date).desc())
        if spec.keys
        else Window.orderBy(F.col(spec.date).desc())
    )
    rows_back = F.row_number().over(latest_first)
    return df.withColumn("rows_back", rows_back).withColumn("is_test", F.col("rows_back") <= spec.holdout)


class TooManyLevels(ValueError):
    """Raised when a column has more distinct values than a one-hot encoding allows."""


def discover_levels(df: DataFrame, col: str, max_levels: int = 1000) -> list:
    """The sorted distinct non-null values of ``col``, refusing more than ``max_levels``.

    At most ``max_levels + 1`` values ever reach the driver.
    """
    found = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().limit(max_levels + 1).collect()]
    if len(found) > max_levels:
        raise TooManyLevels(f"{col} has more than {max_levels} distinct values")
    return sorted(found)


def one_hot(
    df: DataFrame,
    col: str,
    levels: Sequence[str] | None = None,
    drop_first: bool = True,
    prefix: str | None = None,
    max_levels: int = 1000,
) -> DataFrame:
    """One 0/1 column ``<prefix>_<level>`` per sorted level, the first dropped; the source column removed.

    Pass ``levels`` to fix the output schema independently of the data; without
    them the levels are discovered, capped at ``max_levels``. A null or any
    other value gives zeros in every column.
    """
    if levels is None:
        levels = discover_levels(df, col, max_levels)
    ordered = sorted(levels)
    kept = ordered[1:] if drop_first else ordered
    name = prefix or col
    indicators = [F.col(col).eqNullSafe(F.lit(level)).cast("int").alias(f"{name}_{level}") for level in kept]
    return df.select(*[c for c in df.columns if c != col], *indicators)
