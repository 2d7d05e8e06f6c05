"""Ranges around forecasts, learned from the errors on days that the model did not see."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE = 0.9
ACCURACY = 10_000  # of the sketch that finds the quantiles


def with_intervals(calibration: DataFrame, forecasts: DataFrame, keys: Sequence[str], coverage: float = COVERAGE, actual: str = "actual", forecast: str = "forecast") -> DataFrame:
    """``forecasts`` with lower and upper, which should hold the actual value with the probability ``coverage``.

    Split conformal prediction: errors on the ``calibration`` rows, measured in their series' mean
    absolute error, are pooled over all series, and their outer quantiles scaled back. So each
    series gets ranges of its own width, while enough errors stand behind the quantiles. The ranges
    may be lopsided, and always hold the forecast.
    """
    error = F.col(actual) - F.col(forecast)
    scales = calibration.groupBy(*keys).agg(F.avg(F.abs(error)).alias("_scale"))
    tail = (1 - coverage) / 2
    scaled = F.try_divide(error, F.col("_scale"))
    outer = calibration.join(scales, list(keys)).agg(F.percentile_approx(scaled, [tail, 1 - tail], ACCURACY).alias("_outer"))
    ranged = forecasts.join(scales, list(keys)).join(F.broadcast(outer))  # one row
    edges = [F.coalesce(F.get("_outer", F.lit(k)), F.lit(0.0)) * F.col("_scale") for k in (0, 1)]
    return ranged.select(
        *forecasts.columns, (F.col(forecast) + F.least(edges[0], F.lit(0.0))).alias("lower"), (F.col(forecast) + F.greatest(edges[1], F.lit(0.0))).alias("upper")
    )
