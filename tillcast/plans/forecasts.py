"""Stand-in forecast comparison: the last 30 all-store days against two naive
forecasts (the value seven rows back, and the trailing seven-row mean).

These jobs exercise the comparison, long-form, metric and CSV outputs without a
trained model, and give the floor any real model has to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import features as feat
from tillcast.operators.metrics import evaluate_wide, to_long
from tillcast.session import run_dir
from tillcast.sources import csv_files, tables
from tillcast.spec import DATE, TARGET, TOTAL, SeriesSpec

NAIVE_MODELS = {"lag7_forecast": "lag7_forecast", "rolling_forecast": "rolling_forecast"}
CSV_HEADER = ("Date", "Actual Sales", "Lag 7 Forecast", "Rolling Mean 7 Forecast")


def naive_comparison(features: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each series' last 30 feature rows with actuals and the two naive forecasts."""
    spec = SeriesSpec(keys=keys)
    test = feat.holdout_split(features, spec).where(F.col("is_test"))
    return test.select(
        *keys,
        DATE,
        F.col(TARGET).alias("actual"),
        F.col("lag_7").cast("double").alias("lag7_forecast"),
        F.col("rolling_mean_7").cast("double").alias("rolling_forecast"),
    )


def naive_forecast_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last 30 all-store actuals beside the lag-7 and trailing-mean forecasts."""
    return naive_comparison(feat.feature_table(tables.store_sales(spark, base_dir), TOTAL))


def forecast_comparison_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in comparison as (date, series, value) rows for a line chart."""
    wide = naive_forecast_comparison(spark, base_dir)
    return to_long(wide, [DATE], ["actual", "lag7_forecast", "rolling_forecast"])


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair count, RMSE and MAPE of each stand-in forecast."""
    return evaluate_wide(naive_forecast_comparison(spark, base_dir), [], NAIVE_MODELS)


def comparison_as_text(comparison: DataFrame) -> DataFrame:
    return comparison.select(
        F.date_format(DATE, "yyyy-MM-dd").alias(DATE),
        F.col("actual").cast("string").alias("actual"),
        csv_files.plain_double_text(F.col("lag7_forecast")).alias("lag7_forecast"),
        csv_files.plain_double_text(F.col("rolling_forecast")).alias("rolling_forecast"),
    )


def forecast_comparison_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stand-in comparison as one headed CSV in date order; return its lines."""
    path = run_dir(spark, "forecast_comparison_csv") + "/comparison_csv"
    csv_files.write_csv(comparison_as_text(naive_forecast_comparison(spark, base_dir)), path, CSV_HEADER, [DATE])
    return csv_files.read_lines(spark, path)
