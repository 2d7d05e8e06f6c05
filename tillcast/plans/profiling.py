"""Profiling jobs: the passenger list as a generic table, and the sales table.

The two ``profile_*`` jobs also write their companion outputs (frequencies,
cross counts, histograms, the correlation matrix and scatter points) as Parquet
under a fresh run folder, which is what a dashboard would read; the returned
frame is the per-column profile itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import profile as prof
from tillcast.operators import summaries
from tillcast.operators.dependencies import column_dependencies as find_dependencies
from tillcast.session import run_dir, source_tag, work_dir
from tillcast.sources import tables

PASSENGER_NUMERIC = ("passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare")
SALES_MEASURES = ("units_sold", "price", "discount", "competitor_pricing", "demand_forecast", "holiday_promotion")
SALES_NUMERIC = ("store_id", "product_id", *SALES_MEASURES)


def _write(df: DataFrame, folder: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


# Passenger table -----------------------------------------------------------


def schema_report_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with SQL type and non-null count, plus the row count."""
    return prof.schema_report(tables.passengers(spark, base_dir))


def describe_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return prof.describe(tables.passengers(spark, base_dir))


def describe_passengers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric summary with sketch quartiles, for tables too large for exact ones."""
    return prof.describe(tables.passengers(spark, base_dir), approx=True)


def null_counts_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per passenger column."""
    return prof.null_counts(tables.passengers(spark, base_dir))


def distinct_counts_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values per passenger column, text compared exactly."""
    return prof.distinct_counts(tables.passengers(spark, base_dir))


def distinct_counts_passengers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of the distinct non-null values per passenger column."""
    return prof.distinct_counts(tables.passengers(spark, base_dir), approx=True)


def survived_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each survival outcome, most frequent first."""
    return prof.value_counts(tables.passengers(spark, base_dir), "survived")


def class_survival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers per ticket class and outcome, for grouped bars."""
    return prof.cross_counts(tables.passengers(spark, base_dir), "pclass", "survived")


def survived_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-wide bins centred on each integer outcome between the extremes."""
    return prof.histogram_discrete(tables.passengers(spark, base_dir), "survived")


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width age bins, empty ones included."""
    return prof.histogram_equal_width(spark, tables.passengers(spark, base_dir), "age", bins=10)


def passenger_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric passenger columns."""
    return prof.corr_matrix(tables.passengers(spark, base_dir), PASSENGER_NUMERIC)


def scatter_survived_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 25 passengers' (survived, name) points."""
    return prof.scatter_points(tables.passengers(spark, base_dir), "survived", "name", 25, "passenger_id", keep=["passenger_id"])


def scatter_survived_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 passengers' (survived, age) points."""
    return prof.scatter_points(tables.passengers(spark, base_dir), "survived", "age", 50, "passenger_id", keep=["passenger_id"])


def profile_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the passenger table, with its chart data written alongside."""
    df = tables.passengers(spark, base_dir)
    out = run_dir(spark, "profile_passengers")
    _write(prof.value_counts(df, "survived"), out, "survived_value_counts")
    _write(prof.cross_counts(df, "pclass", "survived"), out, "class_survival_counts")
    _write(prof.histogram_discrete(df, "survived"), out, "survived_histogram")
    _write(prof.corr_matrix(df, PASSENGER_NUMERIC), out, "corr_matrix")
    _write(prof.scatter_points(df, "survived", "name", 25, "passenger_id", keep=["passenger_id"]), out, "scatter_survived_name")
    _write(prof.scatter_points(df, "survived", "age", 50, "passenger_id", keep=["passenger_id"]), out, "scatter_survived_age")
    _write(prof.profile(df), out, "profile")
    return spark.read.parquet(f"{out}/profile")


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which passenger columns identify a row, and which follow from others."""
    return find_dependencies(tables.passengers(spark, base_dir))


# Sales table ---------------------------------------------------------------


def null_counts_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per sales column, NaN counted as missing."""
    return prof.null_counts(tables.store_sales_raw(spark, base_dir), nan_as_null=True)


def distinct_counts_store_sales_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct non-null, non-NaN values per sales column."""
    return prof.distinct_counts(tables.store_sales_raw(spark, base_dir), approx=True, nan_as_null=True)


def describe_store_sales_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact moments and extremes with sketch quartiles for the numeric sales columns."""
    return prof.describe(tables.store_sales_raw(spark, base_dir), SALES_NUMERIC, approx=True, nan_as_null=True)


def weather_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each exact weather spelling, most frequent first."""
    return prof.value_counts(tables.store_sales_raw(spark, base_dir), "weather_condition")


def weather_holiday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows per weather spelling and holiday flag."""
    return prof.cross_counts(tables.store_sales_raw(spark, base_dir), "weather_condition", "holiday_promotion")


def store_sales_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between the numeric sales measures."""
    return prof.corr_matrix(tables.store_sales_raw(spark, base_dir), SALES_MEASURES, nan_as_null=True)


def profile_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of the sales table, with its frequencies and correlations written alongside."""
    df = tables.store_sales_raw(spark, base_dir)
    out = run_dir(spark, "profile_store_sales")
    _write(prof.value_counts(df, "weather_condition"), out, "weather_value_counts")
    _write(prof.value_counts(df, "holiday_promotion"), out, "holiday_value_counts")
    _write(prof.corr_matrix(df, SALES_MEASURES, nan_as_null=True), out, "corr_matrix")
    _write(prof.profile(df, nan_as_null=True), out, "profile")
    return spark.read.parquet(f"{out}/profile")


def profile_by_load_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table's columns month by month as loaded, and for all months so far.

    Summaries are kept for each table folder: a later run reads only the rows loaded since
    its newest month began.
    """
    path = work_dir(spark, "tables", "sales_summaries", source_tag(base_dir)) + "/months"
    summaries.add_months(tables.store_sales_raw(spark, base_dir), "loaded_at", path)
    return summaries.monthly_profile(spark.read.schema(summaries.SUMMARY).parquet(path))
