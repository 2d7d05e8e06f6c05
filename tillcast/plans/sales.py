"""Jobs over the sales table: daily rollups, feature tables and quick summaries.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. The all-store jobs aggregate first and only
then run windows, so their single-partition windows see one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import calendar_columns
from tillcast.operators import features as feat
from tillcast.operators import rollup
from tillcast.operators.history import lags_at_noon
from tillcast.operators.metrics import mape_expr, rmse_expr
from tillcast.operators.profile import describe_grouped
from tillcast.session import run_dir
from tillcast.sources import tables
from tillcast.spec import BY_STORE, BY_STORE_PRODUCT, DATE, PRODUCT, STORE, TARGET, TOTAL

WEATHER_LEVELS = ("Cloudy", "Rainy", "Snowy", "Sunny")


def daily_units_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total units sold per date across all stores and products."""
    return rollup.daily_sum(tables.store_sales(spark, base_dir))


def daily_means_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain daily means of price, discount, competitor price and demand forecast."""
    return rollup.daily_mean(tables.store_sales(spark, base_dir))


def daily_modes_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent weather and holiday flag per date, ties to the smallest value."""
    return rollup.daily_mode(tables.store_sales(spark, base_dir))


def daily_rollup_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One all-store row per date: total, means, modes, gaps carried forward."""
    return rollup.daily_rollup(tables.store_sales(spark, base_dir))


def daily_rollup_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily rollup per store, carried forward within each store."""
    return rollup.daily_rollup(tables.store_sales(spark, base_dir), keys=BY_STORE.keys)


def daily_rollup_by_store_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily rollup per store, with repeated rows counted once and only the latest correction of each record.

    A record is one date, store and product. Different rows that share its latest load time all count.
    """
    raw = tables.store_sales_raw(spark, base_dir)
    record = Window.partitionBy(DATE, STORE, PRODUCT)
    rows = raw.where(F.col(DATE).isNotNull()).distinct().withColumn("_latest", F.max("loaded_at").over(record))
    latest = rows.where(F.col("loaded_at") == F.col("_latest")).drop("_latest")
    return rollup.daily_rollup(tables.nan_as_null(latest), keys=BY_STORE.keys)


def daily_rollup_by_store_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily rollup per store-product series, carried forward within each series."""
    return rollup.daily_rollup(tables.store_sales(spark, base_dir), keys=BY_STORE_PRODUCT.keys)


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday (Monday 0), day of year, ISO week, month and year of every sales date."""
    dates = tables.store_sales(spark, base_dir).select(DATE).where(F.col(DATE).isNotNull()).distinct()
    return dates.select(DATE, *calendar_columns(DATE))


def feature_table_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready all-store daily rows."""
    return feat.feature_table(tables.store_sales(spark, base_dir), TOTAL)


def feature_table_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready daily rows per store."""
    return feat.feature_table(tables.store_sales(spark, base_dir), BY_STORE)


def write_feature_table(features: DataFrame, path: str, partition_by: str = STORE, within: str = PRODUCT) -> None:
    """Write a feature table as Parquet, one folder per ``partition_by`` value.

    Rows are first range-partitioned on (``partition_by``, ``within``): small
    stores share a task and the sampled bounds split a large store over several
    tasks by product, so each task writes files for only a few stores and no
    task holds a whole large store. Hash-partitioned by series, every task would
    write one file per store.
    """
    features.repartitionByRange(partition_by, within).write.mode("overwrite").partitionBy(partition_by).parquet(path)


def read_feature_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written feature table back with its original column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("bigint").alias(c) if c == STORE else F.col(c) for c in columns])


def feature_table_by_store_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready rows per store-product series, written as a table partitioned by store."""
    features = feat.feature_table(tables.store_sales(spark, base_dir), BY_STORE_PRODUCT)
    path = run_dir(spark, "feature_table_by_store_product") + "/features"
    write_feature_table(features, path)
    return read_feature_table(spark, path, features.columns)


def holdout_split_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's last 30 feature rows marked as the test set."""
    split = feat.holdout_split(feature_table_by_store(spark, base_dir), BY_STORE)
    return split.select(STORE, DATE, TARGET, "rows_back", "is_test")


def lag_features_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's daily units with the values 1, 7 and 30 rows earlier."""
    daily = rollup.daily_sum(tables.store_sales(spark, base_dir), keys=BY_STORE.keys)
    return feat.add_lags(daily, keys=BY_STORE.keys)


def rolling_mean_7_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's daily units with the mean of its seven previous rows."""
    daily = rollup.daily_sum(tables.store_sales(spark, base_dir), keys=BY_STORE.keys)
    return feat.add_rolling_mean(daily, keys=BY_STORE.keys)


MIN_DAYS = 66


def fit_status(min_days: int = MIN_DAYS) -> Column:
    """Whether a series of first_date, last_date and days can take a seasonal fit: ok, too_short or irregular."""
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days")
    return F.when(F.col("days") < min_days, "too_short").when(missing > 0, "irregular").otherwise("ok")


def series_eligibility_frame(daily: DataFrame, keys: tuple[str, ...], min_days: int = MIN_DAYS, holdout: int = 30) -> DataFrame:
    """Span, gaps and a fit status per series of a daily table."""
    g = daily.groupBy(*keys).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint")
    return g.select(
        *keys,
        "first_date",
        "last_date",
        "days",
        missing.alias("missing_days"),
        F.greatest(F.col("days") - holdout, F.lit(0)).cast("bigint").alias("train_days"),
        fit_status(min_days).alias("status"),
    )


def series_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which store-product series can take a seasonal fit: long enough and gap-free."""
    daily = rollup.daily_sum(tables.store_sales(spark, base_dir), keys=BY_STORE_PRODUCT.keys)
    return series_eligibility_frame(daily, BY_STORE_PRODUCT.keys)


def point_in_time_features_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-store feature table with lags and trailing mean as they were known at noon of each day."""
    sales = tables.store_sales(spark, base_dir)
    features = feat.feature_table(sales, BY_STORE)
    known = lags_at_noon(sales)
    replaced = [name for name in known.columns if name not in (STORE, DATE)]
    return features.drop(*replaced).join(known, [STORE, DATE], "left").select(features.columns)


def top_days_by_units(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` dates with the most units, ties to the earlier date."""
    daily = daily_units_total(spark, base_dir)
    top = daily.orderBy(F.col(TARGET).desc(), F.col(DATE).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(TARGET).desc(), F.col(DATE).asc()))
    return top.select(rank.alias("rank"), DATE, TARGET).orderBy("rank")


def top_stores_by_units(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stores with the most units over all rows, with their share of the total.

    The share's denominator is a window over the per-store totals (one row per
    store after a partial aggregation), not over the sales rows.
    """
    sales = tables.store_sales(spark, base_dir)
    per_store = sales.groupBy(STORE).agg(rollup.sum_or_zero(TARGET).alias(TARGET), F.count(F.lit(1)).alias("rows"))
    share = F.try_divide(F.col(TARGET).cast("double"), F.sum(TARGET).over(Window.partitionBy()).cast("double"))
    order = [F.col(TARGET).desc(), F.col(STORE).asc()]
    top = per_store.select("*", share.alias("share")).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.alias("rank"), STORE, TARGET, "rows", "share").orderBy("rank")


def first_rows_store_sales(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` sales rows by date (nulls last), store, product and load time."""
    raw = tables.store_sales_raw(spark, base_dir)
    return raw.orderBy(F.col(DATE).asc_nulls_last(), STORE, PRODUCT, "loaded_at").limit(n)


def weather_one_hot_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator columns for the all-store daily weather, Cloudy being the dropped level."""
    daily = rollup.daily_rollup(tables.store_sales(spark, base_dir))
    slim = daily.select(DATE, TARGET, "weather_condition")
    return feat.one_hot(slim, "weather_condition", WEATHER_LEVELS, prefix="weather")


def demand_forecast_accuracy_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and MAPE of the upstream demand forecast against units, per store and row."""
    sales = tables.store_sales(spark, base_dir)
    both = F.col(TARGET).isNotNull() & F.col("demand_forecast").isNotNull()
    actual = F.when(both, F.col(TARGET).cast("double"))
    forecast = F.when(both, F.col("demand_forecast"))
    return sales.groupBy(STORE).agg(
        F.count(actual).alias("n"),
        rmse_expr(actual, forecast).alias("rmse"),
        mape_expr(actual, forecast).alias("mape"),
    )


def describe_daily_units_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each store's daily totals."""
    daily = rollup.daily_sum(tables.store_sales(spark, base_dir), keys=BY_STORE.keys)
    return describe_grouped(daily, TARGET, [STORE], count_name="days")

