"""Data-quality jobs over the sales table: how late rows arrive, and how many
rows are exact repeats or corrections of an earlier row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources import tables
from tillcast.spec import DATE, PRODUCT, STORE


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: dated rows, rows arriving two or more days after their sale date,
    and the median, 99th-percentile and longest delay in days."""
    sales = tables.store_sales_raw(spark, base_dir).where(F.col(DATE).isNotNull())
    delay = F.datediff(F.to_date("loaded_at"), F.col(DATE))
    return (
        sales.select(STORE, delay.alias("delay"))
        .groupBy(STORE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") >= 2).alias("late_rows"),
            F.percentile("delay", 0.5).alias("q50_delay_days"),
            F.percentile("delay", 0.99).alias("q99_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def repeat_and_correction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store: rows, rows that exactly repeat an earlier row, and (date, store,
    product) keys holding more than one different row (corrections).

    Identical rows collapse in a map-side partial aggregation first, so a group
    of copies never travels as raw rows.
    """
    raw = tables.store_sales_raw(spark, base_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(STORE, DATE, PRODUCT).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    return per_key.groupBy(STORE).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("repeats").cast("bigint").alias("exact_repeats"),
        F.count_if((F.col("versions") > 1) & F.col(DATE).isNotNull()).alias("corrected_keys"),
    )


def missing_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of days without a record, inside each store-product series, to request them again.

    One row per run: store_id, product_id, first_missing, last_missing, days.
    """
    days = tables.store_sales_raw(spark, base_dir).where(F.col(DATE).isNotNull()).select(STORE, PRODUCT, DATE).distinct()
    following = F.lead(DATE).over(Window.partitionBy(STORE, PRODUCT).orderBy(DATE))
    gaps = days.withColumn("_next", following).where(F.datediff("_next", DATE) > 1)
    return gaps.select(
        STORE,
        PRODUCT,
        F.date_add(DATE, 1).alias("first_missing"),
        F.date_sub("_next", 1).alias("last_missing"),
        (F.datediff("_next", DATE) - 1).cast("bigint").alias("days"),
    )
