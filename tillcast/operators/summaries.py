"""Column summaries of one month each, stored so that any months combine without a second look at their rows.

A summary holds counts, moments and extremes, a sketch of the different values and one of the
quantiles. Its size doesn't depend on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.profile import QUARTILES, missing, numeric_columns
from tillcast.sources.tables import read_written

MONTH = "load_month"
# Standard error of distinct counts is 0.8%; ranks of quantiles are within 0.3% of the number of values.
DISTINCT_SIZE = 14
QUANTILE_SIZE = 2000
STATISTICS = ("mean", "std", "min", "q25", "q50", "q75", "max")
SUMMARY = (
    f"{MONTH} date, column_name string, rows bigint, non_null bigint, distinct binary, "
    "mean double, squares double, min double, max double, quantiles binary"
)


def _summary(df: DataFrame, name: str, numeric: bool) -> Column:
    value = F.when(~missing(df, name), F.col(f"`{name}`"))
    number = value.cast("double") if numeric else F.lit(None).cast("double")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("rows"),
        F.count(value).alias("non_null"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SIZE).alias("distinct"),
        F.avg(number).alias("mean"),
        (F.var_pop(number) * F.count(number)).alias("squares"),
        F.min(number).alias("min"),
        F.max(number).alias("max"),
        (F.kll_sketch_agg_double(number, QUANTILE_SIZE) if numeric else F.lit(None).cast("binary")).alias("quantiles"),
    )


def add_months(df: DataFrame, loaded: str, path: str) -> None:
    """Store a summary of every month in which rows of ``df`` were loaded, from the newest stored month on.

    That month is summed up again, as it may have grown; the rows of earlier ones are not read.
    """
    stored = read_written(df.sparkSession, path, SUMMARY)
    newest = None if stored is None else stored.agg(F.max(MONTH)).first()[0]
    rows = df if newest is None else df.where(F.col(loaded) >= F.lit(newest))
    numeric = set(numeric_columns(df))
    month = F.to_date(F.date_trunc("month", loaded)).alias(MONTH)
    summaries = rows.groupBy(month).agg(F.array(*[_summary(df, name, name in numeric) for name in df.columns]).alias("columns"))
    writer = summaries.select(MONTH, F.inline("columns")).write.partitionBy(MONTH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _combined(over: Window) -> list[Column]:
    """The summary of all months in a window. Means are measured from ``origin``, which keeps the squares exact."""
    n = F.sum("non_null").over(over)
    away = F.col("mean") - F.col("origin")
    shift = F.sum(F.col("non_null") * away).over(over) / F.nullif(n, F.lit(0))
    return [
        F.sum("rows").over(over).alias("rows"),
        n.alias("non_null"),
        F.hll_union_agg("distinct").over(over).alias("distinct"),
        (F.col("origin") + shift).alias("mean"),
        (F.sum(F.col("squares") + F.col("non_null") * away * away).over(over) - n * shift * shift).alias("squares"),
        F.min("min").over(over).alias("min"),
        F.max("max").over(over).alias("max"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).over(over).alias("quantiles"),
    ]


def monthly_profile(summaries: DataFrame) -> DataFrame:
    """Per month and column, the profile of the month's rows (scope month) and of all up to its end (to_date)."""
    by_column = Window.partitionBy("column_name").orderBy(MONTH)
    centred = summaries.withColumn("origin", F.first("mean", ignorenulls=True).over(by_column.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    so_far = centred.select(F.lit("to_date").alias("scope"), MONTH, "column_name", *_combined(by_column.rowsBetween(Window.unboundedPreceding, 0)))
    both = summaries.select(F.lit("month").alias("scope"), *summaries.columns).unionByName(so_far)
    some = (F.col("non_null") > 0) & F.col("min").isNotNull()
    at = F.when(some, F.kll_sketch_get_quantile_double("quantiles", F.array(*[F.lit(q) for q in QUARTILES])))
    spread = F.when(F.col("squares") > 0, F.col("squares")).when(F.col("squares").isNotNull(), 0.0)  # rounding can leave less than 0
    found = both.withColumn("at", at).withColumn("std", F.when(F.col("non_null") > 1, F.sqrt(spread / (F.col("non_null") - 1))))
    quartiles = [F.col("at")[i].alias(f"q{round(100 * q)}") for i, q in enumerate(QUARTILES)]
    counted = found.select("*", F.hll_sketch_estimate("distinct").alias("different"), *quartiles)
    return counted.select("scope", MONTH, "column_name", "rows", "non_null", F.col("different").alias("distinct"), *STATISTICS)
