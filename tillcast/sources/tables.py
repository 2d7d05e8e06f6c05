"""Readers for the raw tables, one Parquet file or folder per table.

Every reader is lazy: it returns a scan, so Catalyst prunes columns and pushes
filters into the Parquet reader. Floating-point NaN is turned into SQL NULL on
entry (``nan_as_null``), because aggregates treat NaN as a value and a single
NaN would otherwise poison a daily mean.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The named table under ``base_dir`` exactly as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """What a job has written to ``path`` so far, or None before its first write; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floats:
        return df
    return df.select(
        *[
            (F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) if c in floats else F.col(c))
            for c in df.columns
        ]
    )


def store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales records with NaN read as missing."""
    return nan_as_null(read_table(spark, base_dir, "store_sales"))


def store_sales_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales records exactly as stored (NaN kept)."""
    return read_table(spark, base_dir, "store_sales")


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def forecast_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_requests")


def sales_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_feed_lines")
