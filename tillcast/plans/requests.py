"""Jobs over submitted forecast requests: validation and field statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import requests as req
from tillcast.sources import tables


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed features or the first error for each request, one row per request_id."""
    return req.validate_requests(tables.forecast_requests(spark, base_dir))


def request_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which field names requests carry and how often."""
    return req.request_field_counts(tables.forecast_requests(spark, base_dir))


def request_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per validation error, most frequent first."""
    return req.error_counts(validate_requests(spark, base_dir))
