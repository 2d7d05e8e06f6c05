"""Parsing and checking forecast requests submitted as (name, value) text pairs.

A request carries its fields as an array of structs in submission order. Each
expected field is looked up by exact name (its first entry wins), stripped of
surrounding whitespace and parsed strictly; the first failing field in model
order becomes the request's ``error``. Everything is a column expression over
the array, so validation is a narrow, shuffle-free projection; only the
de-duplication of repeated deliveries shuffles, and it runs on the parsed,
narrow rows with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import parse_decimal, parse_integer, strip_spaces

# Submitted field name, output column, and type ("decimal", "int" or "bigint"), in model order.
REQUEST_FIELDS = (
    ("Price", "price", "decimal"),
    ("Discount", "discount", "decimal"),
    ("Competitor Pricing", "competitor_pricing", "decimal"),
    ("Demand Forecast", "demand_forecast", "decimal"),
    ("Holiday/Promotion", "holiday_promotion", "int"),
    ("dayofweek", "dayofweek", "int"),
    ("dayofyear", "dayofyear", "int"),
    ("weekofyear", "weekofyear", "int"),
    ("month", "month", "int"),
    ("year", "year", "int"),
    ("lag_1", "lag_1", "bigint"),
    ("lag_7", "lag_7", "bigint"),
    ("lag_30", "lag_30", "bigint"),
    ("rolling_mean_7", "rolling_mean_7", "decimal"),
)

EXPECTED_FIELD_NAMES = tuple(name for name, _, _ in REQUEST_FIELDS)
FEATURE_OUTPUTS = tuple(col for _, col, _ in REQUEST_FIELDS)


def field_value(form: Column, name: str) -> Column:
    """The raw text of the first entry named ``name`` (null if absent or null).

    ``array_position`` finds the first entry with that name; it and the field
    extraction are compiled expressions, unlike a lambda over the array.
    """
    pos = F.array_position(form.getField("name"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(form.getField("value"), pos))


def _parse(text: Column, kind: str) -> Column:
    if kind == "decimal":
        return parse_decimal(text)
    return parse_integer(text, kind)


def parse_form(df: DataFrame, form: str = "form", keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """Typed features and the first error of every row, without de-duplication."""
    form_col = F.col(form)
    raw = df.select(*keep, *[field_value(form_col, name).alias(f"_raw{i}") for i, (name, _, _) in enumerate(REQUEST_FIELDS)])
    parsed = []
    checks = []
    for i, (name, out, kind) in enumerate(REQUEST_FIELDS):
        text = F.col(f"_raw{i}")
        value = _parse(strip_spaces(text), kind)
        parsed.append(value.alias(out))
        checks.append(F.when(text.isNull(), F.lit(f"missing: {name}")).when(value.isNull(), F.lit(f"invalid: {name}")))
    return raw.select(*keep, *parsed, F.coalesce(*checks).alias("error"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One validated row per request_id; repeated deliveries are identical and kept once.

    Copies are exact, so a row-level ``distinct`` keeps one of each. It plans as
    a hash aggregation keyed by the whole narrow row, with copies collapsed on
    the map side; keeping one row per id by ``dropDuplicates`` would need
    ``first()`` over text columns, which falls back to a sort-based aggregate.
    """
    return parse_form(requests).distinct()


def request_field_counts(requests: DataFrame, form: str = "form") -> DataFrame:
    """Per field name: requests carrying it and entries with it, plus whether it is a model input.

    Entries are keyed by (request, position) before counting, so a request
    delivered twice is counted once, and the per-request step aggregates on the
    map side before any shuffle.
    """
    entries = requests.select("request_id", F.posexplode(form).alias("pos", "entry")).select(
        "request_id", "pos", F.col("entry.name").alias("field")
    )
    per_request = entries.groupBy("field", "request_id").agg(F.count_distinct("pos").alias("n"))
    return per_request.groupBy("field").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("n").cast("bigint").alias("entries"),
    ).select("field", "requests", "entries", F.col("field").isin(*EXPECTED_FIELD_NAMES).alias("expected"))


def error_counts(validated: DataFrame) -> DataFrame:
    """Requests per error message (null for valid ones), most frequent first."""
    return (
        validated.groupBy("error")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("error").asc_nulls_first())
    )
