"""CSV text lines into typed sales records, with a quarantine for bad lines.

Uploaded files arrive as rows of (file_name, line_no, line). Line 1 of a file is
its header and fixes where each named column sits, so files with other column
orders parse correctly. Fields are split with one regular expression that
walks the line left to right: a field is a run of quoted segments and
characters other than comma and quote, so commas inside quotes never split and
an unterminated quote swallows the rest of the line. Everything is a column
expression; the only join attaches each file's header to its data lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.inference import inferred_type
from tillcast.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, parse_iso_date
from tillcast.operators.joins import broadcast_if_small

# Text that reads as a missing value, besides the empty field.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A comma followed by one field: quoted segments or plain characters, or an unterminated quote.
# Possessive repeats keep long fields from exhausting the matcher's stack.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+(?:"[^"]*+\z)?)'

# Header name, output column and kind of each sales column, in output order.
FEED_COLUMNS = (
    ("Date", "sale_date", "date"),
    ("Store ID", "store_id", "bigint"),
    ("Product ID", "product_id", "bigint"),
    ("Units Sold", "units_sold", "bigint"),
    ("Price", "price", "decimal"),
    ("Discount", "discount", "bigint"),
    ("Competitor Pricing", "competitor_pricing", "decimal"),
    ("Demand Forecast", "demand_forecast", "decimal"),
    ("Weather Condition", "weather_condition", "text"),
    ("Holiday/Promotion", "holiday_promotion", "int"),
)

PARSED_COLUMNS = ("file_name", "line_no", *[c for _, c, _ in FEED_COLUMNS])


def strip_line_end(line: Column) -> Column:
    """Drop a final line feed, then one carriage return before it."""
    return F.regexp_replace(line, r"\r?\n?\z", "")


def split_fields(text: Column) -> Column:
    """The CSV fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes and read a doubled quote as one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    body = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def to_null(field: Column) -> Column:
    return F.when((field == F.lit("")) | field.isin(*MISSING_TOKENS), F.lit(None)).otherwise(field)


def _bad_number(value: Column, kind: str) -> Column:
    if kind in ("bigint", "int"):
        return value.isNotNull() & ~(value.rlike(INTEGER_PATTERN) & value.try_cast(kind).isNotNull())
    if kind == "decimal":
        number = value.try_cast("double")
        finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
        return value.isNotNull() & ~(value.rlike(DECIMAL_PATTERN) & finite)
    return F.lit(False)


def _typed(value: Column, kind: str) -> Column:
    if kind == "date":
        return parse_iso_date(value)
    if kind == "text":
        return value
    if kind == "decimal":
        return value.try_cast("double")
    return value.try_cast(kind)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header text and its cleaned field names."""
    header = lines.where(F.col("line_no") == 1).select("file_name", strip_line_end(F.col("line")).alias("header"))
    return header.select("file_name", "header", F.transform(split_fields(F.col("header")), unquote).alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with its file's header ``names``, its text ``_text`` and its fields ``_f``.

    The header table has one row per file; it is broadcast when its text is small,
    and otherwise joined by a shuffle on file_name, where adaptive execution
    splits a file holding many lines.
    """
    headers = broadcast_if_small(file_headers(lines).select("file_name", "names"))
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    joined = data.join(headers, "file_name", "left")
    text = strip_line_end(F.col("line"))
    fields = F.transform(split_fields(text), lambda field: to_null(unquote(field)))
    return joined.select("file_name", "line_no", "line", "names", text.alias("_text"), fields.alias("_f"))


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Per file and header field: the type that all its values fit, and how many are null.

    Empty lines and those with another number of fields than the header are left out.
    """
    whole = data_lines(lines).where((F.col("_text") != "") & (F.size("_f") == F.size("names")))
    values = whole.select("file_name", F.posexplode("_f").alias("at", "value"))
    value = F.col("value")
    found = values.groupBy("file_name", "at").agg(
        inferred_type(value).alias("data_type"), F.count(value).alias("non_null"), F.count_if(value.isNull()).alias("nulls")
    )
    columns = file_headers(lines).select("file_name", F.posexplode("names").alias("at", "column_name"))
    return columns.join(found, ["file_name", "at"], "left").select(
        "file_name",
        (F.col("at") + 1).alias("position"),
        "column_name",
        F.coalesce("data_type", F.lit("double")).alias("data_type"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line (line_no > 1) with its outcome: 'parsed', 'rejected' or 'empty'.

    Carries the typed columns for parsed lines, the first rejection ``reason``
    for rejected ones, and the original ``line``.
    """
    with_fields = data_lines(lines)

    values = {}
    for name, out, _kind in FEED_COLUMNS:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        values[out] = F.when(pos > 0, F.try_element_at(F.col("_f"), pos))
    raw = with_fields.select("file_name", "line_no", "line", "_text", F.col("names"), F.col("_f"), *[v.alias(k) for k, v in values.items()])

    wrong_count = F.coalesce(F.size("_f") != F.size("names"), F.lit(True))
    bad_date = F.col("sale_date").isNotNull() & parse_iso_date(F.col("sale_date")).isNull()
    bad_number = F.lit(False)
    for _, out, kind in FEED_COLUMNS:
        if kind in ("bigint", "int", "decimal"):
            bad_number = bad_number | _bad_number(F.col(out), kind)
    reason = (
        F.when(wrong_count, F.lit("field_count"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )
    outcome = F.when(F.col("_text") == F.lit(""), F.lit("empty")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("parsed"))
    return raw.select(
        "file_name",
        "line_no",
        "line",
        outcome.alias("outcome"),
        F.when(F.col("_text") != F.lit(""), reason).alias("reason"),
        *[_typed(F.col(out), kind).alias(out) for _, out, kind in FEED_COLUMNS],
    )


def parsed_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "parsed").select(*PARSED_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == "rejected").select("file_name", "line_no", "line", "reason")


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: header text and counts of parsed, rejected and empty data lines."""
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_data"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "parsed").alias("parsed"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
    headers = file_headers(lines).select("file_name", "header")
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "header",
        (F.lit(1) + F.coalesce(F.col("_data"), F.lit(0))).cast("bigint").alias("lines"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("empty", "parsed", "rejected")],
    )
