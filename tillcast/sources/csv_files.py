"""Headed CSV files: reading with missing-value tokens, writing with exact number text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.inference import inferred_type
from tillcast.sources.csv_text import MISSING_TOKENS


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Read a headed CSV; doubled quotes inside quotes are one quote and the
    missing-value tokens read as null. With a schema, columns are cast to it
    (unparsable text becomes null); without one each column gets the first of
    bigint, double and date that all its values fit, or stays text, at the cost of
    one more pass over the file. Quoted fields may hold line breaks only if
    ``line_breaks`` is set; each file is then read by one task."""
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(f"`{c}`").isin(*MISSING_TOKENS) | (F.col(f"`{c}`") == ""), None).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    if schema is None:
        found = cleaned.agg(*[inferred_type(F.col(f"`{c}`")) for c in cleaned.columns]).first()
        return cleaned.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in zip(cleaned.columns, found)])
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def plain_double_text(x: Column) -> Column:
    """Round-trip text of a double with a decimal point and no exponent (14500.0)."""
    s = x.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), F.coalesce(expanded, s)).otherwise(s)


def write_csv(df: DataFrame, path: str, header: Sequence[str], order_by: Sequence[str]) -> None:
    """Write ``df`` as one headed CSV file in ``order_by`` order.

    Columns must already be text; nulls become empty fields. The sort is global
    and the single output partition keeps its order, so this is meant for
    report-sized tables.
    """
    renamed = df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, header)])
    (
        renamed.orderBy(*order_by_cols(df, header, order_by))
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("escape", '"')
        .csv(path)
    )


def order_by_cols(df: DataFrame, header: Sequence[str], order_by: Sequence[str]) -> list[Column]:
    mapping = dict(zip(df.columns, header))
    return [F.col(f"`{mapping[c]}`") for c in order_by]


def write_csv_files(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files, one for each partition: null as an empty field, all other text so that it reads back exactly."""
    options = {"header": True, "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**options).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text file with 1-based line numbers, in file order."""
    text = spark.read.text(path).select(F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"))
    return text.select(F.row_number().over(Window.orderBy("_i")).alias("line_no"), "line")
