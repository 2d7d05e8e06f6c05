"""Jobs over uploaded sales CSV files: typed ingest, quarantine and per-file summary.

One classification pass labels every data line; the ingest job persists that
pass, appends the parsed rows of new files to the typed sales table and their
rejected lines (with their first reason) to the quarantine table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import parse_date
from tillcast.operators.rollup import sum_or_zero
from tillcast.session import source_tag, work_dir
from tillcast.sources import csv_files, csv_text, tables
from tillcast.spec import DATE


BATCH = "batch"
FILES = f"file_name string, {BATCH} bigint"


def ingest(lines: DataFrame, table_path: str) -> None:
    """Append the files that the sales table doesn't have yet: parsed rows to sales, rejected lines to quarantine.

    Each run is a batch of its own. The list of its files is written last and makes it count, so a
    run that was cut short is done again in full, and no file is ever taken in twice.
    """
    spark = lines.sparkSession
    done = tables.read_written(spark, f"{table_path}/files", FILES)
    batch = 0
    if done is not None:
        batch = (done.agg(F.max(BATCH)).first()[0] or 0) + 1
        lines = lines.join(done.select("file_name"), "file_name", "left_anti").select(lines.columns)
    if lines.isEmpty():
        return
    classified = csv_text.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_text.parsed_rows(classified).write.mode("overwrite").parquet(f"{table_path}/sales/{BATCH}={batch}")
        csv_text.rejected_rows(classified).write.mode("overwrite").parquet(f"{table_path}/quarantine/{BATCH}={batch}")
        lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{table_path}/files/{BATCH}={batch}")
    finally:
        classified.unpersist()


def ingested(spark: SparkSession, table_path: str, part: str) -> DataFrame:
    """The rows of all finished batches: ``part`` is sales or quarantine."""
    finished = [row[0] for row in spark.read.schema(FILES).parquet(f"{table_path}/files").select(BATCH).distinct().collect()]
    return spark.read.parquet(f"{table_path}/{part}").where(F.col(BATCH).isin(finished)).drop(BATCH)


def _sales_table(spark: SparkSession, base_dir: str) -> str:
    """The typed sales table of an upload folder, with all its files taken in."""
    path = work_dir(spark, "tables", "sales_feed", source_tag(base_dir))
    ingest(tables.sales_feed_lines(spark, base_dir), path)
    return path


def ingest_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales records of all uploads so far; files that have come since the last run are parsed and appended first."""
    return ingested(spark, _sales_table(spark, base_dir), "sales").select(*csv_text.PARSED_COLUMNS)


def sales_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded lines that cannot become sales records, with the first reason, as quarantined."""
    return ingested(spark, _sales_table(spark, base_dir), "quarantine").select("file_name", "line_no", "line", "reason")


def feed_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: header text and how many lines parsed, were rejected or were empty."""
    lines = tables.sales_feed_lines(spark, base_dir)
    return csv_text.file_summary(lines, csv_text.classify_lines(lines))


def infer_sales_feed_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column types of every uploaded file, inferred from all its values."""
    return csv_text.inferred_schema(tables.sales_feed_lines(spark, base_dir))


def load_sales_files(spark: SparkSession, path: str, date_format: str) -> DataFrame:
    """The sales records of headed CSV files, with inferred column types and dates in a stated format.

    A date in another format stops the load with an error that names it.
    """
    found = csv_files.read_csv(spark, path, line_breaks=True)
    names = {header: name for header, name, _ in csv_text.FEED_COLUMNS}
    columns = [F.col(f"`{header}`").alias(names.get(header, header)) for header in found.columns]
    return found.select(*columns).withColumn(DATE, parse_date(F.col(DATE).cast("string"), date_format))


def daily_units_from_parsed(parsed: DataFrame) -> DataFrame:
    """Units and parsed rows per store and date; rows without a date or store are left out."""
    dated = parsed.where(F.col("sale_date").isNotNull() & F.col("store_id").isNotNull())
    return dated.groupBy("store_id", "sale_date").agg(
        sum_or_zero("units_sold").alias("units_sold"), F.count(F.lit(1)).alias("rows")
    )


def daily_units_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily units per store from the uploaded files, after parsing and quarantine."""
    classified = csv_text.classify_lines(tables.sales_feed_lines(spark, base_dir))
    return daily_units_from_parsed(csv_text.parsed_rows(classified))
