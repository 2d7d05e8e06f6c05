"""Uploaded sales CSV files ingested continuously as they land.

Each landed Parquet file holds one uploaded CSV file's lines, header included,
so a micro-batch always sees whole files and parses them with their own
headers, exactly as the batch ingest does. Every micro-batch writes its parsed
rows and its quarantined lines into folders named by the batch id, replacing
whatever a previous attempt of the same batch left: a batch replayed after a
restart rewrites the same rows, and a committed batch is never read again, so
each file is processed once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillcast.sources import csv_text

LINES_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def ingest_batch(batch: DataFrame, batch_id: int, sales_path: str, quarantine_path: str) -> None:
    # Kept classified: a filter on the outcome would otherwise parse every line again for each field that it looks at.
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    classified = csv_text.classify_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_text.parsed_rows(classified).write.mode("overwrite").parquet(f"{sales_path}/batch_id={batch_id}")
        csv_text.rejected_rows(classified).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    finally:
        classified.unpersist()
        batch.unpersist()


def start_feed_stream(
    spark: SparkSession,
    source_path: str,
    sales_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed files from ``source_path``."""
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    writer = lines.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, sales_path, quarantine_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sales_path: str) -> DataFrame:
    return spark.read.parquet(sales_path).select(*csv_text.PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select("file_name", "line_no", "line", "reason")
