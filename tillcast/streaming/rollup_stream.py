"""Per-store daily totals and means kept current while sales rows stream in.

Each micro-batch is reduced to sums and counts per store and day, written under its
batch id and month. The months that it touches are then built again from the sums of
all batches, and replace their partitions of a Parquet daily table. A row counts however
late it comes. A batch replayed after a restart replaces its own sums, so nothing is
counted twice, and what a crash left of a month is built anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.operators.rollup import sum_or_zero
from tillcast.sources.tables import nan_as_null, read_written
from tillcast.spec import DATE, MEAN_COLUMNS, STORE, TARGET

MONTH = "sale_month"


SUMS_SCHEMA = (
    f"{STORE} bigint, {DATE} date, {TARGET} bigint, rows bigint, "
    + ", ".join(f"{c}_sum double, {c}_count bigint" for c in MEAN_COLUMNS)
    + f", batch_id bigint, {MONTH} date"
)


def daily_sums(rows: DataFrame) -> DataFrame:
    """Units, rows, and each measure's sum and count, per store and day."""
    measures = [f(c).alias(f"{c}_{name}") for c in MEAN_COLUMNS for name, f in (("sum", _sum), ("count", F.count))]
    dated = nan_as_null(rows).where(F.col(DATE).isNotNull())
    return dated.groupBy(STORE, DATE).agg(sum_or_zero(TARGET).alias(TARGET), F.count(F.lit(1)).alias("rows"), *measures)


def _sum(column: str) -> Column:
    return F.sum(F.col(column).cast("double"))


def update_days(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Record a batch's sums and build the months that it touches from the sums of all batches, reading only these months."""
    sums_path = f"{table_path.rstrip('/')}_sums"
    own = daily_sums(batch).withColumn(MONTH, F.trunc(DATE, "MM"))
    own.write.mode("overwrite").partitionBy(MONTH).parquet(f"{sums_path}/batch_id={batch_id}")
    sums = read_written(spark, sums_path, SUMS_SCHEMA)
    months = [row[0] for row in sums.where(F.col("batch_id") == batch_id).select(MONTH).distinct().collect()]
    if months:
        totals = [F.sum(c).alias(c) for c in (TARGET, "rows")]
        means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")).alias(c) for c in MEAN_COLUMNS]
        (
            sums.where(F.col(MONTH).isin(months))
            .groupBy(MONTH, STORE, DATE)
            .agg(*totals, *means)
            .repartition(MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(table_path)
        )


def start_daily_rollup_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(lambda batch, batch_id: update_days(spark, batch, batch_id, table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily table in its column order and types."""
    df = spark.read.parquet(table_path)
    return df.select(
        F.col(STORE).cast("bigint"),
        F.col(DATE).cast("date"),
        F.col(TARGET).cast("bigint"),
        F.col("rows").cast("bigint"),
        *[F.col(c).cast("double") for c in MEAN_COLUMNS],
    )
