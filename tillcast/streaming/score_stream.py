"""Forecast requests scored as they arrive, with the model loaded once at start.

Each micro-batch drops its repeated deliveries and the requests that earlier
batches have answered, however long ago, then scores the rest into a folder named
by the batch id and the requests' dates. A copy carries its original's ``received_at``,
so only the answers to requests of the same dates are opened. A batch replayed after a restart leaves
its own folder out of that search and rewrites the same rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.operators.forest import load_model
from tillcast.operators.requests import validate_requests
from tillcast.operators.scoring import score_validated
from tillcast.sources.tables import read_written

ANSWERS = "request_id bigint, forecast_units bigint, error string, received_at timestamp_ntz, batch_id bigint, received_on date"


def score_batch(batch: DataFrame, batch_id: int, model: PipelineModel, sink_path: str) -> None:
    """Answer the batch's requests that no other batch has answered."""
    # A batch of a few small files is read by as many tasks; parsing needs more, and all later steps go by request.
    batch = batch.repartition("request_id").persist()
    try:
        dates = [row[0] for row in batch.select(F.to_date("received_at")).distinct().collect()]
        answered = read_written(batch.sparkSession, sink_path, ANSWERS)
        new = batch
        if answered is not None and dates:
            others = answered.where((F.col("batch_id") != batch_id) & F.col("received_on").isin(dates))
            new = batch.join(others.select("request_id"), "request_id", "left_anti")
        times = new.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
        scores = score_validated(model, validate_requests(new.select(batch.columns)))
        dated = scores.join(times, "request_id").withColumn("received_on", F.to_date("received_at"))
        dated.repartition("received_on").write.mode("overwrite").partitionBy("received_on").parquet(f"{sink_path}/batch_id={batch_id}")
    finally:
        batch.unpersist()


def start_score_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    model_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring requests landing as Parquet files in ``source_path``.

    The model is loaded before the stream starts, so a missing or broken model
    fails here and nothing is scored.
    """
    model = load_model(model_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(lambda batch, batch_id: score_batch(batch, batch_id, model, sink_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed results of the scoring stream."""
    return spark.read.schema(ANSWERS).parquet(sink_path).select("request_id", "forecast_units", "error")
