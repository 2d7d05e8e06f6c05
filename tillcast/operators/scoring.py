"""Scoring validated feature rows with a saved forest.

A row with a validation error still flows through the model, with zeros in
place of its missing inputs, and its forecast is then nulled. That keeps
scoring one narrow pass (no split and union), works unchanged on a stream, and
a bad row can never fail the job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import round_half_even
from tillcast.operators.forest import model_features, predict


def score_validated(model: PipelineModel, validated: DataFrame, id_col: str = "request_id") -> DataFrame:
    """(id, forecast_units, error): rounded forecasts, halves to even, for rows without an error."""
    feats = model_features(model)
    safe = validated.select(
        id_col, "error", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats]
    )
    scored = predict(model, safe)
    units = F.when(F.col("error").isNull(), round_half_even(F.col("forecast")))
    return scored.select(id_col, units.alias("forecast_units"), "error")
