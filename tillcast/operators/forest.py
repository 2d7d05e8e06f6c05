"""Random forest regression on the daily feature rows, with MLlib.

The forest mirrors the reference configuration: 100 bootstrapped trees of depth
10, seed 42, squared error, and every feature considered at each split. MLlib
bins continuous features, so ``maxBins`` is raised well above its default to
keep split points close to exact.

MLlib's bootstrap samples depend on how rows are laid out in partitions, so
training data is first hash-partitioned on its unique key into a row-count
derived number of partitions and sorted within them. The same data and seed
then always give the same model. Training one forest over many series at once
is a distributed MLlib job; nothing is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.spec import FEATURES, TARGET

FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 10,
    "seed": 42,
    "featureSubsetStrategy": "all",
    "subsamplingRate": 1.0,
    "bootstrap": True,
    "impurity": "variance",
    "minInstancesPerNode": 1,
    "maxBins": 64,
    # Node ids are cached between iterations instead of shipping the trees to
    # every task each time.
    "cacheNodeIds": True,
}

PREDICTION = "forecast"
ROWS_PER_PARTITION = 250_000
# MLlib searches each iteration's splits per input partition, so even a small
# training set is spread over a fixed minimum of partitions. The count depends
# only on the row count, never on the cluster, so results stay reproducible.
MIN_PARTITIONS = 8


class EmptyTrainingSet(ValueError):
    """Raised when a forest would be trained on no rows."""


def forest_pipeline(features: Sequence[str] = FEATURES, target: str = TARGET, prediction: str = PREDICTION, **overrides) -> Pipeline:
    """Assembler plus forest; the assembler stage records the feature order."""
    params = {**FOREST_PARAMS, **overrides}
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol=prediction, **params)
    return Pipeline(stages=[assembler, forest])


def deterministic_layout(df: DataFrame, order_keys: Sequence[str], rows: int) -> DataFrame:
    """Rows hash-partitioned on their unique key and sorted, in a row-count derived number of partitions."""
    parts = max(MIN_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))
    return df.repartition(parts, *order_keys).sortWithinPartitions(*order_keys)


def fit_forest(
    train: DataFrame,
    order_keys: Sequence[str],
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    **overrides,
) -> PipelineModel:
    """Fit the forest on ``train``; ``order_keys`` must identify a row uniquely.

    Raises EmptyTrainingSet, before any model exists, when ``train`` has no rows.
    """
    prepared = train.select(*order_keys, *features, F.col(target).cast("double").alias("_label"))
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = prepared.count()
        if rows == 0:
            raise EmptyTrainingSet("the training set is empty; at least one complete feature row is needed")
        laid_out = deterministic_layout(prepared, order_keys, rows)
        return forest_pipeline(features, target, **overrides).fit(laid_out)
    finally:
        prepared.unpersist()


def model_features(model: PipelineModel) -> list[str]:
    """The feature order recorded in a fitted pipeline."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, df: DataFrame, prediction: str = PREDICTION) -> DataFrame:
    """``df`` with the mean of the trees' predictions added as ``prediction``."""
    out = model.transform(df)
    if prediction != PREDICTION:
        out = out.withColumnRenamed(PREDICTION, prediction)
    return out.drop("_features")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved forest; raises if ``path`` holds no loadable model."""
    return PipelineModel.load(path)
