"""Running sums over rows that are sorted across the whole cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import checkpoint_root


def sum_before(df: DataFrame, keys: Sequence[str], order_by: str, weight: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``weight`` over the earlier rows of the same ``keys``, by ``order_by``.

    No key's rows meet in one task. The sorted rows are written once; each task
    adds up its own part, and the parts' totals, a few rows for each task, are
    added up in turn.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*keys, order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    parts = placed.groupBy(*keys, "_part").agg(F.sum(weight).alias("_total"))
    parts_before = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_part").rowsBetween(*earlier))
    offsets = parts.select(*keys, "_part", F.coalesce(parts_before, F.lit(0)).alias("_offset"))
    within = F.sum(weight).over(Window.partitionBy(*keys, "_part").orderBy(order_by).rowsBetween(*earlier))
    return (
        placed.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(offsets, [*keys, "_part"])
        .select(*df.columns, (F.col("_offset") + F.col("_within")).alias("before"))
    )
