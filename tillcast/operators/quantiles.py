"""Exact quantiles with no column held whole in one task.

``percentile`` merges every distinct value of a column into one aggregation
buffer, which grows without bound on id-like columns. Here each column's values
are first reduced to (value, count) pairs. Running counts over the sorted pairs
give each value the ranks that it covers, and an aggregation picks the values at
the needed ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.running import sum_before


def _value_at(rank: Column) -> Column:
    covered = (F.col("before") <= rank) & (rank < F.col("before") + F.col("n"))
    return F.max(F.when(covered, F.col("v")))


def _quantile(prob: float) -> Column:
    """Linear interpolation at position prob * (total - 1) of the ascending values, counted from 0."""
    position = F.lit(float(prob)) * (F.col("total") - 1)
    low, high = _value_at(F.floor(position)), _value_at(F.ceil(position))
    return F.when(low == high, low).otherwise(low + (position - F.floor(position)) * (high - low))


def exact_quantiles(df: DataFrame, values: Sequence[Column], probs: Sequence[float]) -> list[list[float | None]]:
    """For each value expression, its exact quantiles at ``probs`` (None when it has no values)."""
    if not values:
        return []
    cells = F.array(*[F.struct(F.lit(i).alias("c"), v.cast("double").alias("v")) for i, v in enumerate(values)])
    counts = df.select(F.inline(cells)).where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count("*").alias("n"))
    ranked = sum_before(counts, ["c"], "v", "n")
    totals = ranked.groupBy("c").agg(F.sum("n").alias("total"))
    found = ranked.join(totals, "c").groupBy("c", "total").agg(F.array(*[_quantile(p) for p in probs]).alias("quantiles"))
    by_column = {row["c"]: row["quantiles"] for row in found.collect()}
    return [by_column.get(i, [None] * len(probs)) for i in range(len(values))]
