"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``df`` marked for broadcast when its rows, written as JSON, take at most ``max_bytes``.

    The size is one aggregation over the small side. Above the bound the
    frame is returned unmarked, so the join falls back to a shuffle join, where
    adaptive execution can still split a skewed key.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
