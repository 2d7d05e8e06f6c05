"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, component).

    Stars alternate: each node passes its smallest neighbour first to the larger
    ones, then to the smaller ones, until every node links to its component's
    smallest member. The number of passes grows with the logarithm of the longest
    chain. Each pass ends in a checkpoint, so a lost executor costs one pass. Links
    with a null end are left out.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    present = F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))
    stars = links.where(present).select(larger, smaller).distinct().checkpoint()
    before, state = None, _state(stars)
    while state != before:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        stars = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = moved.union(least).distinct().checkpoint()
        before, state = state, _state(stars)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
