"""Mixing sources to target weights by Poisson replication.

Each source gets the mean number of repetitions that brings its characters to its
target share. Every document draws its own count from a Poisson distribution of that
mean, by inverting the distribution at a number hashed from the document; so a source
may be repeated 0.3 or 2.7 times on average, without any coordination between tasks.
The copies are then put in one random order over the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import checkpoint_root

SEED = 17
TEMPERING = 0.5
LARGEST_MEAN = 32.0  # of one draw; larger means are sums of several draws
STEPS = 160  # of the distribution at that mean; what lies beyond is below double precision
BROADCAST_SOURCES = 5_000  # of STEPS doubles each: 6.4 MB


def target_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Mean repetitions of each source (source, rate), at an unchanged total size.

    ``weights`` gives sources their target weight, 0 to those it doesn't name. Without
    it a source weighs its size to the power 0.5, which lifts small sources and
    lowers large ones. Sizes are characters; a source without any has the rate 1. The
    null source is one like any other.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    weight = F.pow("size", F.lit(TEMPERING))
    if weights is not None:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()], F.lit(0.0))
    sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)).checkpoint()
    total, weighed = sizes.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") * F.lit(total) / F.lit(weighed or None) / F.col("size")
    return sizes.select("source", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(1.0).alias("rate"))


def distribution(mean: Column) -> Column:
    """The cumulative Poisson distribution at 0, 1, ... for a mean of up to LARGEST_MEAN."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)["sums"]


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """The documents' copies in random order: doc, a struct of the columns of ``docs``, and copy, from 1.

    The same table and seed give the same copies. Repeated rows draw the same
    count. Documents without a doc_id draw by their text.
    """
    rates = target_rates(docs, weights)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select(F.col("source").alias("of_source"), draws.alias("draws"), distribution(F.col("rate") / draws).alias("sums"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def draw(k: Column) -> Column:
        # 53 hashed bits make a number from 0 to below 1; the sums that it reaches are counted.
        unit = F.shiftrightunsigned(F.xxhash64("drawn_by", k), 11) / F.lit(2.0**53)
        return F.size(F.filter("sums", lambda reached: reached <= unit))

    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, k: total + draw(k))
    drawn_by = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    own = docs.select(F.struct(*docs.columns).alias("doc"), "source", drawn_by.alias("drawn_by"))
    copies = own.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("count", count).where("count > 0")
    copies = copies.select("doc", "drawn_by", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    place = F.xxhash64("drawn_by", F.lit("place"), "copy")
    return copies.orderBy(place, "drawn_by", "copy").select("doc", "copy")
