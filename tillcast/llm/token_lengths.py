"""Exact token counts of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths. Its suffix sums, the
documents and tokens from each length on, answer how many tokens there are, where the
quantiles lie, and how many tokens remain when documents are cut at any limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.bpe import encode, n_tokens


def length_histogram(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Number of documents of each encoded length: n_tokens, n_docs. Null and empty texts have the length 0."""
    lengths = docs.select(n_tokens(encode("text", vocabulary)).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for each length that occurs, as a context limit.

    n_tokens: the limit. n_docs: documents of just that length. docs_longer: those
    that are cut. share_within: the part that fits, so a quantile is the smallest
    limit that reaches it. total_tokens: of all documents, uncut. truncated_tokens:
    what remains when longer documents are cut. The window runs over one row for each
    different length, which the longest document bounds.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        "n_tokens",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
        F.sum("n_docs").over(everything).alias("docs"),
        F.sum(tokens).over(everything).alias("total_tokens"),
    )
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_longer",
        (1 - F.col("docs_longer") / F.col("docs")).alias("share_within"),
        "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_tokens"),
    )


def truncated_tokens(histogram: DataFrame, limit: int) -> Column:
    """An aggregate over a histogram: the tokens that remain at any context limit."""
    return F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs"))
