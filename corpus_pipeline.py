"""Prepares a corpus for training: clean, remove copies, mix sources, encode.

Each stage is written before the next one reads it, so a lost executor costs one stage
at most. A run that is given a folder can be restarted there after its last finished stage.

In every stage null and empty texts count as empty, repeated rows are documents of their
own, and other columns stay; encoding alone returns columns of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import jobs, line_dedup, mixing, quality, simhash
from tillcast.session import run_dir
from tillcast.sources.tables import read_written


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are ordinary prose."""
    return quality.keep_good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return line_dedup.clean_documents(docs, jobs.MIN_LINE_CHARS, jobs.MIN_LINE_DOCS)


def near_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mixing.mix_sources(docs).select("doc.*")


def encoding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packed token ids, with digests that prove that they decode to the text."""
    return jobs.token_digests(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near dedup", near_deduplication),
    ("source mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; returns the last one's result.

    Stages are written under ``folder``, by default a new one. Those that an earlier run has
    finished there are not run again.
    """
    folder = folder or run_dir(spark, "corpus_pipeline")
    docs = jobs.documents(spark, base_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        if read_written(spark, f"{path}/finished", "id long") is None:
            stage(spark, docs, base_dir).write.mode("overwrite").parquet(f"{path}/rows")
            spark.range(1).write.parquet(f"{path}/finished")
        docs = spark.read.parquet(f"{path}/rows")
    return docs
