"""Removal of lines that many documents share.

Lines are known by the hash of their key: the line without ASCII white space at both
ends, A to Z lower-cased. Documents come in batches. Each batch's hashes, with the
number of documents that have them, form a run: a table bucketed and sorted by hash.
A new batch is merge-anti-joined with the runs, which removes lines already known to
be frequent, and what is left becomes a run of its own. When enough runs of one
level have gathered, they are merged into a run of the next level, so few runs are
open at any time and each hash is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillcast.session import checkpoint_root

BATCHES = 4
RUNS_PER_LEVEL = 3


def _key(line: bytes) -> bytes:
    return line.strip().lower()


def line_hashes(text: Column | str, min_chars: int) -> Column:
    """One hash for each line of a text; null for a key of under ``min_chars`` code points. A null text has one empty line."""

    def of(line: bytes) -> int | None:
        key = _key(line)
        if len(key) < min_chars or min_chars > 1 and len(key.decode()) < min_chars:
            return None
        value = xxh3_64_intdigest(key)
        return value - (1 << 64) if value >> 63 else value

    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([[of(line) for line in (text or "").encode().split(b"\n")] for text in texts], dtype=object)

    return F.pandas_udf(hashes, T.ArrayType(T.LongType()))(text)


def without_lines(text: Column | str, dropped: Column | str) -> Column:
    """The text without the lines at the given positions, counted from 0."""

    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, positions in batches:
            yield pd.Series([_drop(text or "", at) for text, at in zip(texts, positions)], dtype=object)

    return F.pandas_udf(kept, T.StringType())(text, dropped)


def _drop(text: str, positions) -> str:
    if positions is None:
        return text
    gone = {*positions}
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


@dataclass
class LineRuns:
    """Sorted runs of line hashes with document counts, at most a few on each level."""

    spark: SparkSession
    min_docs: int
    buckets: int
    levels: list[list[str]] = field(default_factory=list)

    def counts(self, names: list[str]) -> DataFrame:
        """The runs merged: each hash once, with its documents in all of them."""

        def merge(one: DataFrame, other: DataFrame) -> DataFrame:
            both = F.coalesce(one["docs"], F.lit(0)) + F.coalesce(other["docs"], F.lit(0))
            return one.join(other, "line", "full").select("line", both.alias("docs"))

        return reduce(merge, [self.spark.table(name) for name in names])

    def frequent(self) -> DataFrame:
        """Hashes that at least ``min_docs`` documents have."""
        return self.counts([name for level in self.levels for name in level]).where(F.col("docs") >= self.min_docs).select("line")

    def add(self, batch: DataFrame) -> None:
        """Add a batch of hashes (line, docs), each hash once."""
        fresh = batch.join(self.frequent(), "line", "left_anti") if self.levels else batch
        self._write(fresh, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= RUNS_PER_LEVEL:
                self.levels[level] = []
                self._write(self.counts(names), level + 1)
                self._drop(names)

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            run.repartition(self.buckets, "line")
            .write.bucketBy(self.buckets, "line")
            .sortBy("line")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Drop the runs' tables with their files."""
        self._drop([name for level in self.levels for name in level])


def _marked(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Each document as a struct, doc, with the positions of its frequent lines, dropped; null where there are none."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    # A row is known by its id and its text, so that null and repeated ids do no harm.
    row = [F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")]
    batch = F.pmod(F.xxhash64("text", "doc_id"), F.lit(BATCHES)).alias("batch")
    lines = docs.select(*row, batch, line_hashes("text", min_chars).alias("lines")).checkpoint()
    runs = LineRuns(spark, min_docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        for number in range(BATCHES):
            each = lines.where(F.col("batch") == number).select(F.explode(F.array_distinct("lines")).alias("line"))
            runs.add(each.where("line is not null").groupBy("line").agg(F.count("*").alias("docs")))
        # Written first, so that the join has an exchange of its own on either side and can split a line that is everywhere.
        frequent = runs.frequent().checkpoint()
    finally:
        runs.close()
    found = lines.select("id_hash", "text_hash", F.posexplode("lines").alias("position", "line")).join(frequent, "line")
    dropped = found.groupBy("id_hash", "text_hash").agg(F.collect_set("position").alias("dropped")).checkpoint()
    return docs.select(F.struct(*docs.columns).alias("doc"), *row).join(dropped, ["id_hash", "text_hash"], "left")


def drop_frequent_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines before dropping, n_dropped, kept_text.

    A line whose key has ``min_chars`` code points or more and occurs in ``min_docs``
    documents or more is dropped everywhere. A null or empty text has one empty line.
    Repeated rows count as documents of their own. Other columns are ignored.
    """
    lines = F.size(F.split(F.coalesce("doc.text", F.lit("")), "\n"))
    return _marked(docs, min_chars, min_docs).select(
        "doc.doc_id",
        lines.cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        without_lines("doc.text", "dropped").alias("kept_text"),
    )


def clean_documents(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``docs`` with the frequent lines taken out of text, and n_chars to match; every document stays."""
    marked = _marked(docs, min_chars, min_docs).select("doc", without_lines("doc.text", "dropped").alias("kept"))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return marked.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])
