"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, bit by bit, the majority over the hashes of
its word shingles. Documents whose fingerprints differ in few bits are linked, and
linked documents form groups.

Fingerprints within the radius agree in most of a few bit blocks, so only those that
share such a set of blocks are compared. The comparison is bit-sliced: 64
fingerprints lie side by side in one machine word per bit, and bitwise counters add
up 64 distances at once, until all of them exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tillcast.llm.components import connected_components
from tillcast.session import checkpoint_root

SEED = 42
BITS = 64
SPARE_BLOCKS = 6  # blocks that two near fingerprints must share
HASHES_AT_ONCE = 100_000
COMPARED_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(SEED)), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The SimHash of a text column. Letters A to Z count as lower case; white space is ASCII."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return F.pandas_udf(of, T.LongType())(text)


def near_groups(values: np.ndarray, lengths: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of its group's first member.

    ``values`` holds unsigned fingerprints bucket after bucket, ``lengths`` the
    buckets' sizes. Two fingerprints of a bucket within the radius share a group.
    """
    n = len(values)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.pad(bits, ((0, -n % BITS), (0, 0))), axis=0, bitorder="little").T.copy().view("<u8")
    ends = np.repeat(np.cumsum(lengths), lengths)
    # Each fingerprint is compared with the words that hold the rest of its bucket.
    first, last = (np.arange(n) + 1) // BITS, (ends - 1) // BITS
    words = np.where(np.arange(n) + 1 < ends, last - first + 1, 0)
    totals = np.cumsum(words)
    group = np.arange(n)
    start = 0
    while start < n:
        base = totals[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(totals, base + COMPARED_AT_ONCE, "right")))
        one = np.repeat(np.arange(start, stop), words[start:stop])
        word = np.arange(len(one)) - (totals[one] - words[one] - base) + first[one]
        _merge(group, *_near_pairs(values, planes, one, word, ends[one], radius))
        start = stop
    return group


def _near_pairs(values, planes, one, word, end, radius) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near pairs: fingerprint ``one`` and later ones of its bucket that lie in ``word``."""
    full = np.uint64(2**64 - 1)
    low = np.maximum(one + 1 - word * BITS, 0).astype(np.uint64)
    high = np.minimum(end - word * BITS, BITS).astype(np.uint64)
    open_ = (full << low) & (full >> (np.uint64(BITS) - high))
    value = values[one]
    # The counters start so high that the step past the radius carries out of the top one.
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(one), full if start >> k & 1 else 0, np.uint64) for k in range(radius.bit_length())]
    for bit in range(BITS):
        carry = planes[bit][word] ^ (np.uint64(0) - (value >> np.uint64(bit) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        open_ &= ~carry
        if bit % 8 == 7:
            going = np.flatnonzero(open_)
            one, word, value, open_ = one[going], word[going], value[going], open_[going]
            counters = [counter[going] for counter in counters]
    pair, lane = np.nonzero(np.unpackbits(open_.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return one[pair], word[pair] * BITS + lane


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; every entry of ``group`` names its group's first member before and after."""
    while len(a):
        first, second = group[a], group[b]
        apart = first != second
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(group, np.maximum(first, second), np.minimum(first, second))
        while (group[group] != group).any():
            group[:] = group[group]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all nodes with fingerprints within the radius.

    ``prints`` has one row for each different fingerprint: node, fingerprint. Two
    within the radius differ in at most that many of the blocks, so they meet in a
    bucket where the others agree. With a radius of 2 a bucket's fingerprints agree in
    48 bits, so it holds at most 65,536. It yields a link for each member at most.
    """
    edges = np.linspace(0, BITS, radius + SPARE_BLOCKS + 1).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = [F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    buckets = (
        prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            inside = members.flatten()
            nodes, values = (inside.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            group = near_groups(values.view(np.uint64), members.value_lengths().to_numpy(zero_copy_only=False), radius)
            linked = np.flatnonzero(group != np.arange(len(group)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[group[linked]]), pa.array(nodes[linked])], ["a", "b"])

    return buckets.mapInArrow(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest doc_id that links reach, the document's own
    included. Null, empty and blank texts have the fingerprint zero and link like any
    other. Rows without a doc_id get a fingerprint, and a component only if rows
    with one share it. Repeated rows stay. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(distinct.where("node is not null"), radius), "a", "b")
    groups = distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The rows of ``docs`` without the near copies: of each group the smallest doc_id stays.

    Rows without a doc_id stay, and so do repeated rows of the document that stays.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
