"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every prefix of a text, a polynomial hash modulo two
primes. The difference of two prefixes is the hash of the span between them, so any
two spans are compared in constant time, and a binary search over lengths finds how
far two texts agree from given positions on.

A fingerprint keeps the whole text's hash, short hashes of its beginnings and ends of
growing lengths, and the smallest hashes of its spans of a fixed length. Two fingerprints
tell, by the same binary search, how much of the texts agrees at the beginning and at the
end, and by the spans that both selected, about how much agrees anywhere.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (911_382_323, 972_663_749)
SAMPLE_DIGITS = 4  # hexadecimal digits of the hash of a beginning or end
SPAN_CHARS = 32
SPANS_KEPT = 64
SPAN_DIGITS = 8


@cache
def _powers(modulus: int, base: int, size: int) -> np.ndarray:
    """Powers of ``base`` from 0 to ``size`` - 1, each step doubling the table."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), modulus)) % np.uint64(modulus)])
    return powers


def powers(which: int, size: int, inverse: bool = False) -> np.ndarray:
    """At least ``size`` powers of a base, or of its inverse; tables are kept for each power of two."""
    modulus, base = PRIMES[which], BASES[which]
    return _powers(modulus, pow(base, -1, modulus) if inverse else base, 1 << max(12, (size - 1).bit_length()))


class PrefixHashes:
    """Hashes of all prefixes of a text, counted in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = [np.zeros(self.length + 1, np.uint64) for _ in PRIMES]
        for which, modulus in enumerate(PRIMES):
            terms = codes * powers(which, self.length)[: self.length] % np.uint64(modulus)
            self.sums[which][1:] = np.cumsum(terms) % np.uint64(modulus)

    def spans(self, which: int, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """The hashes of spans, independent of where they lie."""
        modulus = np.uint64(PRIMES[which])
        difference = (self.sums[which][end] + modulus - self.sums[which][start]) % modulus
        return difference * powers(which, self.length + 1, inverse=True)[start] % modulus

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans of the same length agree."""
        return all(
            self.spans(k, np.array([start]), np.array([start + length]))[0]
            == other.spans(k, np.array([other_start]), np.array([other_start + length]))[0]
            for k in range(len(PRIMES))
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """The largest length over which two texts agree from the given positions on."""
        longest = min(self.length - start, other.length - other_start)
        return _last_true(longest, lambda length: self.equal(start, other, other_start, length))


def _last_true(largest: int, holds) -> int:
    """The largest number up to ``largest`` for which a condition holds that holds for 0 and fails from some number on."""
    low, high = 0, largest
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if holds(middle) else (low, middle - 1)
    return low


@cache
def sampled_lengths(octaves: int = 40) -> np.ndarray:
    """Lengths of the sampled beginnings and ends: all up to 8, then four from each power of two to the next."""
    return np.array([*range(1, 8), *(step << k for k in range(1, octaves) for step in (4, 5, 6, 7))], np.int64)


def fingerprint_text(text: str | None) -> str:
    """Length, hash, beginnings, ends and selected spans of a text, joined by hyphens. A null text counts as empty."""
    hashes = PrefixHashes(text or "")
    n = hashes.length
    lengths = sampled_lengths()[: np.searchsorted(sampled_lengths(), n, "right")]
    start, end = np.zeros_like(lengths), np.full_like(lengths, n)
    beginnings, ends = (hashes.spans(0, a, b) for a, b in ((start, lengths), (end - lengths, end)))
    whole = "".join(f"{int(sums[-1]):08x}" for sums in hashes.sums)
    samples = [(x & np.uint64(0xFFFF)).astype(">u2").tobytes().hex() for x in (beginnings, ends)]
    spans = hashes.spans(0, slice(0, max(n - SPAN_CHARS + 1, 0)), slice(SPAN_CHARS, n + 1))
    spans = np.sort(spans.astype(np.uint32))
    different = np.ones(len(spans), bool)
    different[1:] = spans[1:] != spans[:-1]
    return "-".join([f"{n:x}", whole, *samples, spans[different][:SPANS_KEPT].astype(">u4").tobytes().hex()])


def shared_spans(one: str, other: str) -> float:
    """The estimated part of the different spans of the text with more of them that the other has too."""
    a, b = ({spans[i : i + SPAN_DIGITS] for i in range(0, len(spans), SPAN_DIGITS)} for spans in (one, other))
    smallest = {*sorted(a | b)[:SPANS_KEPT]}  # of both texts together
    return len(a & b & smallest) / max(len(a & smallest), len(b & smallest), 1)


def likeness_of(one: str, other: str) -> float:
    """The part of the longer text that agrees with the other, from 0 to 1; 1 for equal fingerprints only.

    The larger of two figures: what agrees at the beginning and end, and the estimate from
    spans anywhere, whose standard error is about 0.07. Texts shorter than a span have only the first.
    """
    if one == other:
        return 1.0
    (n, _, *samples, spans), (m, _, *others, other_spans) = one.split("-"), other.split("-")
    shorter, longer = sorted((int(n, 16), int(m, 16)))
    agreed = 0
    for a, b in zip(samples, others):
        digits = SAMPLE_DIGITS
        count = _last_true(min(len(a), len(b)) // digits, lambda k: a[(k - 1) * digits : k * digits] == b[(k - 1) * digits : k * digits])
        agreed += int(sampled_lengths()[count - 1]) if count else 0
    return min(max(agreed, shared_spans(spans, other_spans) * longer), shorter, longer - 1) / longer


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column. Equal texts have equal fingerprints; null counts as empty."""
    return pd.Series([fingerprint_text(text) for text in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(ones: pd.Series, others: pd.Series) -> pd.Series:
    """How alike two columns' fingerprints are."""
    return pd.Series([likeness_of(a, b) for a, b in zip(ones, others)], dtype=float)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Each document beside the next by doc_id, the first after the last: doc_id, text, fingerprint, next_text, next_fingerprint.

    Ids are cut into ranges that are sorted apart. The first document of a range also
    stands at the end of the one before, so that no range looks into another. Null
    texts count as empty. Documents without an id come first; repeated ids are
    ordered by text.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    shares = [k / ranges for k in range(1, ranges)]
    least, cuts = docs.select(place.alias("place")).agg(F.min("place"), F.percentile_approx("place", shares)).first()
    first = np.unique(np.array([x for x in [least, *(cuts or [])] if x is not None], np.int64))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def in_ranges(places: pd.Series) -> pd.Series:
        own = np.searchsorted(first, places.to_numpy(), "right") - 1
        return pd.Series([[k, (k - 1) % len(first)] if begins else [k] for k, begins in zip(own.tolist(), first[own] == places)], dtype=object)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), place.alias("place"))
    rows = rows.select("*", F.posexplode(in_ranges("place")).alias("repeated", "range"))
    order = Window.partitionBy("range").orderBy("repeated", "place", "text")
    rows = rows.withColumn("next_text", F.lead("text").over(order)).where("repeated = 0")
    # Fingerprints are made after the texts have moved; moved along, they would add a third to the data.
    return rows.select("doc_id", "text", fingerprint("text").alias("fingerprint"), "next_text", fingerprint("next_text").alias("next_fingerprint"))
