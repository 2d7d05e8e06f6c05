"""Grouping of spelling variants: rare words that are one letter away from a frequent one.

A word's letters form a multiset, a binary vector with a place for each letter's first,
second ... occurrence. One edit changes at most two places. So when the alphabet is cut
into a few parts, two such words agree in all parts but two: each word gets a signature
for every choice of the parts that agree (partition and enumerate), and near words
meet in an equi-join of signatures. As an edit also leaves one half of the word as it was,
that half is part of the join key. What meets is verified by its edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import checkpoint_root, written

# Latin letters up to U+00FF, frequent ones first, so that each part of the alphabet gets its share of them.
ALPHABET = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 3
CHANGED = 2  # places of the vector that one edit changes at most
MIN_CHARS = 5
MIN_COUNT = 3
RATIO = 2
WORDS_TOGETHER = 300_000

# By byte of a text in Latin-1: letters, A to Z in lower case, and blanks for all else.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters in Latin-1, A to Z lower-cased; none for null."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word, n. Each task adds up its own words before they are exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > WORDS_TOGETHER:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[bytes]) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in found]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Column:
    """For each choice of alphabet parts that may agree: its number and the word's letters in them, sorted."""
    parts = [ALPHABET[part::PARTS] for part in range(PARTS)]
    found = []
    for number, changed in enumerate(combinations(parts, CHANGED)):
        letters = F.array_sort(F.split(F.translate(word, "".join(changed), ""), ""))
        found.append(F.concat(F.lit(f"{number}:"), F.array_join(letters, "")))
    return F.array(*found)


def halves(word: str, length: Column) -> Column:
    """The two halves, one of which an edit leaves as it was, if the shorter of two near words has ``length`` characters."""
    first = F.floor(length / 2).cast("int")
    return F.array(F.concat(F.lit("<"), F.left(word, first)), F.concat(F.lit(">"), F.right(word, length - first)))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of each pair of words that one inserted, deleted or replaced letter tells apart: word, n, near, near_n."""
    length = F.char_length("word")

    def keyed(shorter: Column) -> DataFrame:
        signed = words.select("word", "n", shorter.alias("length"), F.explode(signatures("word")).alias("signature"))
        keys = signed.select("*", F.explode(halves("word", F.col("length"))).alias("half"))
        return keys.select("word", "n", F.xxhash64("length", "half", "signature").alias("key"))

    # Words meet those of their own length, and those with a letter more.
    own = keyed(length)
    others = own.withColumn("longer", F.lit(False)).union(keyed(length - 1).withColumn("longer", F.lit(True)))
    others = others.select("key", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.col("longer") | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1)
    pairs = own.join(others, (own["key"] == others["key"]) & one_edit).select("word", "n", "near", "near_n").distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to: word, root. Each pass doubles the steps that are followed.

    A form is at least RATIO times as frequent as its word, so there are no circles and few passes.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of MIN_CHARS letters and MIN_COUNT occurrences or more, with the word that it is a variant of.

    form: of the words one edit away the most frequent, the first in code-point order on a
    tie, if it is RATIO times as frequent or more; else null. root: where forms lead in the
    end, the word itself without a form. n, form_n: occurrences. n_near: words one edit away.

    Null and empty texts have no words. Repeated rows count again. Other columns are
    ignored, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    words = written(word_counts(docs).where((F.char_length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT)), "spelling_words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best.alias("best"))
    near_n = -F.col("best.minus_n")
    is_form = near_n >= RATIO * F.col("n")
    found = written(
        found.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, near_n).alias("form_n")), "spelling_forms"
    )
    last = roots(found.where("form is not null"))
    return words.join(found, "word", "left").join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
