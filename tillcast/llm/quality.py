"""Quality rules: length, repetition and divergence from ordinary prose.

A document is compared with references of several languages twice: the shares of
its character classes, and the shares of the language's commonest words. The
Jensen-Shannon distance (base 2, 0 to 1) tells how far each histogram lies from
the reference. A document passes if one language accepts both. Texts shorter than
a comparison's minimum length skip it, since short histograms are noisy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MIN_CHARS_COMPARED = 250
MIN_WORDS_COMPARED = 50
MAX_CHARACTER_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.35

# Character classes: lower-case or caseless letters, capitals, digits, white space,
# marks of ordinary sentences, and everything else.
LETTER, CAPITAL, DIGIT, BLANK, SENTENCE_MARK, OTHER = range(6)
SENTENCE_MARKS = ".,;:!?'\"()-’“”–—«»¿¡"

# Shares of the classes in running prose, rounded, in the order above.
PROSE_CLASSES = {
    "en": (0.780, 0.025, 0.005, 0.165, 0.024, 0.001),
    "de": (0.775, 0.055, 0.005, 0.140, 0.024, 0.001),
    "fr": (0.775, 0.025, 0.005, 0.165, 0.029, 0.001),
    "es": (0.780, 0.025, 0.005, 0.165, 0.024, 0.001),
}

# The commonest words of running prose and their rounded counts per 1,000 words.
COMMON_WORDS = {
    "en": {
        "the": 60, "of": 32, "and": 28, "to": 26, "in": 21, "a": 22, "is": 11, "that": 11, "for": 9, "was": 9,
        "it": 9, "on": 7, "as": 7, "with": 7, "be": 6, "by": 6, "at": 5, "are": 5, "this": 5, "from": 4,
    },
    "de": {
        "der": 33, "die": 32, "und": 27, "in": 18, "den": 12, "von": 11, "zu": 10, "das": 10, "mit": 9, "sich": 8,
        "des": 8, "auf": 8, "für": 7, "ist": 9, "im": 7, "dem": 7, "nicht": 7, "ein": 7, "eine": 6, "als": 6,
    },
    "fr": {
        "de": 50, "la": 28, "le": 23, "et": 23, "les": 19, "des": 16, "en": 14, "un": 12, "du": 12, "une": 11,
        "que": 10, "est": 10, "pour": 8, "qui": 8, "dans": 8, "au": 6, "par": 6, "plus": 5, "pas": 6, "sur": 5,
    },
    "es": {
        "de": 62, "la": 38, "que": 31, "el": 29, "en": 27, "y": 26, "a": 19, "los": 17, "se": 12, "del": 12,
        "las": 11, "un": 10, "por": 9, "con": 9, "no": 9, "una": 8, "su": 7, "para": 7, "es": 8, "al": 6,
    },
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField(name, T.DoubleType()) for name in ("character_distance", "word_distance")]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point below U+FFFF; the last entry, a letter, stands for those above."""

    def of(char: str) -> int:
        if char in SENTENCE_MARKS:
            return SENTENCE_MARK
        if char.isspace():
            return BLANK
        kind = unicodedata.category(char)
        if kind == "Lu":
            return CAPITAL
        return LETTER if kind[0] in "LM" else DIGIT if kind[0] == "N" else OTHER

    return np.array([of(chr(c)) for c in range(0xFFFF)] + [LETTER], dtype=np.uint8)


@cache
def common_words() -> dict[bytes, int]:
    """A bin for each common word of any language; 0 is for all other words."""
    return {word.encode(): i for i, word in enumerate(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words), 1)}


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row's histogram from the reference; 0 for a row without counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        divergence = sum(np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)) / 2
    return np.where(counts.any(axis=1), np.sqrt(np.maximum(divergence, 0)), 0)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by the windows of five words that occur at least twice."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def divergence(classes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each row's character classes and words from the language that fits best.

    Histograms below the minimum length get the distance 0, which passes.
    """
    classes = classes * (classes.sum(axis=1, keepdims=True) >= MIN_CHARS_COMPARED)
    long_enough = words.sum(axis=1) >= MIN_WORDS_COMPARED
    found = []
    for lang, common in COMMON_WORDS.items():
        own = words[:, [common_words()[word.encode()] for word in common]]
        own = np.column_stack([words.sum(axis=1) - own.sum(axis=1), own]) * long_enough[:, None]
        shares = np.array([1000 - sum(common.values()), *common.values()], dtype=float)
        found.append((distances(classes, np.array(PROSE_CLASSES[lang])), distances(own, shares)))
    # In units of the limits, the worse of the two decides.
    best = np.argmin([np.maximum(c / MAX_CHARACTER_DISTANCE, w / MAX_WORD_DISTANCE) for c, w in found], axis=0)
    rows = np.arange(len(best))
    return np.array([c for c, _ in found])[best, rows], np.array([w for _, w in found])[best, rows]


def measure(texts: Iterable[str | None]) -> pd.DataFrame:
    """All measures of each text; a null text has no words and fails the base rules."""
    counts, classes, common = [], [], []
    for text in texts:
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        blanks, symbols = (sum(map(text.count, chars)) for chars in (BLANKS, SYMBOLS))
        counts.append((len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)))
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)
        classes.append(np.bincount(character_classes()[codes], minlength=6))
        bins = np.fromiter(map(common_words().get, data.lower().split(), repeat(0)), np.int64, len(words))
        common.append(np.bincount(bins, minlength=len(common_words()) + 1))
    found = pd.DataFrame(np.array(counts, np.int64).reshape(-1, len(COUNTS)), columns=COUNTS)
    if len(found):
        found["character_distance"], found["word_distance"] = divergence(np.array(classes), np.array(common))
    else:
        found["character_distance"] = found["word_distance"] = np.zeros(0)
    n = found["n_words"]
    found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
    near = (found["character_distance"] <= MAX_CHARACTER_DISTANCE) & (found["word_distance"] <= MAX_WORD_DISTANCE)
    found["kept"] = near & ~found["base_failed"]
    return found


@F.pandas_udf(MEASURES)
def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from map(measure, batches)


def quality_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measures, base_failed and kept.

    Words are runs without ASCII white space. base_failed: under 10 words, or over
    20 % of the words lie in five-word windows that the text repeats. kept: neither
    that nor too far from every language. Null and empty texts fail. Repeated rows
    are judged each; columns other than doc_id and text are ignored.
    """
    return docs.select("doc_id", _measures("text").alias("found")).select("doc_id", "found.*")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are."""
    return docs.where(_measures(docs["text"])["kept"])
