"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut the word into pieces, which
a forward pass over its characters adds up. A text's is the product over its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
DOCS_PER_LANGUAGE = 4_000
SMOOTHING = 0.1
UNKNOWN = 1e-8  # probability of a character that is no piece, in every language
CACHED_WORDS = 300_000
CHUNK = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNDETERMINED = "und"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The vocabulary file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_vocabulary(content: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their shares of the documents, and their piece probabilities (piece by language)."""

    languages: tuple[str, ...]
    shares: tuple[float, ...]
    probabilities: bytes
    vocabulary: bytes


def _codes(words: list[str]) -> np.ndarray:
    """Code points of each word after the mark of a word's start, a column each, padded with zeros."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    codes = np.zeros((len(words), int(lengths.max())), np.uint64)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = np.frombuffer("".join(WORD_START + w for w in words).encode("utf-32-le"), np.uint32)
    return np.ascontiguousarray(codes.T)


class Scorer:
    """Log-probabilities of texts in each language of a model."""

    def __init__(self, model: LanguageModel):
        vocabulary = load_vocabulary(model.vocabulary)
        pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.vocab_size())]
        usable = [i for i, p in enumerate(pieces) if not (vocabulary.is_control(i) or vocabulary.is_byte(i) or vocabulary.is_unknown(i)) and WORD_START not in p[1:]]
        self.longest = max(len(pieces[i]) for i in usable)
        hashes = np.zeros(len(usable), np.uint64)
        for k, i in enumerate(usable):
            value = 0
            for char in pieces[i]:
                value = (value * int(BASE) + ord(char)) % 2**64
            hashes[k] = value
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable)[order]
        self.begun = np.zeros(1 << 20, bool)  # by the first 20 bits of a piece's hash: most other strings fall out here
        self.begun[hashes >> np.uint64(44)] = True
        known = np.frombuffer(model.probabilities, np.float64).reshape(-1, len(model.languages))
        self.probabilities = np.vstack([known, np.full((1, known.shape[1]), UNKNOWN)])  # the last: characters that are no piece
        self.prior = np.log(np.array(model.shares))
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, known.shape[1]))

    def _pieces(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the pieces in all words: start, word and piece, in order of the start."""
        hashes = np.zeros_like(codes)
        for length in range(1, min(self.longest, len(codes)) + 1):
            hashes = hashes[: len(codes) - length + 1] * BASE + codes[length - 1 :]
            start, word = np.nonzero(self.begun[hashes >> np.uint64(44)] if length > 1 else codes)
            value = hashes[start, word]
            at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            known = self.hashes[at] == value
            if length == 1:
                yield start, word, np.where(known, self.ids[at], len(self.probabilities) - 1)
            else:
                yield start[known], word[known], self.ids[at[known]]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all segmentations."""
        codes = _codes(words)
        lengths = (codes > 0).sum(axis=0)
        pieces = []
        for start, word, piece in self._pieces(codes):
            cuts = np.searchsorted(start, np.arange(len(codes) + 1))
            pieces.append((word, piece, cuts))
        result = np.zeros((len(words), self.probabilities.shape[1]))
        scale = np.zeros_like(result)  # of each word in each language, so that none underflows beside a better one
        recent = [np.ones_like(result)]  # sums up to the last positions, latest first
        for end in range(1, len(codes) + 1):
            total = np.zeros_like(result)
            for (word, piece, cuts), before, length in zip(pieces, recent, range(1, end + 1)):
                part = slice(cuts[end - length], cuts[end - length + 1])
                rows = word[part]
                total[rows] += before[rows] * self.probabilities[piece[part]]
            finished = lengths == end
            result[finished] = np.log(total[finished]) + scale[finished]
            recent = [total, *recent][: self.longest]
            if end % 8 == 0:  # long words would underflow
                largest = np.where(total > 0, total, 1)  # nothing is left of words that have ended
                recent = [x / largest for x in recent]
                scale += np.log(largest)
        return result

    def learn(self, words: Iterable[str]) -> None:
        """Score the words that are not cached yet."""
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        by_width: dict[int, list[str]] = {}
        for word in {*words}.difference(self.rows):
            by_width.setdefault((len(word) // 4).bit_length(), []).append(word)
        scores = [self.scores]
        for same in by_width.values():
            self.rows.update(zip(same, range(len(self.rows), len(self.rows) + len(same))))
            scores.append(self.score_words(same))
        self.scores = np.vstack(scores)

    def texts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray | None]:
        """Log-probability of each text with each language; None for one that is null or has no letter."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text.split() if text and any(map(str.isalpha, text)) else None)
            size += len(text or "")
            if size > CHUNK:
                yield from self._sums(chunk)
                chunk, size = [], 0
        yield from self._sums(chunk)

    def _sums(self, chunk: list[list[str] | None]) -> Iterator[np.ndarray | None]:
        self.learn(word for words in chunk for word in words or ())
        for words in chunk:
            if words is None:
                yield None
            else:
                rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
                yield self.scores[rows].sum(axis=0) + self.prior


@lru_cache(maxsize=2)
def load(model: LanguageModel) -> Scorer:
    """The scorer that a Python worker keeps across its tasks, with the words scored so far."""
    return Scorer(model)


def fit_languages(docs: DataFrame, vocabulary: bytes, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents with a text and a lang.

    Piece probabilities come from about ``docs_per_language`` different texts of each
    language, chosen by their hash, copies counted once; the shares from all. The driver gets one
    count for each piece and language at most.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    counts = {row["lang"]: row["n"] for row in sizes}
    if not counts:
        return LanguageModel((), (), b"", vocabulary)
    parts = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, docs_per_language / row["texts"]))])
    unit = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(2.0**53)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load_vocabulary(vocabulary)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = Counter(piece for text in texts for piece in pieces.encode(text))
                yield pd.DataFrame({"lang": lang, "piece": list(found), "n": list(found.values())})

    # All copies of a text are drawn or none, so they can be dropped after drawing.
    drawn = labelled.where(unit < parts[F.col("lang")]).distinct()
    found = drawn.mapInPandas(count, "lang string, piece long, n long")
    table = found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts)
    pieces = np.full((load_vocabulary(vocabulary).vocab_size(), len(languages)), SMOOTHING)
    np.add.at(pieces, (table["piece"].to_numpy(np.int64), table["lang"].map(languages.index).to_numpy(np.int64)), table["n"].to_numpy(float))
    shares = tuple(counts[lang] / sum(counts.values()) for lang in languages)
    return LanguageModel(tuple(languages), shares, (pieces / pieces.sum(axis=0)).tobytes(), vocabulary)


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of lang and score, the language's probability given the text.

    A null text, one without a letter, and any text where nothing was learned
    are ``und`` with the score 0.
    """

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for logs in load(model).texts(texts) if model.languages else [None] * len(texts):
                if logs is None:
                    found.append((UNDETERMINED, 0.0))
                else:
                    best = int(logs.argmax())
                    found.append((model.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    fields = [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]
    return F.pandas_udf(of, T.StructType(fields))(text)
