"""Byte-level BPE: encoding and decoding with a public vocabulary.

A text is split into words by the vocabulary's pattern and each distinct word is
merged once. A segment tree stands over the ranks of a word's adjacent token pairs:
its root is the lowest rank, leftmost first, so it names the next merge; a merge
changes at most three leaves, each updated along its path to the root. Short words
are merged side by side, one row of NumPy arrays each; long ones one at a time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
NONE = np.int64(1) << 60  # above every key in a tree: no merge here
SIDE_BY_SIDE = 64  # bytes of the longest words that are merged side by side
CACHED_WORDS = 150_000
CHUNK = 400_000  # characters whose new words are merged together

# Characters whose class (letter, number, space) is the same in every Unicode version and in
# Python's patterns. Words of other texts are split by the vocabulary's own splitter.
PLAIN = re.compile(r"[\t-\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u0377\u0400-\u0527\u2010-\u2027\u20ac]*")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


@cache
def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones for themselves, the rest from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for the content of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, vocabulary: bytes):
        self.library = Tokenizer.from_str(vocabulary.decode())
        described = json.loads(vocabulary)
        ids, merges = described["model"]["vocab"], described["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        bytes_of = {c: b for b, c in enumerate(byte_characters())}
        self.special = {x["content"]: x["id"] for x in described["added_tokens"]}
        self.pieces = {i: bytes(map(bytes_of.get, piece)) for piece, i in ids.items()}
        self.pieces |= {i: content.encode() for content, i in self.special.items()}
        self.byte_ids = np.array([ids[c] for c in byte_characters()], np.int64)
        self.size = max(self.pieces) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.ranks = dict(zip(keys.tolist(), range(len(pairs))))
        self.words: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; NONE where there is no such merge or no right token (-1)."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.order[at], NONE)

    def merge_together(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers; words of up to SIDE_BY_SIDE bytes."""
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        width = 1 << int(lengths.max() - 1).bit_length()
        # Position `width` is the end mark: it is never merged, and a write to it is harmless.
        tokens = np.full((width + 1, n), -1, np.int64)
        used = np.arange(width)[:, None] < lengths
        tokens[:width].T[used.T] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.repeat(np.arange(1, width + 2)[:, None], n, axis=1)
        after[-1] = width
        before = np.repeat(np.arange(-1, width)[:, None], n, axis=1)
        tree = np.full((2 * width, n), NONE)
        ranks = self.rank(tokens[:-1], tokens[1:])
        place = np.arange(width)[:, None]
        tree[width:] = np.where(ranks < NONE, ranks * width + place, NONE)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])

        def update(at: np.ndarray, rows: np.ndarray) -> None:
            following = after[at, rows]
            ranks = self.rank(tokens[at, rows], tokens[following, rows])
            tree[at + width, rows] = np.where(ranks < NONE, ranks * width + at, NONE)
            climb(at, rows)

        def climb(at: np.ndarray, rows: np.ndarray) -> None:
            node = (at + width) >> 1
            while len(node) and node[0]:
                tree[node, rows] = np.minimum(tree[2 * node, rows], tree[2 * node + 1, rows])
                node >>= 1

        rows = np.flatnonzero(tree[1] < NONE)
        while len(rows):
            key = tree[1, rows]
            left = key % width
            right = after[left, rows]
            beyond = after[right, rows]
            tokens[left, rows] = self.merged[key // width]
            tokens[right, rows] = -1
            after[left, rows] = beyond
            before[beyond, rows] = left
            tree[right + width, rows] = NONE
            climb(right, rows)
            update(left, rows)
            has_previous = before[left, rows] >= 0
            update(before[left, rows][has_previous], rows[has_previous])
            rows = rows[tree[1, rows] < NONE]
        tokens = tokens[:width].T
        kept = tokens >= 0
        data, ends = tokens[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def merge_alone(self, word: bytes) -> bytes:
        """The ids of one word of any length, as little-endian 32-bit integers."""
        n = len(word)
        tokens = self.byte_ids[np.frombuffer(word, np.uint8)].tolist() + [-1]
        width, none, size, ranks = 1 << (n - 1).bit_length(), int(NONE), self.size, self.ranks
        after, before, merged = list(range(1, n + 2)), list(range(-1, n)), self.merged

        def key(at: int) -> int:
            right = tokens[after[at]]
            found = ranks.get(tokens[at] * size + right) if right >= 0 else None
            return none if found is None else found * width + at

        leaves = np.full(width, NONE)
        leaves[:n] = [key(at) for at in range(n)]
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        tree = [0, *np.concatenate(levels[::-1]).tolist()]

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            tokens[left], tokens[right] = int(merged[rank]), -1
            after[left] = after[right]
            before[after[left]] = left
            put(right, none)
            put(left, key(left))
            if before[left] >= 0:
                put(before[left], key(before[left]))
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens; joined they give the text."""
        if PLAIN.fullmatch(text):
            return WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def learn(self, words: Iterable[str]) -> None:
        """Merge the words that are not cached yet."""
        if len(self.words) > CACHED_WORDS or not self.words:
            self.words = {content: np.array([i], "<u4").tobytes() for content, i in self.special.items()}
        by_width: dict[int, list[str]] = {}
        for word in {*words}.difference(self.words):
            data = len(word.encode())
            if data > SIDE_BY_SIDE:
                self.words[word] = self.merge_alone(word.encode())
            else:
                by_width.setdefault((data - 1).bit_length(), []).append(word)
        for same in by_width.values():
            self.words.update(zip(same, self.merge_together([word.encode() for word in same])))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(self.parts(text or ""))
            size += len(text or "")
            if size > CHUNK:
                yield from self.encode_words(chunk)
                chunk, size = [], 0
        yield from self.encode_words(chunk)

    def parts(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if not any(content in text for content in self.special):
            return self.split(text)
        between = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        return [word for part in between for word in ([part] if part in self.special else self.split(part))]

    def encode_words(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(word for words in texts for word in words)
        return (b"".join(map(self.words.__getitem__, words)) for words in texts)

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids, special tokens included."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def load(vocabulary: bytes) -> ByteBpe:
    """The encoder that a Python worker keeps across its tasks, with the words merged so far."""
    return ByteBpe(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The vocabulary file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column | str, vocabulary: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers; empty for null."""

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(load(vocabulary).encode(texts)), dtype=object)

    return F.pandas_udf(ids, T.BinaryType())(text)


def decode(ids: Column | str, vocabulary: bytes) -> Column:
    """The text of packed token ids, as ``encode`` gives them."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([load(vocabulary).decode(x) for x in packed], dtype=object)

    return F.pandas_udf(texts, T.StringType())(ids)


def round_trip(text: Column | str, vocabulary: bytes) -> Column:
    """``ids`` as ``encode`` gives them, and ``decoded``, the text that ``decode`` makes of them.

    Both in one Python worker, so an executor holds one vocabulary and word cache for each running task.
    """

    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            coder = load(vocabulary)
            ids = list(coder.encode(texts))
            yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(x) for x in ids]}, dtype=object)

    return F.pandas_udf(both, "ids binary, decoded string")(text)


def n_tokens(ids: Column | str) -> Column:
    """The number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
