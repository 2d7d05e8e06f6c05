"""Token ids of a byte-level BPE vocabulary at the speed of a compiled library.

For operators that need the ids but not the merging itself. Texts whose characters
could be split differently by another library's Unicode tables go through ``ByteBpe``,
as do those that exceed the library's limits.
"""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import tiktoken

from tillcast.llm import bpe

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """The same vocabulary as a tokenizer description and as a file of ranks."""

    described: bytes
    ranks: bytes


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Both files' contents; the folder defaults to the environment's TOKENIZER_DIR."""
    return Vocabulary(bpe.read_vocabulary(folder), bpe.read_vocabulary(folder, RANKS))


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self.described = vocabulary.described
        self.library = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as little-endian 32-bit integers; none for null."""
        text = text or ""
        if bpe.PLAIN.fullmatch(text):
            try:
                return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
            except ValueError:  # the library gives up on white space of many thousand characters
                pass
        return np.frombuffer(next(bpe.load(self.described).encode([text])), "<u4")


@lru_cache(maxsize=1)
def load(vocabulary: Vocabulary) -> Encoder:
    """The encoder that a Python worker keeps across its tasks."""
    return Encoder(vocabulary)
