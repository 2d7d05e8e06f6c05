"""CRC-32 of any span of a byte string, from the checksums of its beginnings."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLYNOMIAL = 0xEDB88320


def _apply(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value times a matrix of bits, given by its 32 columns."""
    result = np.zeros_like(values)
    for bit, column in enumerate(columns):
        result ^= (values >> np.uint32(bit) & np.uint32(1)) * column
    return result


@cache
def _zeros(power: int) -> np.ndarray:
    """The matrix that carries a checksum past ``2 ** power`` zero bytes."""
    if power:
        return _apply(_zeros(power - 1), _zeros(power - 1))
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        columns = (columns >> np.uint32(1)) ^ (columns & np.uint32(1)) * np.uint32(POLYNOMIAL)
    return columns


def span_crc32(before: np.ndarray, upto: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The checksums of spans: ``before`` is that of all bytes before a span, ``upto`` that of all up to its end."""
    moved, upto = np.asarray(before).astype(np.uint32), np.asarray(upto).astype(np.uint32)
    n_bytes = np.asarray(n_bytes, np.int64)
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        longer = (n_bytes >> power & 1).astype(bool)
        moved[longer] = _apply(_zeros(power), moved[longer])
    return (moved ^ upto).astype(np.int64)


def crc32_between(before: Column, upto: Column, n_bytes: Column) -> Column:
    """``span_crc32`` of columns."""

    def of(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(span_crc32(a.to_numpy(), b.to_numpy(), n.to_numpy()))

    return F.pandas_udf(of, T.LongType())(before, upto, n_bytes)
