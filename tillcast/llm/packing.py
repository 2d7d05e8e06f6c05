"""Packing documents into training sequences of a fixed size, with little padding.

Documents are cut into pieces of at most one sequence. Only the histogram of piece
lengths is needed to plan: lengths are placed longest first, each into the shortest
pack that exists (shortest-pack-first), and a pack stands for as many equal sequences
as its count says. Where many equal sequences stay rather empty, some of them are then
shared out among the rest.
Each piece finds its place in the plan by its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import token_ids
from tillcast.llm.checksums import crc32_between
from tillcast.operators.running import sum_before

SIZE = 1024
BLOCK = 32  # pieces may be cut at its multiples; gaps below it are padded
END = 0  # the id that ends each document

# Part of a piece: the piece's length, where the part starts in it, and how long it is.
Part = tuple[int, int, int]
# Fill, number of sequences, and parts.
Pack = tuple[int, int, tuple[Part, ...]]


def shortest_pack_first(histogram: Mapping[int, int], size: int) -> list[Pack]:
    """Packs that hold every piece of a histogram (number of pieces by length), shortest pack first."""
    packs: list[Pack] = []
    for length in sorted(histogram, reverse=True):
        left, piece = histogram[length], (length, 0, length)
        while left:
            if packs and packs[0][0] + length <= size:
                fill, n, parts = heappop(packs)
                used = min(n, left)
                if n > used:
                    heappush(packs, (fill, n - used, parts))
                heappush(packs, (fill + length, used, (*parts, piece)))
            else:
                used = left
                heappush(packs, (length, used, (piece,)))
            left -= used
    return sorted(packs)


def deal(parts: tuple[Part, ...], gap: int, block: int) -> list[list[Part]]:
    """The parts in groups that fit into gaps of ``block`` or more, cut at multiples of ``block`` where they must be."""
    groups: list[list[Part]] = [[]]
    room = gap
    for length, start, left in parts:
        while left:
            taken = left if left <= room else room // block * block
            if taken:
                groups[-1].append((length, start, taken))
                start, left, room = start + taken, left - taken, room - taken
            else:
                groups.append([])
                room = gap
    return groups


def share_out(packs: list[Pack], size: int, block: int) -> list[Pack]:
    """The packs after those that many sequences have in common, and that leave a gap of ``block`` or more, have filled each other.

    Some of the sequences are dealt out to the rest, so one length that most documents
    have leaves little padding either. Packs that only a few sequences have stay as they are.
    """
    full: list[Pack] = []
    loose = list(packs)
    while loose:
        fill, n, parts = loose.pop()
        together = min(n, size // fill)
        groups = deal(parts, size - fill, block) if size - fill >= block else []
        if together > 1:
            loose.append((together * fill, n // together, together * parts))
            if n % together:
                full.append((n % together * fill, 1, n % together * parts))
        elif groups and n > len(groups):
            dealt = n // (len(groups) + 1)
            for group in groups:
                loose.append((fill + sum(part for _, _, part in group), dealt, (*parts, *group)))
            if left := n - dealt * (len(groups) + 1):
                full.append((fill, left, parts))
        else:
            full.append((fill, n, parts))
    return full


def places(packs: list[Pack], histogram: Mapping[int, int]) -> list[tuple[int, ...]]:
    """Where the pieces go: length, first and last rank, start and length of the part, first sequence, offset.

    The part of a piece of that length and rank goes to the sequence that lies as far
    from the first as its rank from the first rank.
    """
    wanted, sequence = [], 0
    for _, n, parts in packs:
        offset = 0
        for part in parts:
            wanted.append((part, n, sequence, offset))
            offset += part[2]
        sequence += n
    # Ranks whose pieces are placed up to a given point.
    ranks = defaultdict(list, {(length, 0): [(0, n)] for length, n in histogram.items()})
    found = []
    for (length, start, part), n, sequence, offset in sorted(wanted):
        while n:
            first, end = ranks[length, start].pop()
            used = min(n, end - first)
            if first + used < end:
                ranks[length, start].append((first + used, end))
            ranks[length, start + part].append((first, first + used))
            found.append((length, first, first + used - 1, start, part, sequence, offset))
            n, sequence = n - used, sequence + used
    return found


def pack(pieces: DataFrame, length: str, size: int = SIZE, block: int = BLOCK) -> DataFrame:
    """Give every piece of ``pieces`` its place: piece, a struct of its columns, cut, length, sequence_id and offset.

    ``length`` names the column with the pieces' lengths, from 1 to ``size``. A piece that is cut has
    a row for each part; ``cut`` is where the part starts. ``pieces`` is read twice, so
    it should be a written table. The driver gets one count for each length, at most ``size``,
    and plans some thousand to ten thousands of places, however many pieces there are.
    """
    histogram = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    packs = share_out(shortest_pack_first(histogram, size), size, block)
    names = ("of_length", "first", "last", "cut", "length", "first_sequence", "offset")
    plan = pieces.sparkSession.createDataFrame(places(packs, histogram), ", ".join(f"{name} long" for name in names))
    rows = pieces.select(F.struct("*").alias("piece"), F.col(length).cast("long").alias("of_length"), F.lit(1).alias("one"))
    ranked = sum_before(rows.withColumn("place", F.xxhash64("piece")), ["of_length"], "place", "one")
    placed = ranked.join(F.broadcast(plan), "of_length").where(F.col("before").between(F.col("first"), F.col("last")))
    return placed.select("piece", "cut", "length", (F.col("first_sequence") + F.col("before") - F.col("first")).alias("sequence_id"), "offset")


def token_pieces(docs: DataFrame, vocabulary: token_ids.Vocabulary, size: int = SIZE, block: int = BLOCK) -> DataFrame:
    """Each document's tokens, END included, in pieces of ``size``: doc_id, doc_tokens, start, length and checksums.

    ``checksums`` has the CRC-32 of the ids in the piece's first block, first two blocks and so
    on, the last for the whole piece. A null or empty text is END alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids.load(vocabulary)
        for batch in batches:
            rows, n_tokens, starts, lengths, sums, ends = [], [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(END)).astype("<u4").tobytes()
                for start in range(0, len(ids), 4 * size):
                    piece, value = ids[start : start + 4 * size], 0
                    for at in range(0, len(piece), 4 * block):
                        value = crc32(piece[at : at + 4 * block], value)
                        sums.append(value)
                    rows.append(row)
                    n_tokens.append(len(ids) // 4)
                    starts.append(start // 4)
                    lengths.append(len(piece) // 4)
                    ends.append(len(sums))
            numbers = [pa.array(x, pa.int64()) for x in (n_tokens, starts, lengths)]
            sums = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sums, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *numbers, sums], names)

    names = ["doc_id", "doc_tokens", "start", "length", "checksums"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, doc_tokens long, start long, length long, checksums array<long>")


def part_checksum(checksums: Column, start: Column, length: Column, block: int = BLOCK) -> Column:
    """The CRC-32 of the ids in a part of a piece that ``token_pieces`` made."""
    before = F.when(start > 0, F.get(checksums, (start / block).cast("int") - 1)).otherwise(0)
    upto = F.get(checksums, F.ceil((start + length) / block).cast("int") - 1)
    return crc32_between(before, upto, 4 * length)
