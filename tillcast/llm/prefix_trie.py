"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves.

A node is a distinct sequence of first turns. Its subtree's totals are added up by
time-forward processing: nodes are sorted deepest first, and each sends its totals to
its parent through a priority queue, which the parent empties when its turn comes. The
queue moves to disk when it grows.

The trie is cut into shards, subtrees with few enough conversations, so that no task
gets more than its share even if most conversations begin alike. The nodes above them
form a smaller trie over the shards' roots, which is cut and added up in the same way.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.joins import broadcast_if_small
from tillcast.session import checkpoint_root, written

SHARD = 1_000  # conversations below a shard's root; times as many in each further tier
TIERS = 6
IN_QUEUE = 200_000
IDS_TOGETHER = 8_192  # range of conv_ids that are joined before the digest

NODE = ["a", "b"]  # a node's key: two hashes of its turns
PARENT = ["parent_a", "parent_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples, of which it keeps ``in_memory`` at most; the others lie in sorted temporary files."""

    def __init__(self, in_memory: int = IN_QUEUE):
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        self.heads: list[tuple] = []  # the first item of each file, with the file

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.in_memory:
            file = TemporaryFile()
            for item in sorted(self.heap):
                pickle.dump(item, file)
            file.seek(0)
            self.heap = []
            self._open_next(file)

    def _open_next(self, file) -> None:
        try:
            heappush(self.heads, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_if(self, key: tuple) -> tuple | None:
        """The smallest item, if it starts with ``key``."""
        from_file = self.heads and (not self.heap or self.heads[0][0] < self.heap[0])
        if not from_file and not self.heap:
            return None
        smallest = self.heads[0][0] if from_file else self.heap[0]
        if smallest[: len(key)] != key:
            return None
        if from_file:
            _, _, file = heappop(self.heads)
            self._open_next(file)
        else:
            heappop(self.heap)
        return smallest


def _running(hashed: Column, window) -> Column:
    return F.coalesce(F.bit_xor(hashed).over(window), F.lit(0).cast("long"))


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way down the trie, a row for each node: conv_id, depth, keys of the node and its parent, chars, is_end."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = turns.select(
        "conv_id", F.lit(1).alias("part"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"), F.char_length(text).alias("chars")
    )
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).alias("part"), F.lit(None).alias("turn"), F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(0).alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("part", F.asc_nulls_first("turn"), "x", "y")
    placed = roots.union(content).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    down = Window.partitionBy("conv_id").orderBy("depth")
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    # Hashes of turns and their places add up to the key of the sequence; the root's is zero.
    turn = F.col("depth") > 0
    keyed = placed.select(
        "conv_id",
        "depth",
        "chars",
        _running(F.when(turn, F.xxhash64("depth", "x", "y")), so_far).alias("a"),
        _running(F.when(turn, F.xxhash64("y", "depth", "x")), so_far).alias("b"),
        F.lead("depth").over(down).isNull().alias("is_end"),
    )
    return keyed.select("*", F.lag("a").over(down).alias("parent_a"), F.lag("b").over(down).alias("parent_b"))


def trie_nodes(steps: DataFrame) -> DataFrame:
    """The nodes of ``paths`` with their smallest conv_id and number of conversations, their tier, their parent's, and their shard."""
    many = steps.groupBy(*NODE).agg(F.count("*").alias("n")).where(F.col("n") > SHARD)
    tier = F.lit(1)
    for power in range(1, TIERS):
        tier += F.when(F.col("n") > SHARD**power, 1).otherwise(0)
    tiered = steps.join(broadcast_if_small(many), NODE, "left").withColumn("tier", tier)
    down = Window.partitionBy("conv_id").orderBy("depth")
    shard = Window.partitionBy("conv_id", "tier").orderBy("depth")
    tiered = tiered.withColumn("parent_tier", F.lag("tier").over(down)).withColumn("shard", F.first(F.xxhash64(*NODE)).over(shard))
    # Whatever a node's conversations have in common up to there is the same in all of them.
    same = [F.min(name).alias(name) for name in ("depth", "chars", *PARENT, "tier", "parent_tier", "shard")]
    return tiered.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)


def add_up(nodes: DataFrame, in_queue: int = IN_QUEUE) -> DataFrame:
    """The nodes of whole shards with the totals of their subtrees; on entry TOTALS hold what comes from shards below."""
    names = [name for name in nodes.columns if name not in TOTALS]
    used = ["depth", *NODE, *PARENT, "tier", "parent_tier", "n_convs", "chars", *TOTALS]

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(in_queue)
        for batch in batches:
            found = []
            for depth, a, b, parent_a, parent_b, tier, parent_tier, n_convs, chars, children, leaves, saved in zip(*(batch[name].to_pylist() for name in used)):
                saved += (n_convs - 1) * chars
                while message := queue.pop_if((-depth, a, b)):
                    children += 1
                    leaves += message[3]
                    saved += message[4]
                leaves = leaves or 1
                found.append((children, leaves, saved))
                if tier == parent_tier:
                    queue.push((1 - depth, parent_a, parent_b, leaves, saved))
            totals = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), *totals], [*names, *TOTALS])

    nodes = nodes.select(*names, *TOTALS)
    return nodes.repartition("shard").sortWithinPartitions(F.desc("depth"), *NODE).mapInArrow(forward, nodes.schema)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``trie_nodes`` with n_children, n_leaves and saved_tokens, tier by tier, from the smallest subtrees up to the root."""
    done = None
    for tier in range(1, (nodes.agg(F.max("tier")).first()[0] or 1) + 1):
        here = nodes.where(F.col("tier") == tier)
        if done is None:
            here = here.select("*", *[F.lit(0).cast("long").alias(name) for name in TOTALS])
        else:
            below = done.where(F.col("parent_tier") == tier).groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
            sums = below.agg(F.count("*").alias("n_children"), *[F.sum(name).alias(name) for name in TOTALS[1:]])
            here = here.join(sums, NODE, "left").fillna(0, TOTALS)
        totals = written(add_up(here), "trie_totals")
        done = totals if done is None else done.union(totals)
    return done


def end_digests(steps: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their conv_ids, ascending and joined by commas.

    Neighbouring ids are joined first; a node's pieces then stream through the digest in order.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    pieces = steps.where("is_end").groupBy(*NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("at")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, found = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch[name].to_pylist() for name in (*NODE, "ids"))):
                if (a, b) == node:
                    running.update(b",")
                else:
                    if node:
                        found.append((*node, running.hexdigest()))
                    node, running = (a, b), sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)
            found = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, running.hexdigest())))], schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "at").mapInArrow(digest, "a long, b long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns are in order of ``turn``, null first, ties in
    a fixed order. ``conversations`` has every conv_id, also of those without turns. A null role or
    text is empty. Repeated rows are turns of their own, other columns are ignored, and without
    conversations there is no row.

    conv_id: the smallest with this beginning, which with depth names the node. parent_conv_id: the
    parent's. n_convs: conversations that begin so. n_children, n_leaves: nodes one turn longer,
    and nodes in the subtree that nothing continues. saved_tokens: over the subtree, code
    points of each node's last turn times the conversations that needn't repeat it.
    ends_sha256: digest of the conv_ids that end here.
    """
    checkpoint_root(turns.sparkSession)
    steps = written(paths(turns, conversations), "trie_paths")
    nodes = subtree_totals(written(trie_nodes(steps), "trie_nodes"))
    parents = nodes.where("n_children > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, PARENT, "left").join(end_digests(steps), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
