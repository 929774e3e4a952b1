"""Prefix trie of conversations: what many conversations begin with, and what sharing it would save.

Sorted by their turns, conversations that share a beginning stand side by side. Every batch of sorted
conversations is one shard of the trie, held as a double array: the child of state ``s`` under turn id ``c``
is at ``BASE[s] + c``, and ``CHECK`` there names ``s``. Only nodes on the path to a shard's first or last
conversation can also lie in another shard; these few are merged over all shards afterwards. A beginning
shared by any number of conversations so spreads over many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

SEARCHED_SLOTS = 4096
NODES = ("conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved long, size long, ends string, "
         "parent_conv_id long, parent_key binary, key binary, shard long, side int")


class DoubleArray:
    """A trie over small integers, grown level by level from the root, which is state 0."""

    def __init__(self, slots: int):
        self.base = np.zeros(slots + SEARCHED_SLOTS, np.int64)
        self.check = np.full(slots + SEARCHED_SLOTS, -2, np.int64)  # -2: free
        self.check[0] = -1
        self.end, self.low = 1, 1  # all slots from ``end`` on are free, none before ``low`` is

    def _reserve(self, end: int) -> None:
        if end + SEARCHED_SLOTS > len(self.check):
            more = max(len(self.check), end + SEARCHED_SLOTS - len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -2, np.int64)])

    def _place(self, parent: int, codes: np.ndarray) -> None:
        """Puts several children where all their slots are free, in a gap near the end if there is one."""
        apart = codes - codes.min()
        span, first = int(apart.max()) + 1, self.end
        start = max(self.low, self.end - SEARCHED_SLOTS)
        self._reserve(self.end + span)
        if len(apart) <= 16 and start < self.end:
            fits = np.logical_and.reduce([self.check[start + a:self.end + a] == -2 for a in apart.tolist()])
            if fits.any():
                first = start + int(fits.argmax())
        self.base[parent] = first - codes.min()
        self.check[first + apart] = parent
        self.end = max(self.end, first + span)

    def grow(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Adds one child per (parent, code), equal parents side by side and no pair twice; gives their states."""
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        counts = np.diff(np.r_[starts, len(parents)])
        for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
            self._place(parents[start], codes[start:start + count])
        only = starts[counts == 1]  # an only child fits anywhere: fill the gaps, then go on at the end
        gaps = self.low + np.flatnonzero(self.check[self.low:self.end] == -2)[:len(only)]
        self._reserve(self.end + len(only))
        slots = np.r_[gaps, np.arange(self.end, self.end + len(only) - len(gaps))].astype(np.int64)
        if len(only):
            self.base[parents[only]] = slots - codes[only]
            self.check[slots] = parents[only]
            self.low, self.end = int(slots[len(gaps) - 1]) + 1 if len(gaps) else self.low, self.end + len(only) - len(gaps)
            if len(gaps) < len(only):
                self.low = self.end
        return self.step(parents, codes)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``states`` under ``codes``, which must exist."""
        found = self.base[states] + codes
        if (self.check[found] != states).any():
            raise ValueError("no such child")
        return found


def _turn_ids(a: np.ndarray, b: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dense ids of the turns, numbered as they first occur in ``order``, so that siblings have close ids."""
    second, b_ids = np.unique(b, return_inverse=True)
    _, pairs = np.unique(np.unique(a, return_inverse=True)[1] * len(second) + b_ids, return_inverse=True)
    _, first = np.unique(pairs[order], return_index=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    return rank[pairs]


def _path_keys(turns: bytes, depth: int) -> list[bytes]:
    """A 128-bit name for each of the first beginnings (0 to ``depth`` turns) of a conversation."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for at in range(0, 16 * depth, 16):
        running.update(turns[at:at + 16])
        keys.append(running.digest())
    return keys


def shard_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The trie nodes of one shard: distinct conversations sorted by ``turns``, each with its smallest
    ``conv_id``, number of ``copies`` and digest of ``ends``.

    Nodes on the path to the first or last conversation have a ``key`` and leave themselves out of their sums.
    """
    conv, copies = (batch.column(name).to_numpy() for name in ("conv_id", "copies"))
    turns = batch.column("turns")
    lengths = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    a, b, size = (c.to_numpy(zero_copy_only=False) for c in turns.flatten().flatten())
    by_level = np.lexsort((np.repeat(np.arange(len(conv)), lengths), np.arange(len(a)) - np.repeat(starts, lengths)))
    codes = _turn_ids(a, b, by_level) if len(a) else a

    trie, levels = DoubleArray(len(a) + 1), []
    rows, states = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    for depth in range(int(lengths.max())):
        going = lengths[rows] > depth
        rows, states = rows[going], states[going]
        code = codes[starts[rows] + depth]
        new = np.r_[True, (states[1:] != states[:-1]) | (code[1:] != code[:-1])]
        levels.append(trie.grow(states[new], code[new]))
        states = trie.step(states, code)

    slots = trie.end
    n_convs, n_children, n_leaves, saved, width, depths = (np.zeros(slots, np.int64) for _ in range(6))
    first, end_row, side = np.full(slots, np.iinfo(np.int64).max), np.full(slots, -1), np.full(slots, -1)
    rows, states = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    for depth in range(len(levels) + 1):  # walk all conversations through the trie
        np.add.at(n_convs, states, copies[rows])
        np.minimum.at(first, states, conv[rows])
        depths[states] = depth
        end_row[states[lengths[rows] == depth]] = rows[lengths[rows] == depth]
        for mark, row in ((1, 0), (2, len(conv) - 1)):
            here = states[rows == row]
            side[here] = np.where(side[here] < 0, mark, 0)
        going = lengths[rows] > depth
        rows, states = rows[going], states[going]
        if len(rows):
            states = trie.step(states, codes[starts[rows] + depth])
            width[states] = size[starts[rows] + depth]
    for level in reversed(levels):  # hand sums up to the parents
        own = level[side[level] < 0]
        n_leaves[own] += n_children[own] == 0
        saved[own] += (n_convs[own] - 1) * width[own]
        for sums, values in ((n_children, np.ones(len(own), np.int64)), (n_leaves, n_leaves[own]), (saved, saved[own])):
            np.add.at(sums, trie.check[own], values)

    nodes = np.concatenate([[0], *levels]).astype(np.int64)
    packed = np.stack([a, b], axis=1).astype("<i8").tobytes() if len(a) else b""
    keys: dict[int, bytes] = {}
    for row in (0, len(conv) - 1):
        state, path = 0, _path_keys(packed[16 * starts[row]:16 * (starts[row] + lengths[row])], int(lengths[row]))
        keys[0] = path[0]
        for depth in range(lengths[row]):
            state = int(trie.base[state] + codes[starts[row] + depth])
            keys[state] = path[depth + 1]
    parents = trie.check[nodes]
    inner = (parents >= 0) & (side[parents] < 0)
    ends = batch.column("ends").to_pylist()
    columns = [first[nodes], depths[nodes].astype(np.int32), n_convs[nodes], n_children[nodes], n_leaves[nodes], saved[nodes], width[nodes],
               [ends[r] if r >= 0 else None for r in end_row[nodes].tolist()], pa.array(first[parents], mask=~inner),
               pa.array([keys.get(p) for p in parents.tolist()], pa.binary()), pa.array([keys.get(s) for s in nodes.tolist()], pa.binary()),
               np.full(len(nodes), conv[0]), side[nodes].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns],
                                      [field.split()[0] for field in NODES.split(", ")])


def _digest_ends(conversations: DataFrame) -> DataFrame:
    """Per distinct conversation its smallest ``conv_id``, ``copies``, and the SHA-256 ``ends`` of all ids in order.

    Ids are joined into pieces where they lie after a range sort, so copies without number spread over many
    tasks; one task then only reads the pieces in order.
    """
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(*key, [r[2] for r in rows]) for key, rows in groupby(frame.itertuples(index=False, name=None), key=lambda r: r[:2])]
            yield pd.DataFrame([(k1, k2, ids[0], len(ids), ",".join(map(str, ids))) for k1, k2, ids in found],
                               columns=["k1", "k2", "conv_id", "copies", "ids"])

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, first, copies, running = None, 0, 0, None
        for frame in frames:
            done = []
            for k1, k2, conv_id, n, ids in frame.itertuples(index=False, name=None):
                if (k1, k2) != now:
                    if running:
                        done.append((first, copies, running.hexdigest()))
                    now, first, copies, running = (k1, k2), conv_id, n, hashlib.sha256(ids.encode())
                else:
                    copies += n
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "copies", "ends"])
        if running:
            yield pd.DataFrame([(first, copies, running.hexdigest())], columns=["conv_id", "copies", "ends"])

    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = conversations.select(F.xxhash64("turns").alias("k1"), F.xxhash64(F.lit(1), "turns").alias("k2"), "conv_id")
    pieces = ids.repartitionByRange(n, "k1", "k2", "conv_id").sortWithinPartitions("k1", "k2", "conv_id").mapInPandas(
        join, "k1 long, k2 long, conv_id long, copies long, ids string")
    return pieces.repartition(n, "k1", "k2").sortWithinPartitions("k1", "k2", "conv_id").mapInPandas(
        digest, "conv_id long, copies long, ends string")


def _merge_paths(paths: DataFrame) -> DataFrame:
    """One row per node that lies on the outer paths of shards, with sums over all shards."""
    merged = paths.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.first("size").alias("size"),
        F.max("ends").alias("ends"), F.min("shard").alias("owner"))
    below = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = save_shared(merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))),
                         "merged-paths")
    # a merged node counts itself in one of its shards; sums then run up the paths of each shard
    own = F.col("shard") == F.col("owner")
    counted = paths.select("key", "shard", "side", "depth", "n_leaves", "saved").join(
        merged.select("key", "owner", "n_convs", "size", "n_children"), "key").select(
        "key", "shard", "side", "depth", (F.col("n_leaves") + F.when(own & (F.col("n_children") == 0), 1).otherwise(0)).alias("n_leaves"),
        (F.col("saved") + F.when(own, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).alias("saved"))
    up = [Window.partitionBy(*group).orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
          for group in (["shard"], ["shard", "side"])]
    subtree = lambda c: F.when(F.col("side") == 0, F.sum(c).over(up[0])).otherwise(F.sum(c).over(up[1])).alias(c)
    sums = counted.select("key", subtree("n_leaves"), subtree("saved")).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return merged.drop("more", "owner", "size").join(sums, "key")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, as the nodes of their trie.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``; a null role or text is empty. A row
    without a position is no turn, but its conversation exists, if need be without turns. Rows without a
    ``conv_id`` are left out, other columns ignored; turns of equal position are ordered by content. A node is
    named by ``conv_id``, the smallest of its conversations, and ``depth``, its number of turns. ``saved_tokens``
    counts code points. The turns of one conversation, 20 bytes each, must fit a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("position", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.char_length(text).cast("long").alias("size"))
    listed = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), turn))).alias("turns"))
    conversations = save_shared(listed.select(F.col("conv_id").cast("long"), F.transform(
        "turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns")), "conversations")

    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = save_shared(conversations.join(_digest_ends(conversations), "conv_id"), "distinct-conversations")
    nodes = save_shared(distinct.repartitionByRange(n, "turns").sortWithinPartitions("turns").mapInArrow(
        lambda batches: (shard_nodes(batch) for batch in batches if batch.num_rows), NODES), "nodes")

    merged = save_shared(_merge_paths(nodes.where("key IS NOT NULL")), "merged-nodes")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    inner = nodes.where("key IS NULL AND parent_key IS NULL").select(shown)
    hanging = nodes.where("key IS NULL AND parent_key IS NOT NULL").drop("parent_conv_id").join(above, "parent_key")
    outer = merged.join(above, "parent_key", "left")
    found = inner.unionByName(hanging.withColumnRenamed("_above", "parent_conv_id").select(shown)).unionByName(
        outer.withColumnRenamed("_above", "parent_conv_id").select(shown))
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
