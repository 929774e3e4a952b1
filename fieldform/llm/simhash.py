"""Near-duplicate documents by SimHash, compared in bit-sliced form.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form one group. Candidates come from cutting the bits into
``radius + 2`` bands: two fingerprints within the radius agree in at least two bands, so every
pair of bands is a table of its own and no link can be missed.

Inside a unit of work the fingerprints stand vertically: plane ``b`` holds bit ``b`` of 64
fingerprints in each word, so a few bitwise operations update 64 distances at once. Distances are
kept in carry-save counters, and a word is abandoned once all of its distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.llm.blocks import first_of_group, name_groups, paired_blocks, whole_units
from fieldform.sources.tables import save_shared

BITS = 64
ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
BLOCK_ROWS = 2048
QUERIES_AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a whole text as an unsigned number; 0 for a text without words.

    A-Z are lower-cased. Every run of ``shingle_words`` words (repeats included, all words if there
    are fewer) votes with the bits of its XXH64; a bit is set if over half of the votes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed long with the 64 bits."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, shingle_words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": bits.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 planes of words; bit i of word w of plane b is bit b of fingerprint 64 w + i."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of all fingerprints that differ in at most ``radius`` bits."""
    planes = bit_planes(prints)
    counters = (radius + 1).bit_length()
    start = (1 << counters) - (radius + 1)  # the counter runs over at distance radius + 1
    for first in range(0, len(prints), QUERIES_AT_ONCE):
        queries = np.arange(first, min(first + QUERIES_AT_ONCE, len(prints)))
        q, w = np.meshgrid(queries, np.arange(first // BITS, planes.shape[1]), indexing="ij")
        q, w = q.ravel(), w.ravel()
        counts = [np.full(len(q), ALL_ONES if start >> k & 1 else 0, np.uint64) for k in range(counters)]
        far = np.zeros(len(q), np.uint64)
        for b in range(BITS):
            carry = planes[b][w] ^ np.where(prints[q] >> np.uint64(b) & np.uint64(1), ALL_ONES, np.uint64(0))
            for k in range(counters):
                counts[k], carry = counts[k] ^ carry, counts[k] & carry
            far |= carry
            if b % 8 == 7:
                near = far != ALL_ONES
                q, w, far, counts = q[near], w[near], far[near], [c[near] for c in counts]
        at, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = q[at], w[at] * BITS + lane
        real = (i < j) & (j < len(prints))
        yield i[real], j[real]


def _bands(radius: int) -> list[int]:
    """Masks of ``radius + 2`` bands of nearly equal width."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicate_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with ``component_id``, the smallest doc_id of the group.

    Equal fingerprints are compared once, as one. Each unit of work returns one link per
    fingerprint at most, never its pairs. A null doc_id is kept and never names a group that has
    another id.
    """
    prints = save_shared(prints, "fingerprints")
    distinct = save_shared(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    masks = [_signed(a | b) for a, b in combinations(_bands(radius), 2)]
    tables: Column = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("key"))
                               for i, m in enumerate(masks)])
    rows = distinct.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.table", "t.key")
    units = (paired_blocks(rows, ["table", "key"], "fingerprint", BLOCK_ROWS)
             .select("fingerprint", F.xxhash64("table", "key", "low", "high").alias("unit")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in whole_units(frames, "unit", BLOCK_ROWS // 2):
            signed = unit["fingerprint"].unique()
            low = first_of_group(len(signed), close_pairs(signed.view(np.uint64), radius))
            linked = low != np.arange(len(low))
            yield pd.DataFrame({"a": signed[linked], "b": signed[low[linked]]})

    links = units.repartition("unit").sortWithinPartitions("unit").mapInPandas(run, "a long, b long")
    names = name_groups(distinct.withColumnRenamed("fingerprint", "node"), links).withColumnRenamed("node", "fingerprint")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The documents with one left of each near-duplicate group: the one with the smallest doc_id.

    Documents without a doc_id stay, as they can't be told apart. Of rows equal in doc_id and text one stays;
    different texts under one doc_id stay together, so that none is lost for another's sake.
    """
    groups = near_duplicate_groups(fingerprints(documents, shingle_words), radius)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    once = documents.join(kept.hint("merge"), "doc_id", "left_semi").withColumn("_text", F.xxhash64("text"))
    once = once.dropDuplicates(["doc_id", "_text"]).drop("_text")
    return once.unionByName(documents.where("doc_id is null"))
