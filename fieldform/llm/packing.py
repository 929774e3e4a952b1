"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; only their first piece may be short. Pieces above a third
of a sequence fit at most twice into one, so the largest is matched with the largest partner that
fits. Smaller pieces then go, longest first, where they leave the smallest gap.

Pieces of one length are interchangeable. So the packing is planned on the counts per length, which
are bounded by the sequence length at any corpus size, and each piece finds its place by its
number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.llm.sharding import number_slots
from fieldform.llm.tokens import Encoder, added_tokens
from fieldform.sources.tables import save_shared

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_WITH_IDS = PIECES + ", ids array<int>"
BATCH_TOKENS = 1_000_000


def _batch(rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
    """Rows of pieces as an Arrow batch, with the packed ``ids`` of each if there are any."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    columns = [pa.array(values, type_) for values, type_ in zip(zip(*rows) if rows else [()] * 5, types)]
    if ids:
        ends = np.cumsum([0] + [len(part) // 4 for part in ids])
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)


def tokenize(documents: DataFrame, ranks_path: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: its token ids and a final ``end_id``, cut to ``capacity``.

    A null text is empty, so it has the final id alone. ``ranks_path`` is the vocabulary's rank file,
    with the tokenizer file beside it; both are read once, where this is called, and what is needed is
    sent along with the tasks (some hundred kB). Pieces leave a task every ``BATCH_TOKENS`` tokens.
    """
    with open(ranks_path) as file:
        ranks = file.read()
    added = added_tokens(ranks_path)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, added)
        for batch in batches:
            rows, kept, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.ids(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part)))
                    if keep_ids:
                        kept.append(part)
                    held += b - a
                    if held >= BATCH_TOKENS:
                        yield _batch(rows, kept)
                        rows, kept, held = [], [], 0
            if rows:
                yield _batch(rows, kept)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES_WITH_IDS if keep_ids else PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How to pack ``counts`` pieces per length: (number of sequences, the lengths in each)."""
    left = dict(counts)
    open_by_gap: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in (n for n in large if n <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                left[length] -= pairs
                left[partner] -= pairs
                open_by_gap[capacity - length - partner].append((pairs, (length, partner)))
        if left[length]:
            open_by_gap[capacity - length].append((left[length], (length,)))
            left[length] = 0
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        for gap in range(length, capacity + 1):
            fits = gap // length
            classes = open_by_gap[gap] if gap < capacity else [(-(-todo // fits), ())]
            while classes and todo:
                sequences, inside = classes.pop()
                full = min(sequences, todo // fits)
                rest = todo - full * fits if full < sequences else 0
                todo -= full * fits + rest
                if full:
                    open_by_gap[gap - fits * length].append((full, inside + (length,) * fits))
                if rest:
                    open_by_gap[gap - rest * length].append((1, inside + (length,) * rest))
                if (untouched := sequences - full - (rest > 0)) and inside:
                    classes.append((untouched, inside))
    return [c for classes in open_by_gap for c in classes]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (gapless from 0) to pieces with a ``length`` up to ``capacity``.

    The counts per length are the only thing the driver sees: at most ``capacity`` numbers. Pieces are sorted
    without their token ids, which then join their places.
    """
    columns = pieces.columns
    pieces = save_shared(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for sequences, inside in plan_sequences(counts, capacity):
        offset = 0
        for length in inside:
            places.append((length, taken[length], taken[length] + sequences, sequence - taken[length], offset))
            taken[length] += sequences
            offset += length
        sequence += sequences
    plan = pieces.sparkSession.createDataFrame(places, "_length long, _from long, _to long, _shift long, offset long")
    order = [c for c in ("doc_id", "piece") if c in columns]
    numbered = number_slots(pieces.drop("ids"), "length", order)
    here = (F.col("length") == F.col("_length")) & (F.col("slot") >= F.col("_from")) & (F.col("slot") < F.col("_to"))
    placed = numbered.join(F.broadcast(plan), here).withColumn("sequence_id", F.col("slot") + F.col("_shift"))
    if "ids" in columns:
        placed = placed.join(pieces.select("_piece", "ids"), "_piece")
    return placed.select(*columns, "sequence_id", "offset")
