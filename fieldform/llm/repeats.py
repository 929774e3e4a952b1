"""Removing passages that an earlier text already has, by a depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix matter, so equal neighbours in the sorted order are
exactly the repeated windows of that length. Sorting every suffix of a corpus would move many times
its size. So the first pass sorts one suffix out of about thirty: each window picks the position in it
whose next bytes have the smallest hash, and equal windows pick the same position. Neighbouring
windows with one pick form a run. The digits of the sort are the picked bytes and then the run's
whole content:

* runs of equal content: all windows of the later ones are repeated;
* runs that share only the picked bytes: their windows are sorted one by one in the second pass;
* runs with a pick of their own hold no repeated window and are dropped at once.

Both sorts are range shuffles that end in the position, so a passage in a third of all texts is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

PICKED_BYTES = 48
STEP = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
RUN = "first long, second long, doc_id long, tag int, start long, stop long"


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of many substrings of one byte string, from running sums."""

    def __init__(self, most: int):
        self.up, self.down = _powers(BASE, most), _powers(INVERSE, most)

    def read(self, data: np.ndarray) -> None:
        self.sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * self.up[:len(data)])]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stop] - self.sums[start]) * self.down[start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each window of ``width``; the first one of equals.

    The low bits of a value make room for its position, so one sliding minimum finds both.
    """
    bits = np.uint64((1 << len(values).bit_length()) - 1)
    low, reach = values & ~bits | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    return (low & bits).astype(np.int64)


def _rows(parts: list[tuple]) -> Iterator[pd.DataFrame]:
    """One frame of :data:`RUN` rows from parts of (doc_id, tag, first, second, start, stop)."""
    if parts:
        doc_ids, tags, first, second, start, stop = zip(*parts)
        sizes = [len(x) for x in start]
        yield pd.DataFrame({
            "first": np.concatenate(first).view(np.int64), "second": np.concatenate(second).view(np.int64),
            "doc_id": pd.Series(doc_ids, dtype="Int64").repeat(sizes).array, "tag": np.repeat(tags, sizes),
            "start": np.concatenate(start), "stop": np.concatenate(stop)})


def runs_of(text: bytes, length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """(picked hash, content hash, first window, last window + 1) of all runs, in pieces of a long text."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, STEP):
        part = data[at:at + STEP + length - 1]
        hasher.read(part)
        begins = np.arange(len(part) - PICKED_BYTES + 1)
        picks = hasher.of(begins, begins + PICKED_BYTES)
        picked = _smallest(picks, length - PICKED_BYTES + 1)
        start = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
        stop = np.r_[start[1:], len(picked)]
        pick = picked[start]
        content = hasher.of(start, stop + length - 1) + _mix(((pick - start) * 4096 + stop - start).astype(np.uint64))
        yield picks[pick], content, start + at, stop + at


def sorted_neighbours(rows: DataFrame) -> DataFrame:
    """Sorts :data:`RUN` rows and keeps those that share ``first`` with another one.

    ``later`` tells that an earlier row (smaller doc_id, null last, then tag and start) has the same
    ``first`` and ``second``. What the last row of one range and the first of the next share is
    settled from two rows per range.
    """
    order = [F.col("first"), F.col("second"), F.col("doc_id").asc_nulls_last(), F.col("tag"), F.col("start")]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        before, held = None, None  # the last row's keys; that row itself, until its next one is known
        for frame in frames:
            if not len(frame):
                continue
            first, second = frame["first"].to_numpy(), frame["second"].to_numpy()
            as_before = np.r_[before is not None and first[0] == before[0], first[1:] == first[:-1]]
            later = as_before & np.r_[before is not None and second[0] == before[1], second[1:] == second[:-1]]
            frame = frame.assign(later=later, shared=as_before | np.r_[as_before[1:], False], range=number, edge=0)
            if held is None:
                frame.loc[frame.index[0], "edge"] = 1
            else:
                held["shared"] |= as_before[0]
                yield held[held["shared"] | (held["edge"] > 0)]
            before = first[-1], second[-1]
            held = frame.iloc[-1:].copy()
            frame = frame.iloc[:-1]
            yield frame[frame["shared"] | (frame["edge"] > 0)]
        if held is not None:
            held["edge"] += 2
            yield held

    ranged = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    found = save_shared(ranged.mapInPandas(run, RUN + ", later boolean, shared boolean, range int, edge int"), "neighbours")
    edges = [r.asDict() for r in found.where("edge > 0").orderBy("range", "edge").collect()]
    for a, b in zip(edges, edges[1:]):
        if a["range"] != b["range"] and a["first"] == b["first"]:
            a["shared"] = b["shared"] = True
            b["later"] = a["second"] == b["second"]
    settled = rows.sparkSession.createDataFrame(edges, found.schema)
    return found.where("edge = 0").unionByName(settled).where("shared").drop("shared", "range", "edge")


def _gathered(spans: DataFrame) -> DataFrame:
    """One row per document with its spans as arrays; a span packs its start and its size."""
    packed = F.shiftleft("start", 20) + (F.col("stop") - F.col("start"))
    return spans.groupBy("doc_id", "tag").agg(F.collect_list(packed).alias("spans"))


def _unpack(spans: object) -> tuple[np.ndarray, np.ndarray]:
    packed = np.asarray(spans if spans is not None else [], np.int64)
    return packed >> 20, (packed >> 20) + (packed & 0xFFFFF)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    spans = spans.withColumnRenamed("doc_id", "_id").withColumnRenamed("tag", "_tag")
    return texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), how).select(
        "doc_id", "tag", "text", "spans")


def find_repeats(documents: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The documents with a ``tag`` of their text, and (doc_id, tag, spans) of all repeated windows."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tag", F.hash("text"))

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(STEP + length)
        for frame in frames:
            parts = []
            for doc_id, tag, text in zip(frame["doc_id"], frame["tag"], frame["text"]):
                parts += [(doc_id, tag, *run) for run in runs_of(text.encode(), length, hasher)]
            yield from _rows(parts)

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(STEP + 2 * length)
        for frame in frames:
            parts = []
            for doc_id, tag, text, spans in zip(frame["doc_id"], frame["tag"], frame["text"], frame["spans"]):
                data = np.frombuffer(text.encode(), np.uint8)
                start, stop = _unpack(spans)
                at = np.repeat(start - np.r_[0, np.cumsum(stop - start)[:-1]], stop - start) + np.arange((stop - start).sum())
                for piece in np.unique(at // STEP):
                    own = at[at // STEP == piece]
                    hasher.read(data[piece * STEP:(piece + 1) * STEP + length])
                    hashed = hasher.of(own - piece * STEP, own - piece * STEP + length)
                    parts.append((doc_id, tag, hashed, np.zeros_like(hashed), own, own + 1))
            yield from _rows(parts)

    # rows equal in doc_id and text are one document; each gets that document's result
    near = sorted_neighbours(texts.select("doc_id", "tag", "text").mapInPandas(runs, RUN))
    near = save_shared(near.dropDuplicates(["doc_id", "tag", "start", "stop"]), "runs")
    # a run needs a closer look only if another content has the same picked bytes
    contents = near.where("not later")
    varied = save_shared(contents.groupBy("first").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1").select("first"), "varied")
    doubtful = _gathered(contents.join(varied, "first", "left_semi"))
    unsure = _with_spans(texts, save_shared(doubtful, "unsure"), "inner")
    single = sorted_neighbours(unsure.mapInPandas(windows, RUN)).where("later")
    covered = near.where("later").select("doc_id", "tag", "start", "stop").unionByName(
        single.select("doc_id", "tag", "start", "stop"))
    return texts, save_shared(_gathered(covered), "covered")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that starts earlier in the corpus.

    Earlier means a smaller doc_id (null last), or an earlier start in the same document. Strings never
    cross documents and are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes). A null text is empty.
    """
    texts, spans = find_repeats(documents, length)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, packed in zip(frame["doc_id"], frame["text"], frame["spans"]):
                data = text.encode()
                start, stop = _unpack(packed)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, stop + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(data), int(gone.sum()), runs, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return _with_spans(texts, spans, "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
