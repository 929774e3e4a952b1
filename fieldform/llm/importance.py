"""Importance resampling: draws documents so that the draw resembles a target text.

Features are runs of one or more words, hashed into buckets by CRC-32. A document's weight is the mean
log ratio of how often the target and the corpus have its buckets. A few frequent words make up most of a
text, so their CRC states, and the buckets of the most frequent word pairs, are found once and sent to all
tasks; every other feature is hashed where it stands. Both count into the same exact totals.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.operators.order import global_row_number

# Letters and digits stay, A-Z become small, bytes of other scripts stay, all else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
HEAD_FEATURES = 20_000
MOST_COUNTED = 500_000
SLICE_WORDS = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, as UTF-8; none for null."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Head:
    """CRC-32 of frequent words and bucket of frequent word pairs. A feature outside is hashed directly, so
    what is in here changes the speed and never a result."""

    buckets: int
    longest: int = 1
    states: dict[bytes, int] = field(default_factory=dict)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def state(self, word: bytes) -> int:
        known = self.states.get(word)
        return zlib.crc32(word) if known is None else known

    def longer_runs(self, words: list[bytes]) -> Iterator[int]:
        """The bucket of every run of 2 to ``longest`` words; a run goes on from the state of its start."""
        states = list(map(self.state, words))
        for length in range(2, self.longest + 1):
            following = words[length - 1:]
            if length == 2 == self.longest:  # no longer run needs the states of pairs
                pairs = zip(words, following)
                yield from (zlib.crc32(b" " + pair[1], state) % self.buckets if (known := self.pairs.get(pair)) is None else known
                            for pair, state in zip(pairs, states))
            else:
                states = [zlib.crc32(b" " + word, state) for state, word in zip(states, following)]
                yield from (state % self.buckets for state in states)

    def count(self, words: list[bytes]) -> np.ndarray:
        """How many features of consecutive words fall into each bucket."""
        total = np.zeros(self.buckets, np.int64)
        for at in range(0, len(words), SLICE_WORDS):
            part = words[at:at + SLICE_WORDS]
            for word, n in Counter(part).items():
                total[self.state(word) % self.buckets] += n
            if self.longest > 1:
                ahead = words[at + SLICE_WORDS:at + SLICE_WORDS + self.longest - 1]
                for runs, sign in ((part + ahead, 1), (ahead, -1)):  # runs within the words ahead belong to the next part
                    total += sign * np.bincount(np.fromiter(self.longer_runs(runs), np.int64), minlength=self.buckets)
        return total


class WordGains(dict):
    """The gain of a word's bucket: looked up for frequent words, hashed for all others."""

    def __init__(self, gains: list[int], head: Head):
        super().__init__((word, gains[state % head.buckets]) for word, state in head.states.items())
        self.gains = gains

    def __missing__(self, word: bytes) -> int:
        return self.gains[zlib.crc32(word) % len(self.gains)]


def frequent_features(texts: DataFrame, buckets: int, longest: int = 1) -> Head:
    """The head: words and word pairs that are most frequent over all ``texts``.

    Each task counts all its texts in bounded memory (now and then only the more frequent half stays) and
    hands on its ``HEAD_FEATURES`` most frequent words and pairs.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: list[Counter] = [Counter() for _ in range(2 if longest == 2 else 1)]
        for frame in frames:
            for words in map(words_of, frame["text"]):
                counts[0].update(words)
                if longest == 2:
                    counts[1].update(zip(words, words[1:]))
                for i, counted in enumerate(counts):
                    if len(counted) > MOST_COUNTED:
                        counts[i] = Counter(dict(counted.most_common(MOST_COUNTED // 2)))
        found = [((key if i else (key, None)), n) for i, counted in enumerate(counts)
                 for key, n in heapq.nlargest(HEAD_FEATURES, counted.items(), key=lambda kn: (kn[1], kn[0]))]
        yield pd.DataFrame({"word": pd.Series([key[0] for key, _ in found], dtype=object),
                            "following": pd.Series([key[1] for key, _ in found], dtype=object),
                            "n": pd.Series([n for _, n in found], dtype="int64")})

    counted = texts.select("text").mapInPandas(count, "word binary, following binary, n long")
    totals = counted.groupBy("word", "following").agg(F.sum("n").alias("n"))
    most = lambda rows: rows.orderBy(F.desc("n"), "word", "following").limit(HEAD_FEATURES).collect()
    head = Head(buckets, longest)
    head.states = {bytes(r.word): zlib.crc32(r.word) for r in most(totals.where("following IS NULL"))}
    if longest == 2:
        head.pairs = {(bytes(r.word), bytes(r.following)): zlib.crc32(r.word + b" " + r.following) % buckets
                      for r in most(totals.where("following IS NOT NULL"))}
    return head


def bucket_totals(texts: DataFrame, head: Head) -> list[int]:
    """Exact number of features per bucket over all ``texts``; each task hands on one row per bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(head.buckets, np.int64)
        for frame in frames:
            pending: list[bytes] = []
            for words in map(words_of, frame["text"]):
                if head.longest > 1:
                    total += head.count(words)
                    continue
                pending += words  # single words can be counted across texts
                if len(pending) > SLICE_WORDS:
                    total += head.count(pending)
                    pending = []
            total += head.count(pending)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    totals = [0] * head.buckets
    for row in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    buckets, all_corpus, all_target = len(corpus), sum(corpus), sum(target)
    return [math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus, target)]


def weigh(documents: DataFrame, gains: list[int], head: Head) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the mean gain of a document's features, rounded
    down; 0 without any. A null text has no words."""
    table = np.array(gains, np.int64)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_gain = WordGains(gains, head)
        for frame in frames:
            rows = []
            for words in map(words_of, frame["text"]):
                n = sum(max(0, len(words) - length + 1) for length in range(1, head.longest + 1))
                if head.longest == 1:
                    total = sum(map(word_gain.__getitem__, words))
                else:
                    total = int(head.count(words) @ table)
                rows.append((len(words), n, total // n if n else 0))
            found = np.array(rows, np.int64).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n_words": found[:, 0], "n_features": found[:, 1],
                                "weight": found[:, 2]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, n_words long, n_features long, weight long")


def seeded_noise(seed: str) -> Column:
    """1000 times a Gumbel variate that seed and ``doc_id`` decide, rounded down. Added to a log weight, its
    highest sums are a sample without replacement in proportion to the weights."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.ln(-F.ln((bits.cast("double") + 0.5) / 4294967296.0)))


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: str, buckets: int = 10_000, longest: int = 1,
             least_words: int = 20) -> DataFrame:
    """Every document's features, weight and score, and its ``rank`` among those drawn.

    Drawn are ``percent`` in a hundred (rounded down) of the documents with at least ``least_words`` words,
    highest score first, ties by ``doc_id``; ``rank`` is null for all others. Both tables need a ``text``;
    other columns are ignored. Empty tables give an empty result.
    """
    head = frequent_features(documents, buckets, longest)
    gains = bucket_gains(bucket_totals(documents, head), bucket_totals(target, head))
    scored = weigh(documents, gains, head).withColumn("score", F.col("weight") + seeded_noise(seed))
    scored = scored.withColumn("eligible", F.col("n_words") >= least_words)
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    placed = global_row_number(scored, order, "place")
    drawn = placed.where("eligible").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
