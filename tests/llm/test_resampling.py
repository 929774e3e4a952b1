"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fieldform.llm import importance

# Made-up texts: common and rare words, other scripts, repeated rows, no words, nulls.
TEXTS = (["The cat sat on the mat and the dog sat by the door of the old house near the river bank today"] * 3
         + [f"word{i % 7} tea Coffee{i % 3} ÉTÉ été 100% a_b x\0y " * (i % 5 + 1) for i in range(60)]
         + ["", None, "...", "one", "long word " * 400])
TARGET = ["tea and coffee in the old house", "été word1 word2", None, ""]


def _features(text, longest):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "HEAD_FEATURES", 10)  # most features are outside the head
    monkeypatch.setattr(importance, "SLICE_WORDS", 50)
    monkeypatch.setattr(importance, "MOST_COUNTED", 30)
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, weight string").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in importance.resample(documents, target, 30, "7", 500, longest).collect()}

    corpus, aim = Counter(), Counter()
    for t in TEXTS:
        corpus.update(_features(t, longest)[1])
    for t in TARGET:
        aim.update(_features(t, longest)[1])
    want, eligible = {}, []
    for i, t in enumerate(TEXTS):
        words, buckets = _features(t, longest)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 500) / ((corpus[b] + 1) * (aim.total() + 500)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(buckets), weight, score, None]
        if words >= 20:
            eligible.append((-score, i))
    for place, (_, i) in enumerate(sorted(eligible)[:30 * len(eligible) // 100], 1):
        want[i][3] = place
    assert got == {i: tuple(v) for i, v in want.items()}


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none, 10, "1").count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted(r.n_features for r in importance.resample(odd, none, 10, "1").collect()) == [0, 0, 2]
