"""The prefix trie of conversations against plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fieldform.llm.turn_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, position int, role string, text string, depth string"


def _brute(rows):
    convs = defaultdict(list)
    for conv, position, role, text, _ in rows:
        if conv is not None:
            convs[conv] += [(position, role or "", text or "")] if position is not None else []
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        path = tuple(t[1:] for t in sorted(turns))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, found = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        n = len(members[path])
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((n - 1) * len(path[-1][1]) if path else 0)
        ids = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        found.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, n, len(children[path]), leaves[path], saved[path], ids))
    return found


@pytest.mark.parametrize("shard_rows", [1, 4, 10_000])
def test_nodes_equal_plain_prefixes(spark, shard_rows):
    """The turns are made up: few texts, so many beginnings are shared; one conversation is long, one has copies."""
    rng = random.Random(shard_rows)
    rows = [(c, p, rng.choice(["user", "bot", None]), rng.choice(["yes", "no", "é\U0001F600", "", None]), "own")
            for c in range(150) for p in range(rng.randint(0, 5))]
    rows += [(c, None, None, None, "own") for c in range(160)] + [(None, 0, "user", "lost", "own")]
    rows += [(200, p, "user", f"turn {p % 9}", "own") for p in range(300)]
    rows += [(c, p, "user", "same", "own") for c in range(300, 360) for p in range(3)]
    rows += [(400, 0, "user", "tie b", "own"), (400, 0, "user", "tie a", "own"), (400, 0, "user", "tie a", "own")]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(shard_rows))
    try:
        got = [tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert set(got) == _brute(rows) and len(got) == len(set(got))


def test_no_conversations_no_nodes(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_finds_every_child():
    rng = np.random.default_rng(5)
    trie, parents, want = DoubleArray(4), np.array([0]), {}
    for _ in range(6):
        pairs = [(p, c) for p in parents.tolist() for c in sorted(set(rng.integers(0, 400, rng.integers(0, 9)).tolist()))]
        if not pairs:
            break
        above, codes = (np.array(x) for x in zip(*pairs))
        want |= dict(zip(pairs, trie.grow(above, codes).tolist()))
        parents = np.array([want[p] for p in pairs])[:300]
    assert len(set(want.values())) == len(want) and len(want) > 500
    above, codes = (np.array(x) for x in zip(*want))
    assert trie.step(above, codes).tolist() == list(want.values())
    with pytest.raises(ValueError):
        trie.step(np.array([0]), np.array([401]))
