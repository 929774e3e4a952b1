"""Connected components on long chains, hubs and random graphs."""

import random

from fieldform.operators.components import connected_components
from fieldform.operators.respondents import connected_groups


def _components(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_chain_hub_and_random_links(spark):
    rng = random.Random(5)
    chain = list(range(1000))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(5000, x) for x in range(2000, 3000)]
    pairs += [(rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(600)] + [(9000, 9000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {node: low for node, low in _components(pairs).items() if node != low}


def test_chain_of_a_thousand_uploads_and_a_shared_key(spark):
    rows = [(f"c{i:04}", f"k{i + j}") for i in range(1000) for j in (0, 1)]
    rows += [(f"d{i:04}", "hub") for i in range(1500)] + [("e", "alone")]
    got = {r.cce_id: r.group_id for r in connected_groups(spark.createDataFrame(rows, "cce_id string, key string")).collect()}
    assert len(got) == 2501
    assert {got[f"c{i:04}"] for i in range(1000)} == {"c0000"}
    assert {got[f"d{i:04}"] for i in range(1500)} == {"d0000"}
    assert got["e"] == "e"
