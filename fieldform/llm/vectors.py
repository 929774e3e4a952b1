"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors by their projection on random directions until its leaves are small, or
too dense for a split to keep similar vectors together. Vectors close to a split go to both sides,
and several trees are grown, so two similar vectors almost surely share a leaf somewhere. Inside a
leaf all pairs are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.llm.blocks import first_of_group, name_groups, paired_blocks
from fieldform.sources.tables import save_shared

TREES = 6
SAMPLE_ROWS = 10_000
LEAF_ROWS = 400
DIRECTIONS = 4
MOST_PAIRS = 0.8
BLOCK_ROWS = 1500


def grow_tree(sample: np.ndarray, leaf_points: float, reach: float, rng: np.random.Generator) -> tuple | None:
    """Nested (direction, low, high, left, right): up to ``high`` goes left, from ``low`` on right.

    The range between both is as wide as the projections of two linked vectors typically differ,
    where ``reach`` is the largest distance of linked vectors. It lies where the sides have the fewest
    pairs left, so a dense group is passed by. A branch ends at ``leaf_points`` of the sample, or where
    no direction saves enough: what is left there is too dense to be split without losing links.
    """
    if len(sample) <= max(leaf_points, 20):
        return None
    best = (MOST_PAIRS,)
    for direction in rng.standard_normal((DIRECTIONS, sample.shape[1])).astype(np.float32):
        at = np.sort(sample @ direction)
        middle = np.quantile(at, np.linspace(0.25, 0.75, 21))
        left = np.searchsorted(at, middle + reach / 2, "right") / len(at)
        right = 1 - np.searchsorted(at, middle - reach / 2) / len(at)
        i = np.argmin(left ** 2 + right ** 2)
        best = min(best, (left[i] ** 2 + right[i] ** 2, middle[i] - reach / 2, middle[i] + reach / 2, direction), key=lambda x: x[0])
    if len(best) == 1:
        return None
    _, low, high, direction = best
    at = sample @ direction
    return (direction, low, high, grow_tree(sample[at <= high], leaf_points, reach, rng),
            grow_tree(sample[at >= low], leaf_points, reach, rng))


def leaves_of(tree: tuple | None, vectors: np.ndarray, rows: np.ndarray, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, rows in it) for all leaves that hold some of ``rows``."""
    if tree is None or not len(rows):
        yield leaf, rows
        return
    direction, low, high, left, right = tree
    at = vectors[rows] @ direction
    yield from leaves_of(left, vectors, rows[at <= high], 2 * leaf)
    yield from leaves_of(right, vectors, rows[at >= low], 2 * leaf + 1)


def _unit(embeddings: pd.Series, width: int) -> np.ndarray:
    """Unit vectors in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(embeddings), width))
    for i, e in enumerate(embeddings):
        out[i, :len(e)] = e
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def link_similar(embeddings: DataFrame, threshold: float, seed: int = 1) -> DataFrame:
    """Links of vectors with equal labels and a cosine of at least ``threshold``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns each row's ``vec_id`` with
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable, its own
    included) and ``kept`` (it is that id). A null label, and a vector that is null, empty, all zero
    or has a null or non-finite part, links with nothing. Vectors of different length never link.

    Equal vectors are compared once, as one with a count. A pair counts in the first leaf that it
    shares, and a leaf returns sums and one link per vector, never its pairs. The trees are grown
    on a sample of at most ``SAMPLE_ROWS`` vectors; every vector is then placed in them. A leaf that
    is still large is compared in blocks.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    rows = save_shared(vectors.select("vec_id", "node"), "vectors")
    distinct = save_shared(vectors.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding")), "distinct")
    total, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    sample = distinct.orderBy(F.xxhash64("node", F.lit(seed))).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    rng = np.random.default_rng(seed)
    points = _unit(sample, width or 1).astype(np.float32)
    reach = np.sqrt(max(0.0, 2 - 2 * threshold))
    trees = [grow_tree(points, LEAF_ROWS * len(points) / max(total, 1), reach, rng) for _ in range(TREES)]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            flat = _unit(frame["embedding"], width).astype(np.float32)
            found = [(np.full(len(rows), (leaf << 5) + t), rows) for t, tree in enumerate(trees)
                     for leaf, rows in leaves_of(tree, flat, np.arange(len(frame)))]
            leaf, row = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(row, kind="stable")
            leaves = np.split(leaf[order], np.flatnonzero(np.diff(row[order])) + 1)
            yield frame.assign(leaves=[np.sort(x) for x in leaves])

    placed = distinct.select("node", "copies", "label", "embedding").mapInPandas(
        place, "node long, copies long, label int, embedding array<float>, leaves array<long>")
    placed = placed.withColumn("width", F.size("embedding")).withColumn("leaf", F.explode("leaves"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(frame["embedding"], len(frame["embedding"].iloc[0]))
        here, own = frame["leaf"].iloc[0], frame["own"].to_numpy()
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if frame["low"].iloc[0] != frame["high"].iloc[0]:
            linked &= own[:, None] != own[None, :]
        sizes = [int(np.searchsorted(x, here)) for x in frame["leaves"]]
        earlier, column = np.unique(np.concatenate([x[:n] for x, n in zip(frame["leaves"], sizes)]), return_inverse=True)
        shared = np.zeros((len(frame), len(earlier)), np.float32)
        shared[np.repeat(np.arange(len(frame)), sizes), column] = 1
        linked &= shared @ shared.T == 0
        first = first_of_group(len(frame), iter([np.nonzero(np.triu(linked))]))
        node = frame["node"].to_numpy()
        out = pd.DataFrame({"node": node, "others": linked @ frame["copies"].to_numpy(), "first": node[first]})
        return out[out["others"] > 0]

    units = paired_blocks(placed, ["label", "width", "leaf"], "node", BLOCK_ROWS)
    compared = save_shared(units.groupBy("label", "width", "leaf", "low", "high").applyInPandas(
        compare, "node long, others long, first long"), "compared")
    names = name_groups(distinct.select("node", "first_id"), compared.select("node", "first"))
    others = compared.groupBy("node").agg(F.sum("others").alias("others"))
    known = save_shared(distinct.select("node", "copies").join(others, "node", "left").join(names, "node"), "known")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "node", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
