"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``low``, the smallest ``other`` of its node.

    The smallest is a map-side combined aggregate. It is saved before the join, so a node with a
    large share of the edges is split over tasks at run time.
    """
    lows = save_shared(edges.groupBy("node").agg(F.min("other").alias("low")), "lows")
    return edges.join(lows, "node")


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_smallest(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    joined = _with_smallest(edges)
    moved = joined.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(joined.select("node", F.col("low").alias("other"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` from which a smaller node can be reached.

    ``edges`` has two columns of one orderable type; direction, repeats and self-links do not
    matter, edges with a null end are ignored. ``component`` is the smallest node reachable. Two
    steps alternate until nothing changes: larger neighbours, then smaller ones, are linked to the
    smallest node in sight. Distances shrink by a factor each time, so the number of steps grows
    with the logarithm of the longest chain, and the edge count never grows. Each step's edges are
    saved in the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    current = save_shared(current, "edges")
    before, now = None, _fingerprint(current)
    while now != before:
        larger = save_shared(_attach_larger(current), "edges")
        current = save_shared(_attach_smaller(larger), "edges")
        before, now = now, _fingerprint(current)
    return current.select("node", F.col("other").alias("component"))
