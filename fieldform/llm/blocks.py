"""Comparing the rows of a group with each other when a group may be far too large for one task.

Groups are cut into blocks of bounded size and every pair of blocks becomes a unit of work of its
own, so no row is left out and no task holds more than two blocks of a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.operators.components import connected_components
from fieldform.sources.tables import save_shared


def paired_blocks(rows: DataFrame, group: Sequence[str], row_id: str, block_rows: int) -> DataFrame:
    """The rows of groups of two or more, once for each pair of blocks that their block is in.

    Adds ``own`` (the row's block), ``low`` and ``high`` (the pair, equal for a block by itself).
    Rows are dealt to blocks by a hash of ``row_id``. Null never equals a group's value.
    """
    sizes = save_shared(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "groups")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    return (rows.join(sizes, list(group))
            .withColumn("own", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "_other")).withColumn("high", F.greatest("own", "_other"))
            .drop("_other", "_rows"))


def whole_units(frames: Iterator[pd.DataFrame], key: str, at_least: int) -> Iterator[pd.DataFrame]:
    """Joins the frames of a partition sorted by ``key`` into frames of about ``at_least`` rows that
    never split a run of equal keys."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) < at_least:
            continue
        rows = pd.concat(held, ignore_index=True)
        keys = rows[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        done = 0
        for start in starts[1:]:
            if start - done >= at_least or start == starts[-1]:
                yield rows.iloc[done:start]
                done = start
        held = [rows.iloc[done:]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def first_of_group(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions the first position of its group, given batches of linked pairs."""
    low = np.arange(size)
    for i, j in pairs:
        while True:
            a, b = low[i], low[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
            while (low != low[low]).any():
                low = low[low]
    return low


def name_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id): the smallest ``first_id`` among all nodes linked with a node, itself included.

    ``nodes`` has one row per ``node`` with its ``first_id``; ``links`` has two columns of nodes.
    """
    groups = connected_components(links).withColumnRenamed("node", "_node")
    named = save_shared(nodes.join(groups, F.col("node") == F.col("_node"), "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("group")), "named")
    smallest = save_shared(named.groupBy("group").agg(F.min("first_id").alias("component_id")), "smallest")
    return save_shared(named.join(smallest, "group").select("node", "component_id"), "names")
