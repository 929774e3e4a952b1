"""Pairs of rows that share a key, with the work on hot keys split over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

BLOCK_ROWS = 5_000


def pairs_by_key(rows: DataFrame, keys: Sequence[str], row_id: str, block_rows: int | None = None) -> DataFrame:
    """Every unordered pair of rows with equal ``keys``, once: the keys, and the other columns as structs ``a`` and ``b``.

    ``row_id`` tells the rows of a key apart. A key with more than ``block_rows`` (``BLOCK_ROWS``) rows is cut into blocks by a
    hash of the id, and each pair of blocks is joined under a key of its own, so that no task gets more than
    two blocks of one key at a time. Rows with a null key have no pairs.
    """
    keys, block_rows = list(keys), block_rows or BLOCK_ROWS
    rows = save_shared(rows, "pairing")
    hot = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows).select(
        *keys, F.ceil(F.col("_n") / block_rows).alias("_blocks"))
    blocked = rows.join(hot, keys, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("long"))).withColumn(
        "_block", F.pmod(F.xxhash64(row_id), F.col("_blocks")))
    held = F.struct(*[c for c in rows.columns if c not in keys])
    a = blocked.select(*keys, held.alias("a"), F.col("_block").alias("_low"), F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_high"))
    b = blocked.select(*keys, held.alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "_block")).alias("_low"), F.col("_block").alias("_high"))
    both = a.join(b, [*keys, "_low", "_high"])
    return both.where((F.col("_low") < F.col("_high")) | (F.col("a")[row_id] < F.col("b")[row_id])).select(*keys, "a", "b")
