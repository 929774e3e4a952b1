"""Rendezvous hashing: records go to weighted shards by their key alone.

Every shard draws a score for a key and the highest score wins. A new shard can only win keys for
itself, so growing from n to n + 1 equal shards moves about one record in n + 1, and no record
moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.operators.order import global_row_number


def _score(keys: Sequence[str], shard: int, weight: float) -> Column:
    """-weight / ln(u) with u a uniform hash of key and shard: wins in proportion to the weight."""
    bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(shard)), 11)
    return F.lit(-float(weight)) / F.ln((bits.cast("double") + 0.5) / float(1 << 53))


def shard_of(keys: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a record. Weights are positive; equal keys share a shard, null
    is a key like any other, and a tie goes to the higher shard number."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive numbers")
    scores = [F.struct(_score(keys, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """Adds ``slot``: a gapless position from 0 inside each shard, in ``order``.

    Rows are numbered over the whole table by ranges, so a large shard is numbered by many tasks;
    the first position of each shard (one row per shard) is then taken off. Rows equal in
    ``order`` are told apart by their place in the scan.
    """
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    numbered = global_row_number(placed, [F.col(c) for c in (shard, *order, "_place")], "_position", start=0)
    first = numbered.groupBy(F.col(shard).alias("_shard")).agg(F.min("_position").alias("_first"))
    return (numbered.join(F.broadcast(first), F.col(shard).eqNullSafe(F.col("_shard")))
            .select(*rows.columns, (F.col("_position") - F.col("_first")).alias("slot")))


def write_shards(records: DataFrame, keys: Sequence[str], weights: Sequence[float], path: str) -> None:
    """Writes the records as Parquet, one folder ``shard=<n>`` per shard."""
    records.withColumn("shard", shard_of(keys, weights)).write.partitionBy("shard").parquet(path)
