"""Mixing sources to target weights by capped water-filling.

Sources share a budget by weight. A source never gives more than ``max_epochs`` times its size;
what it can't give is shared again among the others by weight, until no source is above its cap.
With the sources ordered by cap / weight this has a closed form, so no loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

POSITIONS = 1024


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``size`` and ``weight`` (positive).

    ``budget`` is a column over the whole table, such as a window sum. Sources without size get 0.
    If all caps together stay below the budget, every source gets its cap.
    """
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    capped = sources.withColumn("_cap", F.lit(float(max_epochs)) * F.col("size")).withColumn("_budget", budget)
    # the level holds from the first source on that it leaves below its cap
    levels = capped.withColumn("_level", F.when(level * F.col("weight") <= F.col("_cap"), level))
    final = F.coalesce(F.first("_level", ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(float("inf")))
    target = F.when(F.col("size") > 0, F.least(F.col("_cap"), final * F.col("weight"))).otherwise(0.0)
    return levels.withColumn("target", target).drop("_cap", "_budget", "_level")


def plan_mix(sizes: DataFrame, weights: list[float], max_epochs: float = 3.0, seed: int = 1) -> DataFrame:
    """One row per source: its size and target, and which of its documents enter the mix how often.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (long). Sources take ``weights`` in turn, in
    code-point order with null last, and share the total size. A source's ratio of target to size has
    a whole part (``whole``), which every document repeats, and a fraction: documents up to ``last``
    in a seeded random order are taken once more, until the target is nearest.

    The random order is cut into equal positions whose sizes are summed first, so only the
    documents of the one position that crosses the target are ordered row by row.
    """
    rows = save_shared(sizes.select("source", "size", _place(seed).alias("place")), "sizes")
    positions = rows.groupBy("source", F.col("place.position").alias("position")).agg(F.sum("size").alias("_sum"))
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (positions.groupBy("source").agg(F.sum("_sum").alias("size"))
               .withColumn("weight", F.get(in_turn, F.pmod(turn, F.lit(len(weights))).cast("int"))))
    filled = water_fill(sources, F.sum("size").over(Window.partitionBy()), max_epochs)
    whole = F.floor(F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)).cast("int")
    filled = save_shared(filled.select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", whole.alias("whole"),
        (F.col("target") - whole * F.col("size")).alias("_rest")), "targets")
    same = F.col("source").eqNullSafe(F.col("_source"))
    end = F.sum("_sum").over(Window.partitionBy("source").orderBy("position"))
    crossing = (positions.withColumn("_end", end).join(filled, same).where("_end > _rest").groupBy("source")
                .agg(F.min("position").alias("_cross"), F.min_by(F.col("_end") - F.col("_sum"), "position").alias("_start")))
    crossing = save_shared(crossing.withColumnRenamed("source", "_source"), "crossing")
    one_by_one = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_start") + F.sum("size").over(one_by_one) - F.col("size") / 2
    last = (rows.join(crossing, same & (F.col("place.position") == F.col("_cross"))).withColumn("_middle", middle)
            .join(filled.select(F.col("_source").alias("_s"), "_rest"), F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("source").agg(F.max(F.when(F.col("_middle") <= F.col("_rest"), F.col("place"))).alias("last"),
                                   F.first("_cross").alias("cross")))
    return save_shared(filled.join(last, same, "left").select("_source", "source_size", "target", "whole", "cross", "last"), "mix")


def _place(seed: int) -> Column:
    """A document's place in the seeded random order; rows equal in doc_id and size share it."""
    bits = F.xxhash64("doc_id", "size", F.lit(seed))
    return F.struct(F.pmod(bits, F.lit(POSITIONS)).cast("int").alias("position"), bits.alias("bits"), F.col("doc_id").alias("id"))


def mix(documents: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``repeats``, how often each document enters the mix.

    ``documents`` has ``doc_id``, ``source`` and ``size`` as in the ``plan`` of :func:`plan_mix` with the
    same ``seed``; all other columns are kept. Only the plan's row of a source is joined, so texts
    are not shuffled. Reruns agree.
    """
    place = _place(seed)
    up_to_last = F.when(F.col("cross").isNull(), 1).when(place["position"] < F.col("cross"), 1).when(place <= F.col("last"), 1).otherwise(0)
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repeats", F.col("whole") + up_to_last)
            .select(*documents.columns, "source_size", "target", "repeats"))
