"""Global positions without a single-partition window.

``row_number()`` or ``rank()`` over an unpartitioned window moves every row into one task. Here
rows are range-partitioned on the order key instead (equal keys always land in the same range),
numbered inside each range, and shifted by the row counts of the ranges before it. The offsets
table has one row per range, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldform.session import checkpoint_dir


def _ranges(spark_df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(spark_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", *, dense_keys: Sequence[str],
                num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + the number of rows that come strictly before the row in ``order``.

    Rows equal in ``dense_keys`` (the columns ``order`` sorts on) share a rank. Ties are grouped
    first, so a key held by a large share of the rows is one row from then on; the ranks are then
    joined back (adaptive execution splits a skewed join partition).
    """
    keys = list(dense_keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    n = _ranges(df, num_ranges)
    ranged = counts.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    # both the range totals and the ranks read these rows: save them once (see global_row_number)
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    ranks = ranged.join(F.broadcast(offsets), "_part").select(
        *renamed, (F.col("_off") + F.col("_before") + 1).cast("long").alias(name))
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    return df.join(ranks, cond, "left").select(*df.columns, name)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number", *, start: int = 1,
                      num_ranges: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + the row's 0-based position in ``order``, with no gaps or repeats.

    ``order`` must be a total order (for example ending in a unique column). One range shuffle of
    the rows, sorted inside each range; the position inside a range comes from
    ``monotonically_increasing_id`` (range index in the upper bits, row index in the lower 33),
    and the ranges' row counts give the offsets. The numbered ranges are saved once with
    ``checkpoint()`` (to the cluster's ``spark.checkpoint.dir``) and read by both steps.
    """
    n = _ranges(df, num_ranges)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)))
    # The range totals and the numbered rows both read ``ranged``; Spark would otherwise run the
    # range shuffle twice. Saving it once to the shared checkpoint folder also fixes the positions
    # and cuts the lineage, so a lost executor re-reads saved rows.
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    totals = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_t"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_off") + F.col("_pos") + start).cast("long").alias(name))


def recency_order() -> list[Column]:
    """End time newest first (unknown last), then creation time newest first (unknown first)."""
    return [F.col("end_time").desc_nulls_last(), F.col("created").desc_nulls_first()]


def rank_by_recency(submissions: DataFrame) -> DataFrame:
    """``recency_rank`` of each submission; rows equal in end_time and created share a rank."""
    ranked = global_rank(submissions.select("cce_id", "end_time", "created"), recency_order(), "recency_rank",
                         dense_keys=["end_time", "created"])
    return ranked.select("cce_id", "recency_rank")


def dump_row_numbers(submissions: DataFrame, order_col: str = "cce_id") -> DataFrame:
    """The line number of each submission in a dump with a header: 2 for the first row."""
    numbered = global_row_number(submissions.select(order_col), [F.col(order_col).asc()], "row_number", start=2)
    return numbered
