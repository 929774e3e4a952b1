"""Keeping every core busy on per-row work.

Building a wide table costs far more per row than reading it, so a plan must not run that work on
fewer partitions than the cluster has cores. Two situations cause it:

* a scan of a few large files yields few splits;
* adaptive execution merges small shuffle partitions after a de-duplication, often into one.

:func:`work_partitions` is the partition count for such work: the larger of the shuffle
partition setting and the default parallelism. :func:`spread` adds a round-robin repartition only
when the plan has fewer partitions than that; on a large input the scan already has thousands of
splits and nothing is added. :func:`dedupe_on` de-duplicates on a key, combining copies map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_partitions(spark: SparkSession) -> int:
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, scan: DataFrame) -> DataFrame:
    """``df`` over at least :func:`work_partitions` partitions (round-robin when its ``scan`` has fewer).

    ``scan`` is the table that ``df`` is made from, without any shuffle: its splits are known from planning,
    while counting the partitions behind a shuffle would run it.
    """
    n = work_partitions(df.sparkSession)
    if scan.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)


def dedupe_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (which row wins among copies is unspecified).

    The de-duplication combines in every map task first, so a key copied any number of times
    costs one row per task before the shuffle. Its result has one row per key, so hash
    partitions are balanced. When the scan has fewer splits than :func:`work_partitions` (a
    small input, which adaptive execution would merge into very few partitions), the distinct
    rows are hash-partitioned on the keys into :func:`work_partitions` partitions so every core
    gets a share of the per-row work that follows.
    """
    keys = list(keys)
    n = work_partitions(df.sparkSession)
    small = df.rdd.getNumPartitions() < n
    deduped = df.dropDuplicates(keys)
    return deduped.repartition(n, *keys) if small else deduped
