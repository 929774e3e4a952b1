"""Global numbering and ranking without a single-task window, against plain sorting."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldform.operators.order import global_rank, global_row_number


def _rows():
    # ties, nulls and one value held by many rows
    vals = [5, 3, None, 3, 9, 1, None, 3, 7, 5] + [2] * 30
    return [(f"id{i:03d}", v) for i, v in enumerate(vals)]


def test_global_row_number_matches_sorting(spark):
    df = spark.createDataFrame(_rows(), "id string, v int").repartition(5)
    got = {r.id: r.n for r in global_row_number(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], "n",
                                                start=2, num_ranges=4).collect()}
    ordered = sorted(_rows(), key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {rid: i + 2 for i, (rid, _) in enumerate(ordered)}


def test_global_rank_shares_ties(spark):
    df = spark.createDataFrame(_rows(), "id string, v int").repartition(3)
    got = {r.id: r.rk for r in global_rank(df, [F.col("v").desc_nulls_last()], "rk", dense_keys=["v"],
                                           num_ranges=4).collect()}
    values = [v for _, v in _rows()]

    def before(v):
        if v is None:
            return sum(1 for w in values if w is not None)
        return sum(1 for w in values if w is not None and w > v)

    assert got == {rid: before(v) + 1 for rid, v in _rows()}
