"""Approximate statistics: interview durations and distinct respondents.

Both are single aggregates with mergeable sketches (quantile summaries, HyperLogLog++), so no
group is ever collected whole and a district or project holding most rows costs one sketch per
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interview_durations(submissions: DataFrame) -> DataFrame:
    """(project_id, duration seconds) for rows with both times known and end not before start."""
    ok = F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    secs = (F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time"))) / F.lit(1_000_000.0)
    return submissions.where(ok).select("project_id", secs.cast("double").alias("duration"))


def duration_quantiles(submissions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per project: exact row count and approximate median and 90th percentile of duration.
    The relative rank error is at most 1/accuracy."""
    d = interview_durations(submissions)
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    agg = d.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("project_id", "n", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))


def distinct_respondents(submissions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per district: exact upload count and an estimate of distinct response ids."""
    return submissions.groupBy("adm_2_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.approx_count_distinct("response_id", rsd).alias("respondents"),
    )
