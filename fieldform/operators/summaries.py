"""Subtotals of the fieldwork at every level, and stored daily summaries that count respondents in any span of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.operators.audit import judged

LEVELS = ("project_id", "adm_2_id", "submitted_by_id")
# A sketch of 2^13 registers is off by about 0.9 percent and never larger than 8 kB.
SKETCH_BITS = 13


def fieldwork_subtotals(submissions: DataFrame) -> DataFrame:
    """Uploads, respondents, and uploads checked and failed by the audit, per project, district and enumerator, with
    all subtotals. ``level`` names the columns a row is for; the others are null.

    Uploads of a response are added up first, so each of the eight levels is a sum over few rows.
    """
    rows = judged(submissions, (*LEVELS, "response_id")).select(
        *LEVELS, "response_id", "in_scope", (F.col("in_scope") & (F.size("failures") > 0)).alias("fails"))
    responses = rows.groupBy(*LEVELS, "response_id").agg(
        F.count(F.lit(1)).alias("uploads"), F.count_if("in_scope").alias("checked"), F.count_if("fails").alias("failed"))
    totals = responses.cube(*LEVELS).agg(
        F.grouping_id().alias("_left_out"), F.sum("uploads").alias("uploads"), F.count_distinct("response_id").alias("respondents"),
        F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    inside = [F.when(F.col("_left_out").bitwiseAND(1 << (len(LEVELS) - 1 - i)) == 0, F.lit(name)) for i, name in enumerate(LEVELS)]
    level = F.array_join(F.array_compact(F.array(*inside)), "+")
    return totals.select(F.when(level == "", "all").otherwise(level).alias("level"), *LEVELS, "uploads", "respondents", "checked", "failed")


def utc_day(c: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(c.cast("timestamp")) / 86400).cast("int"))


def daily_respondents(submissions: DataFrame) -> DataFrame:
    """One summary per project and UTC day of ``created``: its uploads, and a sketch of its distinct responses."""
    return submissions.where("created IS NOT NULL").groupBy("project_id", utc_day(F.col("created")).alias("day")).agg(
        F.count(F.lit(1)).alias("uploads"), F.hll_sketch_agg("response_id", F.lit(SKETCH_BITS)).alias("respondents"))


def merge_daily(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Stored summaries with those of late uploads merged in; only the days of late uploads change."""
    return stored.unionByName(late).groupBy("project_id", "day").agg(
        F.sum("uploads").alias("uploads"), F.hll_union_agg("respondents").alias("respondents"))


def respondents_in_spans(summaries: DataFrame, days: int) -> DataFrame:
    """Per project and day, from its first to its last: uploads and distinct respondents of the ``days`` days up to it.

    Only summaries are read. Each goes to the spans it belongs to, and sketches merge in every task.
    """
    counted = summaries.select("project_id", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "uploads", "respondents",
                               F.lit(False).alias("shown"))
    calendar = summaries.groupBy("project_id").agg(F.min("day").alias("a"), F.max("day").alias("b")).select(
        "project_id", F.explode(F.sequence("a", "b")).alias("day"), F.lit(0).cast("long").alias("uploads"),
        F.lit(None).cast("binary").alias("respondents"), F.lit(True).alias("shown"))
    spans = counted.unionByName(calendar).groupBy("project_id", "day").agg(
        F.sum("uploads").alias("uploads"), F.hll_union_agg("respondents").alias("_sketch"), F.bool_or("shown").alias("shown"))
    return spans.where("shown").select("project_id", "day", "uploads", F.when(F.col("uploads") > 0, F.hll_sketch_estimate("_sketch")).otherwise(
        F.lit(0)).cast("long").alias("respondents"))
