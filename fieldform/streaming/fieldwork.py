"""Streams that follow enumerators at work: their shifts, and app events around interviews.

Both keep their progress in a checkpoint folder and lose nothing to late rows: there is no watermark, after
which Spark would drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldform.operators.encounters import HOUR, last_before, micros, utc_micros
from fieldform.operators.fieldwork import with_previous
from fieldform.streaming.submissions import trigger

SHIFT_GAP = 3 * HOUR
SHIFT = "submitted_by_id long, shift_start timestamp, last_start timestamp, interviews long, batch long"


# ---- shifts -------------------------------------------------------------------------------------

def field_shifts(starts: DataFrame) -> DataFrame:
    """Runs of an enumerator's interviews that each begin less than ``SHIFT_GAP`` after the one before.

    ``starts`` has submitted_by_id, response_id and ``at`` in microseconds; repeated rows change nothing. Rows are
    compared over sorted ranges, so neither a busy enumerator nor an endless shift is held by one task.
    """
    times = with_previous(starts.select("submitted_by_id", "at").distinct(), "submitted_by_id", ["at"], ["at"])
    begins = times.where(F.col("previous").isNull() | (F.col("at") - F.col("previous.at") >= SHIFT_GAP))
    # a shift begins just before its first interview, so that this one finds it too
    begins = begins.select("submitted_by_id", (F.col("at") - 1).alias("at"), F.col("at").alias("first"))
    placed = last_before(starts, begins, "submitted_by_id", "at", ["first"])
    return placed.groupBy("submitted_by_id", F.col("last.first").alias("first")).agg(
        F.max("at").alias("latest"), F.count_distinct("response_id").alias("interviews")).select(
        "submitted_by_id", F.timestamp_micros("first").alias("shift_start"), F.timestamp_micros("latest").alias("last_start"), "interviews")


def start_field_shifts(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keeps shifts current as uploads arrive in any order.

    Each batch adds its starts to a log and works out the shifts of its enumerators anew, so a late row can
    lengthen a shift or join two. A batch that is run again adds equal rows, which change nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        starts = batch.where("submitted_by_id IS NOT NULL AND start_time IS NOT NULL").select(
            "submitted_by_id", "response_id", micros("start_time").alias("at")).distinct()
        starts.write.mode("append").parquet(f"{out_dir}/starts")
        known = batch.sparkSession.read.schema(starts.schema).parquet(f"{out_dir}/starts")
        touched = known.join(starts.select("submitted_by_id").distinct(), "submitted_by_id", "left_semi").distinct()
        field_shifts(touched).withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out_dir}/shifts")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint_dir}/shifts")
    return trigger(writer, available_now).start()


def current_field_shifts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The shifts of every enumerator as of the last batch that had uploads of theirs."""
    told = spark.read.schema(SHIFT).parquet(f"{out_dir}/shifts")
    newest = told.groupBy("submitted_by_id").agg(F.max("batch").alias("batch"))
    return told.join(newest, ["submitted_by_id", "batch"]).drop("batch").distinct()


# ---- events around interviews -------------------------------------------------------------------

EVENT_MATCH = "cce_id string, event_id long, event_type string, seconds_after double"


def start_event_matches(uploads: DataFrame, events: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Writes each pair of an upload and an event of its app user at most an hour apart, as soon as both have arrived.

    ``uploads`` has cce_id, app_user and start_time; ``events`` user_id, ts, event_id and event_type. Rows are kept in
    the state store by user and hour, an upload under each hour it can match, so that a new row meets only rows near it.
    """
    hour = lambda c: F.floor(c / HOUR)
    at = F.col("at")
    waiting = uploads.where("app_user IS NOT NULL AND start_time IS NOT NULL").select(
        "cce_id", F.col("app_user").alias("user"), micros("start_time").alias("at")).withColumn(
        "hour", F.explode(F.sequence(hour(at - HOUR), hour(at + HOUR))))
    seen = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        F.col("user_id").alias("user"), "event_id", "event_type", utc_micros(events, "ts").alias("event_at")).withColumn(
        "hour", hour(F.col("event_at")))
    after = F.col("event_at") - at
    matches = waiting.join(seen, ["user", "hour"]).where(F.abs(after) <= HOUR).select(
        "cce_id", "event_id", "event_type", (after / 1e6).alias("seconds_after"))
    writer = (matches.writeStream.format("parquet").option("path", f"{out_dir}/matches").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/matches"))
    return trigger(writer, available_now).start()


def event_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches written so far."""
    return spark.read.schema(EVENT_MATCH).parquet(f"{out_dir}/matches")
