"""Streaming jobs run over a folder's submissions table until every row has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldform.plans.common import spec_from_tables
from fieldform.sources.tables import new_run_dir, table_path
from fieldform.streaming import fieldwork
from fieldform.streaming import submissions as streams


def stream_ingest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest submissions as a stream, quarantine bad payloads; returns cce_id, response_id,
    payload_ok for every ingested row."""
    run = new_run_dir(spark, "stream_ingest")
    stream = streams.submissions_stream(spark, table_path(tables_dir, "submissions"))
    streams.run_to_completion(streams.start_ingest(stream, f"{run}/out", f"{run}/checkpoints"))
    return streams.ingested(spark, f"{run}/out")


def stream_enumerator_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads per enumerator and UTC day of creation, maintained as rows stream in."""
    run = new_run_dir(spark, "stream_daily_counts")
    stream = streams.submissions_stream(spark, table_path(tables_dir, "submissions"))
    streams.run_to_completion(streams.start_daily_counts(stream, f"{run}/out", f"{run}/checkpoints"))
    return streams.current_daily_counts(spark, f"{run}/out")


def incremental_wide_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge arriving submissions into a wide table kept current by response (latest upload wins)."""
    spec = spec_from_tables(spark, tables_dir)
    run = new_run_dir(spark, "wide_merge")
    stream = streams.submissions_stream(spark, table_path(tables_dir, "submissions"))
    streams.run_to_completion(streams.start_wide_merge(stream, spec, f"{run}/out", f"{run}/checkpoints"))
    return streams.current_wide(spark, f"{run}/out")


def stream_field_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enumerator's field shifts, kept current while uploads stream in."""
    run = new_run_dir(spark, "field_shifts")
    stream = streams.submissions_stream(spark, table_path(tables_dir, "submissions"))
    streams.run_to_completion(fieldwork.start_field_shifts(stream, f"{run}/out", f"{run}/checkpoints"))
    return fieldwork.current_field_shifts(spark, f"{run}/out")


# ---- reference SQL (DuckDB) of the final results, used by the tests --------------------------

STREAM_INGEST_SUBMISSIONS_SQL = """
SELECT cce_id, response_id, coalesce(json_valid(responses) AND try(json_type(responses)) = 'OBJECT', false) AS payload_ok
FROM submissions
"""

STREAM_ENUMERATOR_DAILY_COUNTS_SQL = """
SELECT submitted_by_id, CAST(created AS DATE) AS day, count(*) AS uploads
FROM submissions WHERE created IS NOT NULL GROUP BY ALL
"""
