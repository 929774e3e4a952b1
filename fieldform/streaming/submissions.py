"""Streaming jobs over submissions files as they arrive.

All three survive a stop or a lost executor: progress lives in checkpoint folders, written files are
never changed, and a replayed micro-batch gives the same result.

* :func:`start_ingest` writes every submission to one file sink, exactly once through the sink's
  commit log; rows with a bad payload keep its text and go to a folder of their own, the quarantine.
* :func:`start_daily_counts` keeps (enumerator, day) counts in the state store without a
  watermark, so rows arriving months late still count toward their own day; each micro-batch
  appends the keys it changed with their new totals and the batch id, and the current table is
  the newest total per key (a replayed batch repeats identical rows).
* :func:`start_wide_merge` appends wide rows to a plain Parquet table, of which :func:`current_wide`
  shows the latest upload per response (later ``created``, then larger ``cce_id``). Merging a batch
  again, or an older upload that comes late, changes nothing there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldform.functions.json import is_json_object
from fieldform.operators import extract, pivot
from fieldform.operators.partitioning import spread
from fieldform.operators.respondents import latest_upload_order, latest_uploads
from fieldform.spec import Questionnaire


def submissions_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: one file, or a folder of part files to which more are added.

    New files are picked up by later micro-batches; the schema is taken from those present at the
    start. The path is given as a pattern that matches only itself, as a stream takes a single file
    by pattern only.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# ---- ingestion with quarantine -----------------------------------------------------------------

INGESTED = "cce_id string, response_id string, responses string, payload_ok boolean"


def start_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the sink of parsed and quarantined rows; each payload is read and parsed once."""
    ok = is_json_object(F.col("responses"))
    checked = stream.select("cce_id", "response_id", ok.alias("payload_ok"), "responses").select(
        "cce_id", "response_id", F.when(~F.col("payload_ok"), F.col("responses")).alias("responses"), "payload_ok")
    writer = (checked.writeStream.format("parquet").partitionBy("payload_ok").option("path", f"{out_dir}/ingested")
              .option("checkpointLocation", f"{checkpoint_dir}/ingest").outputMode("append"))
    return trigger(writer, available_now).start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every submission that has arrived, with ``payload_ok``."""
    return spark.read.schema(INGESTED).parquet(f"{out_dir}/ingested").select("cce_id", "response_id", "payload_ok")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The submissions with a bad payload, with its text; only their folder is read."""
    return spark.read.schema(INGESTED).parquet(f"{out_dir}/ingested").where(~F.col("payload_ok")).select(
        "cce_id", "response_id", "responses")


# ---- daily counts per enumerator -----------------------------------------------------------

def daily_counts(stream: DataFrame) -> DataFrame:
    """Running uploads per (submitted_by_id, UTC day of created); rows without created are left out."""
    days = stream.where(F.col("created").isNotNull()).select(
        "submitted_by_id", F.date_from_unix_date(F.floor(F.unix_seconds("created") / 86400).cast("int")).alias("day"))
    return days.groupBy("submitted_by_id", "day").agg(F.count(F.lit(1)).alias("uploads"))


def start_daily_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
                       ) -> StreamingQuery:
    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{out_dir}/changes")

    writer = (daily_counts(stream).writeStream.outputMode("update").foreachBatch(append_changes)
              .option("checkpointLocation", f"{checkpoint_dir}/daily_counts"))
    return trigger(writer, available_now).start()


def current_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest total of every (enumerator, day)."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    return changes.groupBy("submitted_by_id", "day").agg(
        F.max_by(F.col("uploads"), F.col("batch_id")).cast("long").alias("uploads"))


# ---- wide table kept current by response -------------------------------------------------------

def start_wide_merge(stream: DataFrame, spec: Questionnaire, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Add the wide rows of every arriving micro-batch to a stored Parquet table; see :func:`current_wide`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        ext = extract.submissions_to_extract(spread(latest_uploads(batch), batch), spec)
        pivot.wide_from_extract(ext, spec, by="question").write.mode("append").parquet(f"{out_dir}/wide")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_dir}/wide_merge")
    return trigger(writer, available_now).start()


def current_wide(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per response: its latest upload's wide row (later created, then larger cce_id).

    Replaced uploads and copies are dropped in each task before the shuffle.
    """
    newest = Window.partitionBy("response_id").orderBy(latest_upload_order().desc())
    rows = spark.read.parquet(f"{out_dir}/wide")
    return rows.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").drop("_nth")


def run_to_completion(queries: list[StreamingQuery] | StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for available-now queries to finish; raise if one failed."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
