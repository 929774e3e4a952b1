"""Streaming jobs stopped after a first batch of files and restarted on the same checkpoints give
every row exactly once, and the same results as the batch computation."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldform.functions.json import is_json_object
from fieldform.operators import respondents
from fieldform.plans.common import spec_from_tables
from fieldform.streaming import submissions as streams


@pytest.fixture(scope="module")
def arriving(small_dir, scratch):
    """A folder the test fills in two steps, plus a function that adds the second part."""
    table = pq.read_table(f"{small_dir}/submissions.parquet")
    folder = tempfile.mkdtemp(prefix="arriving-", dir=scratch)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))

    def second():
        pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))

    return folder, second, table.num_rows


def _run_twice(spark, arriving, start):
    folder, second, _ = arriving
    run = tempfile.mkdtemp(prefix="stream-", dir=os.path.dirname(folder))
    streams.run_to_completion(start(streams.submissions_stream(spark, folder), f"{run}/out", f"{run}/chk"))
    second()
    streams.run_to_completion(start(streams.submissions_stream(spark, folder), f"{run}/out", f"{run}/chk"))
    # a third start with nothing new must change nothing
    streams.run_to_completion(start(streams.submissions_stream(spark, folder), f"{run}/out", f"{run}/chk"))
    return f"{run}/out"


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir, arriving):
    out = _run_twice(spark, arriving, streams.start_ingest)
    got = streams.ingested(spark, out)
    assert got.count() == arriving[2]
    assert got.select("cce_id").distinct().count() == arriving[2]
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet")
    want = subs.select("cce_id", "response_id", is_json_object(F.col("responses")).alias("payload_ok"))
    assert sorted(got.collect()) == sorted(want.collect())
    bad = streams.quarantined(spark, out)
    assert sorted(bad.collect()) == sorted(subs.join(want.where(~F.col("payload_ok")).select("cce_id"), "cce_id")
                                           .select("cce_id", "response_id", "responses").collect())


def test_daily_counts_resume(spark, small_dir, arriving):
    out = _run_twice(spark, arriving, streams.start_daily_counts)
    got = streams.current_daily_counts(spark, out)
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet").where(F.col("created").isNotNull())
    want = subs.groupBy("submitted_by_id", F.to_date("created").alias("day")).agg(F.count(F.lit(1)).alias("uploads"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_wide_merge_keeps_latest_upload(spark, small_dir, arriving):
    spec = spec_from_tables(spark, small_dir)
    out = _run_twice(spark, arriving, lambda s, o, c: streams.start_wide_merge(s, spec, o, c))
    wide = streams.current_wide(spark, out)
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet")
    latest = respondents.dedupe_resubmissions(subs)
    assert wide.count() == latest.count()
    got = {r.response_id: r.cce_id for r in wide.select("response_id", "cce_id").collect()}
    assert got == {r.response_id: r.cce_id for r in latest.collect()}


def test_merging_again_or_late_changes_nothing(spark, small_dir, scratch):
    """Newer uploads first, then their older ones, then everything again on fresh checkpoints."""
    spec = spec_from_tables(spark, small_dir)
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet")
    latest = respondents.latest_uploads(subs)
    run = tempfile.mkdtemp(prefix="merge-", dir=scratch)
    latest.write.parquet(f"{run}/newer")
    subs.join(latest, "cce_id", "left_anti").write.parquet(f"{run}/older")
    states = []
    for n, part in enumerate(("newer", "older", "newer")):
        stream = streams.submissions_stream(spark, f"{run}/{part}")
        streams.run_to_completion(streams.start_wide_merge(stream, spec, f"{run}/out", f"{run}/chk{n}"))
        states.append(sorted(map(str, streams.current_wide(spark, f"{run}/out").collect())))
    assert len(states[0]) == latest.count() and states[0] == states[1] == states[2]


def test_a_merge_stopped_midway_is_made_good(spark, small_dir, scratch):
    """A stop can leave some files of a batch behind; the batch then runs again on the same checkpoints."""
    spec = spec_from_tables(spark, small_dir)
    run = tempfile.mkdtemp(prefix="stopped-", dir=scratch)
    start = lambda out, chk: streams.run_to_completion(streams.start_wide_merge(
        streams.submissions_stream(spark, f"{small_dir}/submissions.parquet"), spec, out, chk))
    start(f"{run}/whole", f"{run}/a")
    spark.read.parquet(f"{run}/whole/wide").where("hash(cce_id) % 3 = 0").write.parquet(f"{run}/out/wide")
    start(f"{run}/out", f"{run}/b")
    whole, again = (sorted(map(str, streams.current_wide(spark, f"{run}/{name}").collect())) for name in ("whole", "out"))
    assert whole and whole == again


def test_a_table_may_be_one_file_or_a_folder(spark, small_dir, arriving):
    folder, second, rows = arriving
    second()
    for path in (folder, f"{small_dir}/submissions.parquet"):
        run = tempfile.mkdtemp(prefix="table-", dir=os.path.dirname(folder))
        streams.run_to_completion(streams.start_ingest(streams.submissions_stream(spark, path), f"{run}/out", f"{run}/chk"))
        assert streams.ingested(spark, f"{run}/out").count() == rows
