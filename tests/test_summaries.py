"""Subtotals, respondents in spans of days, and field shifts against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fieldform.operators import summaries
from fieldform.plans import audit_queries, fieldwork_queries, jobs, stream_jobs
from fieldform.sources.tables import read_table
from fieldform.streaming import fieldwork
from fieldform.streaming.submissions import run_to_completion, submissions_stream


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_subtotals_at_every_level(spark, folder):
    scope = {r.response_id for r in audit_queries.audit_view(spark, folder).collect()}
    failing = {r.response_id for r in audit_queries.audit_failure_log_job(spark, folder).collect()}
    want = defaultdict(lambda: [0, set(), 0, 0])
    names = ("project_id", "adm_2_id", "submitted_by_id")
    for r in read_table(spark, folder, "submissions").collect():
        for mask in range(8):
            level = "+".join(n for i, n in enumerate(names) if mask >> i & 1) or "all"
            group = want[(level, *[r[n] if mask >> i & 1 else None for i, n in enumerate(names)])]
            group[0] += 1
            group[1].add(r.response_id)
            group[2] += r.cce_id in scope
            group[3] += r.cce_id in failing
    got = fieldwork_queries.fieldwork_subtotals(spark, folder).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {k: (n, len(ids), c, f) for k, (n, ids, c, f) in want.items()}
    assert len(got) == len(want)


def test_respondents_in_spans_of_days(spark, folder):
    days = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, folder, "submissions").where("created IS NOT NULL").collect():
        days[r.project_id][r.created.date()].append(r.response_id)
    want = {}
    for project, held in days.items():
        day = min(held)
        while day <= max(held):
            ids = [i for back in range(28) for i in held.get(day - timedelta(days=back), ())]
            want[project, day] = len(ids), len(set(ids))
            day += timedelta(days=1)
    got = {(r.project_id, r.day): (r.uploads, r.respondents) for r in fieldwork_queries.active_respondents_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - ids) <= max(1, 0.05 * ids) for k, (n, ids) in want.items())


def test_late_uploads_change_only_their_day(spark, small_dir):
    uploads = read_table(spark, small_dir, "submissions")
    late = F.col("cce_id") < "2"
    merged = summaries.merge_daily(summaries.daily_respondents(uploads.where(~late)), summaries.daily_respondents(uploads.where(late)))
    told = lambda df: {(r.project_id, r.day): (r.uploads, r.n) for r in df.withColumn("n", F.hll_sketch_estimate("respondents")).collect()}
    assert told(merged) == told(summaries.daily_respondents(uploads))


def _shifts(rows):
    """Plain shifts of (enumerator, start, response) rows."""
    starts, want = defaultdict(list), {}
    for by, at, response in rows:
        if by is not None and at is not None:
            starts[by].append((at, response))
    for by, held in starts.items():
        shift = []
        for at, response in sorted(held) + [(None, None)]:
            if shift and (at is None or at - shift[-1][0] >= timedelta(hours=3)):
                want[by, shift[0][0]] = shift[-1][0], len({r for _, r in shift})
                shift = []
            shift.append((at, response))
    return want


def test_field_shifts(spark, folder):
    want = _shifts((r.submitted_by_id, r.start_time, r.response_id) for r in read_table(spark, folder, "submissions").collect())
    got = stream_jobs.stream_field_shifts(spark, folder).collect()
    assert {(r.submitted_by_id, r.shift_start): (r.last_start, r.interviews) for r in got} == want and len(got) == len(want)


def test_late_rows_join_shifts_after_a_restart(spark, scratch):
    """Made-up starts in hours of one day; each batch comes in a new run of the stream."""
    batches = [[(1, 0, "a"), (1, 5, "b"), (2, 1, "x")], [(1, 2.5, "c"), (1, 8, "d"), (1, 0, "a")], [(3, 1, "y"), (1, 23, "e"), (None, 3, "z")]]
    table, out, rows = f"{scratch}/late-uploads", f"{scratch}/late-shifts", []
    for batch in batches:
        made = spark.createDataFrame([(by, float(hour), response) for by, hour, response in batch], "submitted_by_id long, hour double, response_id string")
        made = made.withColumn("start_time", F.timestamp_micros((1_700_000_000_000_000 + F.col("hour") * 3_600_000_000).cast("long")))
        rows += [(r.submitted_by_id, r.start_time, r.response_id) for r in made.collect()]
        made.write.mode("append").parquet(table)
        run_to_completion(fieldwork.start_field_shifts(submissions_stream(spark, table), f"{out}/out", f"{out}/checkpoints"))
        got = fieldwork.current_field_shifts(spark, f"{out}/out").collect()
        assert {(r.submitted_by_id, r.shift_start): (r.last_start, r.interviews) for r in got} == _shifts(rows) and len(got) == len(_shifts(rows))


def test_run_summary_counts_what_the_jobs_build(spark, small_dir):
    got = {r.metric: r.value for r in jobs.run_summary(spark, small_dir).collect()}
    wide = jobs.wide_by_question(spark, small_dir)
    assert got == {"input_rows": read_table(spark, small_dir, "raw_extract").count(), "long_rows": jobs.reshape_long(spark, small_dir).count(),
                   "wide_rows": wide.count(), "wide_columns": len(wide.columns)}
