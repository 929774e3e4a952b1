"""The wide tables: built inside each row (no shuffle, aggregate, generator or Python), and equal
to pivoting the flagged long table of the same extract."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldform.operators import pivot, reshape
from fieldform.plans.common import spec_from_tables
from fieldform.plans.jobs import wide_from_database_job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_is_a_projection_of_the_scan(spark, small_dir):
    spec = spec_from_tables(spark, small_dir)
    ext = spark.read.parquet(f"{small_dir}/raw_extract.parquet")
    plan = _plan(pivot.wide_from_extract(ext, spec))
    for node in ("Exchange", "Aggregate", "Generate", "EvalPython", "Join"):
        assert node not in plan


def test_project_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(wide_from_database_job(spark, small_dir))
    assert "EqualTo(project_id,41)" in plan


def test_fold_equals_pivot_of_long(spark, small_dir):
    spec = spec_from_tables(spark, small_dir)
    ext = spark.read.parquet(f"{small_dir}/raw_extract.parquet").dropDuplicates(["cce_id"])
    once = ext.groupBy("response_id").count().where("count = 1").select("response_id")
    ext = ext.join(once, "response_id", "left_semi")
    wide = pivot.wide_from_extract(ext, spec)
    long_df = reshape.reshape_long(ext, spec)
    keys = list(spec.question_keys(spec.passthrough_columns(ext.columns)))
    values = pivot.pivot_stored_by_question(long_df, spec, keys)
    folded = pivot.fold_stored_flags(long_df)
    w = {r.response_id: r for r in wide.collect()}
    assert {r.response_id for r in values.collect()} == set(w)
    for r in values.collect():
        for k in keys:
            assert r[k] == w[r.response_id][k], (r.response_id, k)
    for r in folded.collect():
        row = w[r.response_id]
        assert row[f"{r.question_key}__dq_pass"] == r.all_pass, (r.response_id, r.question_key)
        assert row[f"{r.question_key}__dq_failed_reason"] == r.reasons, (r.response_id, r.question_key)


def test_one_wide_row_per_extract_row(spark, small_dir):
    spec = spec_from_tables(spark, small_dir)
    ext = spark.read.parquet(f"{small_dir}/raw_extract.parquet")
    wide = pivot.wide_from_extract(ext, spec)
    assert wide.count() == ext.count()
    assert wide.where(F.col("response_id").isNull()).count() == 0


def test_raw_extract_dump_has_the_extract_layout(spark, small_dir):
    from fieldform.plans.jobs import pipeline_raw_extract
    dump = pipeline_raw_extract(spark, small_dir)
    assert dump.columns == spark.read.parquet(f"{small_dir}/raw_extract.parquet").columns
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet").where("project_id = 41")
    assert sorted(r.cce_id for r in dump.select("cce_id").collect()) == sorted(r.cce_id for r in subs.collect())


def test_labels_change_only_per_category_answers(spark, small_dir):
    from fieldform.plans.jobs import label_category_values, reshape_long
    key = ["response_id", "ord"]
    bare = reshape_long(spark, small_dir).select(*key, "question_key", "category", F.col("value").alias("bare"))
    labelled = label_category_values(spark, small_dir).select(*key, F.col("value").alias("lab"))
    rows = bare.join(labelled, key).collect()
    assert len(rows) == bare.count()
    changed = [r for r in rows if r.bare != r.lab]
    assert changed
    for r in changed:
        assert r.category not in (None, "all") and r.question_key != "q13_business_category"
        assert r.lab == f"{r.category.upper()}: {r.bare}"


def test_category_fold_equals_flagged_pivot_of_long(spark, small_dir, scratch):
    import tempfile

    from fieldform.functions.text import column_key
    spec = spec_from_tables(spark, small_dir)
    ext = spark.read.parquet(f"{small_dir}/raw_extract.parquet").dropDuplicates(["cce_id"])
    once = ext.groupBy("response_id").count().where("count = 1").select("response_id")
    ext = ext.join(once, "response_id", "left_semi")
    wide = pivot.wide_from_extract(ext, spec, by="category")
    # the long table is saved first, so the pivot is planned over a plain scan
    saved = tempfile.mkdtemp(prefix="long-", dir=scratch) + "/long"
    reshape.reshape_long(ext, spec).write.parquet(saved)
    long_df = spark.read.parquet(saved).withColumn("column_key", column_key(F.col("question_key"), F.col("category")))
    present = {r.column_key for r in long_df.select("column_key").distinct().collect()}
    value_cols = [c for c in wide.columns if c in present]
    pivoted = pivot.pivot_stored_with_flags(long_df, value_cols, key_col="column_key", layout="category")
    w = {r.response_id: r.asDict() for r in wide.collect()}
    p = {r.response_id: r.asDict() for r in pivoted.collect()}
    assert set(w) == set(p)
    for rid, row in p.items():
        for col, v in row.items():
            assert w[rid][col] == v, (rid, col)
