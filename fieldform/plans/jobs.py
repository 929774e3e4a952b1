"""End-to-end batch jobs: extract -> flagged long table, extract -> wide tables, submissions ->
wide table in one run, and the run summary.

The wide tables are built inside each row (see :mod:`fieldform.operators.pivot`): a projection
over the scan with no shuffle. Outputs go to a fresh run folder; wide tables by question are
appended to a dataset partitioned by ``run_ts`` so runs stay apart and can be pruned by stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.operators import extract, order, pivot, reshape
from fieldform.operators.partitioning import spread
from fieldform.operators.respondents import latest_uploads
from fieldform.operators.rules import ALL_FLAG_COLUMNS
from fieldform.plans.common import latest_extract, spec_from_tables, submissions
from fieldform.plans.submission_queries import DEFAULT_PROJECT
from fieldform.sources.files import read_text_csv, write_csv
from fieldform.sources.tables import new_run_dir, output_root, read_table, unique_stamp
from fieldform.spec import Questionnaire

LONG_COLUMNS = ("ord",) + reshape.ANSWER_FIELDS


def build_long_flagged(extract_df: DataFrame, spec: Questionnaire, label_categories: bool = False) -> DataFrame:
    """One row per answer of the extract with the six flags, verdict and reasons."""
    return reshape.reshape_long(extract_df, spec, reshape.ReshapeOptions(label_categories=label_categories))


def long_flagged_job(spark: SparkSession, tables_dir: str, label_categories: bool = False) -> DataFrame:
    """Extract -> flagged long table. Saves the flagged table, and the long table without flags
    projected from the saved copy (no second reshape). Returns the saved flagged table."""
    spec = spec_from_tables(spark, tables_dir)
    out = new_run_dir(spark, "long_flagged")
    build_long_flagged(latest_extract(spark, tables_dir), spec, label_categories).write.parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    flagged.drop(*ALL_FLAG_COLUMNS).write.parquet(f"{out}/long")
    return flagged


def build_wide(extract_df: DataFrame, spec: Questionnaire, by: str = "question", **options) -> DataFrame:
    return pivot.wide_from_extract(extract_df, spec, by=by, **options)


def save_run_partition(df: DataFrame, path: str, stamp: str) -> DataFrame:
    """Append ``df`` to a dataset partitioned by ``run_ts`` and return this run's partition."""
    df.withColumn("run_ts", F.lit(stamp)).write.partitionBy("run_ts").mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).where(F.col("run_ts") == stamp).drop("run_ts")


def wide_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract -> flagged wide table by question with ordered columns (not saved)."""
    return build_wide(latest_extract(spark, tables_dir), spec_from_tables(spark, tables_dir), "question")


def wide_by_question_job(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Extract -> flagged wide table by question, columns ordered, appended under this run's
    stamp to the ``wide_by_question`` dataset. Returns this run's saved partition."""
    path = f"{output_root(spark)}/wide_by_question"
    return save_run_partition(wide_by_question(spark, tables_dir), path, unique_stamp(stamp))


def wide_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract -> flagged wide table by question x category, saved as CSV (and Parquet, from
    which the CSV is written). Returns the saved table."""
    spec = spec_from_tables(spark, tables_dir)
    out = new_run_dir(spark, "wide_by_category")
    build_wide(latest_extract(spark, tables_dir), spec, "category").write.parquet(f"{out}/parquet")
    saved = spark.read.parquet(f"{out}/parquet")
    write_csv(saved, f"{out}/csv")
    return saved


def wide_from_database_job(spark: SparkSession, tables_dir: str, project_id: int = DEFAULT_PROJECT) -> DataFrame:
    """Submissions of one project -> text extract -> flagged wide table by question, in one plan.

    Only the latest upload of each response is used. The project filter reaches the scan and each
    payload is parsed once.
    """
    spec = spec_from_tables(spark, tables_dir)
    subs = extract.filter_project(submissions(spark, tables_dir), project_id)
    return build_wide(extract.submissions_to_extract(spread(latest_uploads(subs), subs), spec), spec, "question")


def reshape_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract -> long table without flags: meta columns, ``ord`` and the answer fields."""
    spec = spec_from_tables(spark, tables_dir)
    return reshape.reshape_long(latest_extract(spark, tables_dir), spec, reshape.ReshapeOptions(with_flags=False))


def label_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract -> long table with per-category answers labelled ``CODE: value`` (business
    categories and the general ``all`` answers stay bare)."""
    spec = spec_from_tables(spark, tables_dir)
    options = reshape.ReshapeOptions(label_categories=True, with_flags=False)
    return reshape.reshape_long(latest_extract(spark, tables_dir), spec, options)


def pipeline_raw_extract(spark: SparkSession, tables_dir: str, project_id: int = DEFAULT_PROJECT) -> DataFrame:
    """Submissions of one project -> the flat text extract, newest first, saved as a CSV dump in a
    fresh run folder. Returns the dump read back as all-text columns, as a later run reads it.

    The sort is a range-partitioned global sort; the dump keeps one file per range, in order.
    """
    spec = spec_from_tables(spark, tables_dir)
    subs = extract.filter_project(submissions(spark, tables_dir), project_id)
    ext = extract.submissions_to_extract(subs, spec).orderBy(*order.recency_order())
    path = f"{new_run_dir(spark, 'raw_extract')}/csv"
    write_csv(ext, path)
    return read_text_csv(spark, path)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one run's input, long and wide tables, and the wide table's column count.

    (metric, value) rows: input_rows, long_rows, wide_rows, wide_columns. Long and wide rows are counted in
    one pass, as a response has one wide row and as many long rows as answers.
    """
    spec = spec_from_tables(spark, tables_dir)
    ext = latest_extract(spark, tables_dir)
    metric = lambda name, value: F.struct(F.lit(name).alias("metric"), value.cast("long").alias("value"))
    received = read_table(spark, tables_dir, "raw_extract").agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(F.array(metric("input_rows", F.col("n")))))
    built = reshape.answer_counts(ext, spec).agg(F.count(F.lit(1)).alias("wide"), F.sum("answers").alias("long"))
    columns = len(build_wide(ext, spec, "question").columns)
    return received.unionByName(built.select(F.inline(F.array(
        metric("long_rows", F.coalesce("long", F.lit(0))), metric("wide_rows", F.col("wide")),
        metric("wide_columns", F.lit(columns))))))
