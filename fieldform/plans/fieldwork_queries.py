"""Reports for the people who run the fieldwork: call-backs, training, capacity, journeys, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.operators import completeness, definitions, districts, encounters, fieldwork, questionnaire_rules, summaries
from fieldform.plans.common import distinct_answers, spec_from_tables, stored_answers, submissions
from fieldform.sources.tables import new_run_dir, read_table

SPAN_DAYS = 28
MOST_QUESTIONS = 10_000  # definitions are configuration; a larger table is refused, not cut


def respondent_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of due questions each response answered, what is missing, and its place among call-backs."""
    return completeness.response_completeness(stored_answers(spark, tables_dir))


def _due_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completeness.flag_due_answers(distinct_answers(spark, tables_dir), read_table(spark, tables_dir, "export_settings"),
                                         spec_from_tables(spark, tables_dir))


def applicable_answer_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality flags and verdict of the answers that were given or due; null for the others."""
    return _due_flags(spark, tables_dir).select("response_id", "ord", "applicable", *completeness.rules.ALL_FLAG_COLUMNS)


def enumerator_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers checked and pass rate per enumerator and quality dimension."""
    return completeness.enumerator_quality(_due_flags(spark, tables_dir), spec_from_tables(spark, tables_dir))


def category_capacity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses and their declared capacity and storage per district and category."""
    return fieldwork.category_capacity(submissions(spark, tables_dir), spec_from_tables(spark, tables_dir))


def district_sourcing_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses supplied and yearly kilograms per source district and business district."""
    return fieldwork.sourcing_flows(submissions(spark, tables_dir), spec_from_tables(spark, tables_dir))


def interview_travel_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast enumerators moved between consecutive interviews."""
    return fieldwork.travel_speeds(submissions(spark, tables_dir))


def simultaneous_interviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interviews that different enumerators held at the same time in one district."""
    return encounters.simultaneous_interviews(submissions(spark, tables_dir))


def nearby_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses within 200 metres of each other."""
    return encounters.nearby_businesses(submissions(spark, tables_dir))


def resubmission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each resubmission changed against the upload before it."""
    return fieldwork.resubmission_changes(submissions(spark, tables_dir))


def progress_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly uploads, new responses and audit failures per project; saves the report and returns it."""
    out = new_run_dir(spark, "progress_report")
    fieldwork.weekly_progress(submissions(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def survey_by_definition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates submissions of every defined form; saves the flagged long table and a wide table per form,
    and returns the long one."""
    questions = read_table(spark, tables_dir, "form_questions")
    layout = questions.select("form_id", "question_key").orderBy("form_id", "question_key").limit(MOST_QUESTIONS + 1).collect()
    if len(layout) > MOST_QUESTIONS:
        raise ValueError(f"more than {MOST_QUESTIONS} question definitions")
    out = new_run_dir(spark, "survey_by_definition")
    definitions.judge_answers(read_table(spark, tables_dir, "form_submissions"), questions).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    judged.select("submission_id", "form_id", F.inline("answers")).write.parquet(f"{out}/long")
    for form in sorted({row.form_id for row in layout}):
        keys = [row.question_key for row in layout if row.form_id == form]
        definitions.wide_answers(judged.where(F.col("form_id") == form), keys).write.parquet(f"{out}/wide_form_{form}")
    return spark.read.parquet(f"{out}/long").select("submission_id", "question_key", "value", "ok", "reason")


def fieldwork_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, respondents and audit failures per project, district and enumerator with all subtotals."""
    return summaries.fieldwork_subtotals(submissions(spark, tables_dir))


def active_respondents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores one small summary per project and day; from these alone, counts the respondents of each 28 days."""
    out = new_run_dir(spark, "active_respondents")
    summaries.daily_respondents(submissions(spark, tables_dir)).write.parquet(out)
    return summaries.respondents_in_spans(spark.read.parquet(out), SPAN_DAYS)


def district_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's name, learnt from its business addresses."""
    return districts.district_names(submissions(spark, tables_dir), spec_from_tables(spark, tables_dir))


def upstream_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All districts whose coffee reaches a district through main sources."""
    return districts.upstream_districts(submissions(spark, tables_dir), spec_from_tables(spark, tables_dir))


def questionnaire_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves every broken rule of the questionnaire; ``broken_rules`` stays callable from the session's SQL."""
    out = new_run_dir(spark, "questionnaire_rules")
    questionnaire_rules.violations(submissions(spark, tables_dir), spec_from_tables(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)
