"""The audit of submission payloads: its view, the twelve checks, the failure log and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.operators import audit
from fieldform.plans.common import submissions
from fieldform.sources.files import read_text_csv, write_csv
from fieldform.sources.tables import new_run_dir, run_stamp


def audit_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve audited answers of each in-scope submission, with its dump row number."""
    return audit.audit_view(submissions(spark, tables_dir))


def _failures(spark: SparkSession, tables_dir: str, question: str) -> DataFrame:
    return audit.check_failures(submissions(spark, tables_dir), question)


def audit_type_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 failures: the business type is missing or not an allowed type (any case)."""
    return _failures(spark, tables_dir, "Q1")


def audit_position_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q2 failures: the representative's position is missing or not Owner / Manager (any case)."""
    return _failures(spark, tables_dir, "Q2")


def audit_name_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q3 failures: the candidate's full name is missing."""
    return _failures(spark, tables_dir, "Q3")


def audit_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q4 failures: the age is missing, not an integer, or outside 18 to 99."""
    return _failures(spark, tables_dir, "Q4")


def audit_gender_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q5 failures: gender is missing or not exactly Male / Female."""
    return _failures(spark, tables_dir, "Q5")


def audit_phone_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q6 failures: the candidate's phone is missing."""
    return _failures(spark, tables_dir, "Q6")


def audit_email_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q7 failures: a given email does not match the strict address pattern."""
    return _failures(spark, tables_dir, "Q7")


def audit_has_id_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q8 failures: the national-id question is not answered exactly Yes or No."""
    return _failures(spark, tables_dir, "Q8")


def audit_id_required_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q9 failures: Q8 is Yes but no national id number is given."""
    return _failures(spark, tables_dir, "Q9")


def audit_photo_required_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q10 failures: Q8 is Yes but no national-id photo is recorded."""
    return _failures(spark, tables_dir, "Q10")


def audit_registered_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q11 failures: the legal-registration question is not answered exactly Yes or No."""
    return _failures(spark, tables_dir, "Q11")


def audit_tin_required_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q12 failures: Q11 is Yes but no tax number is given."""
    return _failures(spark, tables_dir, "Q12")


def audit_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: in-scope submissions checked, passed and failed, with percentages."""
    return audit.pass_rates(audit.judged(submissions(spark, tables_dir)))


def audit_failures_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-log rows per question (questions with failures only)."""
    return audit.failures_by_question(audit.judged(submissions(spark, tables_dir)))


def audit_failure_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five failures of each check, in dump order."""
    subs = submissions(spark, tables_dir)
    return audit.failure_preview(audit.failure_log(audit.judged(subs), subs))


def enumerator_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enumerator: in-scope submissions, those failing any check, and the failing share."""
    return audit.enumerator_failure_rates(submissions(spark, tables_dir))


def audit_failure_log_job(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """The whole audit run: the failure log with question texts as CSV (nothing when empty), and
    pass-rate, per-question and preview summaries, all under one run-stamped folder.

    The checks' outcome is saved once per submission; the log and the summaries are read from that
    copy, so the payloads are parsed a single time. Returns the saved log.
    """
    subs = submissions(spark, tables_dir)
    out = new_run_dir(spark, "audit_failure_log", stamp or run_stamp())
    audit.judged(subs).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    audit.failure_log(judged, subs).write.parquet(f"{out}/log")
    log = spark.read.parquet(f"{out}/log")
    write_csv(log, f"{out}/failed_checks_csv", skip_empty=True)
    audit.pass_rates(judged).write.parquet(f"{out}/pass_rates")
    audit.failures_by_question(judged).write.parquet(f"{out}/failures_by_question")
    audit.failure_preview(log).write.parquet(f"{out}/preview")
    return log


def csv_dump_audit_job(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Saves the submissions as a CSV dump and audits the dump as read back: which of the twelve checks
    each upload fails (null when out of scope). The failure log is saved as CSV, nothing when empty."""
    out = new_run_dir(spark, "csv_dump_audit", stamp or run_stamp())
    write_csv(submissions(spark, tables_dir), f"{out}/dump")
    audit.judged(read_text_csv(spark, f"{out}/dump")).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    write_csv(audit.failure_log(judged, judged), f"{out}/failed_checks_csv", skip_empty=True)
    return judged.select("cce_id", "in_scope", F.col("failures.question").alias("failed_questions"))


# ---- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------
#
# The view reads each payload's members with json_each so that a repeated key keeps its last
# value, and spells strings as they are and other values as JSON text.

_MEMBER_TEXT = "CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({v}, '$') WHEN {t} <> 'NULL' THEN CAST({v} AS VARCHAR) END"

_AUDIT_KEYS = ("q_type_of_vca", "q_vca_position", "q_candidate_info", "q_vca_age", "q_vca_gender",
               "q_vca_email_address", "q_vca_id_number_available", "q_vca_id_number", "q_photo_id_card",
               "q_legally_registered", "q_tin_number")


def _member(key: str) -> str:
    return _MEMBER_TEXT.format(t=f"max(CASE WHEN key = '{key}' THEN type END)", v=f"max(CASE WHEN key = '{key}' THEN value END)")


def _candidate(member: str) -> str:
    c = "cand"
    return (f"CASE WHEN try(json_type({c})) = 'OBJECT' THEN "
            + _MEMBER_TEXT.format(t=f"json_type({c}, '$.{member}')", v=f"json_extract({c}, '$.{member}')") + " END")


AUDIT_VIEW_SQL = f"""
WITH numbered AS (SELECT cce_id, submitted_by_id, responses, CAST(row_number() OVER (ORDER BY cce_id) + 1 AS BIGINT) AS row_number
                  FROM submissions),
objects AS (SELECT * FROM numbered WHERE json_valid(responses) AND try(json_type(responses)) = 'OBJECT'),
members AS (SELECT o.cce_id, e.key, arg_max(e.value, e.id) AS value, arg_max(e.type, e.id) AS type
            FROM objects o, json_each(o.responses) e
            WHERE e.key IN ({', '.join(f"'{k}'" for k in _AUDIT_KEYS)}) GROUP BY o.cce_id, e.key),
wide AS (SELECT cce_id,
    {_member('q_type_of_vca')} AS vca_type, {_member('q_vca_position')} AS vca_position,
    max(CASE WHEN key = 'q_candidate_info' THEN value END) AS cand,
    {_member('q_vca_age')} AS vca_age, max(CASE WHEN key = 'q_vca_age' THEN type END) AS age_type,
    max(CASE WHEN key = 'q_vca_age' THEN value END) AS age_json,
    {_member('q_vca_gender')} AS vca_gender, {_member('q_vca_email_address')} AS vca_email,
    {_member('q_vca_id_number_available')} AS has_national_id, {_member('q_vca_id_number')} AS national_id_number,
    {_member('q_photo_id_card')} AS photo_id_card, max(CASE WHEN key = 'q_photo_id_card' THEN type END) AS photo_type,
    {_member('q_legally_registered')} AS legally_registered, {_member('q_tin_number')} AS tin_number,
    bool_or(key = 'q_type_of_vca' AND type <> 'NULL') AS in_scope
  FROM members GROUP BY cce_id),
audit AS (SELECT n.row_number, n.submitted_by_id, w.cce_id AS response_id, w.vca_type, w.vca_position,
                 {_candidate('name')} AS vca_full_name, w.vca_age, w.age_type, w.age_json, w.vca_gender,
                 {_candidate('phone')} AS vca_phone_number, w.vca_email, w.has_national_id, w.national_id_number,
                 w.photo_id_card, w.photo_type, w.legally_registered, w.tin_number
          FROM wide w JOIN numbered n USING (cce_id) WHERE w.in_scope)
"""

_TRIMMED = r"regexp_replace(regexp_replace({c}, '^[\s\p{{Z}}]+', ''), '[\s\p{{Z}}]+$', '')"


def _t(c: str) -> str:
    return _TRIMMED.format(c=c)


_AGE_NUMBER = (f"CASE WHEN age_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(trunc(CAST(age_json AS DOUBLE)) AS HUGEINT) "
               f"WHEN age_type = 'BOOLEAN' THEN CASE WHEN age_json = 'true' THEN 1 ELSE 0 END "
               f"WHEN age_type = 'VARCHAR' AND regexp_full_match({_t('vca_age')}, '[+-]?[0-9]+') "
               f"THEN TRY_CAST({_t('vca_age')} AS HUGEINT) END")

_REASONS = {
    "Q1": ("vca_type", f"""CASE WHEN vca_type = '' THEN 'Missing value'
        WHEN vca_type IS NOT NULL AND lower({_t('vca_type')}) NOT IN ('individual', 'registered company', 'cooperative')
        THEN 'Invalid value: ''' || vca_type || '''. Must be one of: Individual, Registered Company, Cooperative' END"""),
    "Q2": ("vca_position", f"""CASE WHEN vca_position IS NULL OR vca_position = '' THEN 'Missing value'
        WHEN lower({_t('vca_position')}) NOT IN ('owner', 'manager')
        THEN 'Invalid value: ''' || vca_position || '''. Must be one of: Owner, Manager' END"""),
    "Q3": ("vca_full_name", f"CASE WHEN vca_full_name IS NULL OR {_t('vca_full_name')} = '' THEN 'Missing value' END"),
    "Q4": ("vca_age", f"""CASE WHEN vca_age IS NULL OR vca_age = '' THEN 'Missing value'
        WHEN ({_AGE_NUMBER}) IS NULL THEN 'Invalid value: ''' || vca_age || '''. Must be numeric between 18-99'
        WHEN ({_AGE_NUMBER}) < 18 OR ({_AGE_NUMBER}) > 99
        THEN 'Invalid age: ' || CAST(({_AGE_NUMBER}) AS VARCHAR) || '. Must be between 18 and 99' END"""),
    "Q5": ("vca_gender", f"""CASE WHEN vca_gender IS NULL OR vca_gender = '' THEN 'Missing value'
        WHEN {_t('vca_gender')} NOT IN ('Male', 'Female')
        THEN 'Invalid value: ''' || vca_gender || '''. Must be one of: Male, Female' END"""),
    "Q6": ("vca_phone_number", f"CASE WHEN vca_phone_number IS NULL OR {_t('vca_phone_number')} = '' THEN 'Missing value' END"),
    "Q7": ("vca_email", f"""CASE WHEN vca_email IS NOT NULL AND vca_email <> ''
        AND NOT regexp_full_match({_t('vca_email')}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
        THEN 'Invalid email format: ''' || {_t('vca_email')} || '''' END"""),
    "Q8": ("has_national_id", f"""CASE WHEN has_national_id IS NULL OR has_national_id = '' THEN 'Missing value'
        WHEN {_t('has_national_id')} NOT IN ('Yes', 'No')
        THEN 'Invalid value: ''' || has_national_id || '''. Must be Yes or No' END"""),
    "Q9": ("national_id_number", f"""CASE WHEN {_t('has_national_id')} = 'Yes'
        AND (national_id_number IS NULL OR {_t('national_id_number')} = '')
        THEN 'Missing National ID number (required when Q8=Yes)' END"""),
    "Q10": ("photo_id_card", f"""CASE WHEN {_t('has_national_id')} = 'Yes'
        AND NOT coalesce((photo_type = 'BOOLEAN' AND photo_id_card = 'true')
                         OR (photo_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(photo_id_card AS DOUBLE) = 1), false)
        THEN 'Missing photo of National ID (required when Q8=Yes)' END"""),
    "Q11": ("legally_registered", f"""CASE WHEN legally_registered IS NULL OR legally_registered = '' THEN 'Missing value'
        WHEN {_t('legally_registered')} NOT IN ('Yes', 'No')
        THEN 'Invalid value: ''' || legally_registered || '''. Must be Yes or No' END"""),
    "Q12": ("tin_number", f"""CASE WHEN {_t('legally_registered')} = 'Yes' AND (tin_number IS NULL OR {_t('tin_number')} = '')
        THEN 'Missing TIN number (required when Q11=Yes)' END"""),
}


def _check_sql(question: str) -> str:
    column, reason = _REASONS[question]
    return (AUDIT_VIEW_SQL + f", judged AS (SELECT row_number, response_id, {column} AS current_value, {reason} AS error_reason "
            "FROM audit) SELECT * FROM judged WHERE error_reason IS NOT NULL")


AUDIT_VIEW_QUERY_SQL = AUDIT_VIEW_SQL + """SELECT row_number, response_id, vca_type, vca_position, vca_full_name, vca_age,
    vca_gender, vca_phone_number, vca_email, has_national_id, national_id_number, photo_id_card, legally_registered,
    tin_number FROM audit"""

AUDIT_TYPE_CHOICE_SQL = _check_sql("Q1")
AUDIT_POSITION_CHOICE_SQL = _check_sql("Q2")
AUDIT_NAME_REQUIRED_SQL = _check_sql("Q3")
AUDIT_AGE_RANGE_SQL = _check_sql("Q4")
AUDIT_GENDER_CHOICE_SQL = _check_sql("Q5")
AUDIT_PHONE_REQUIRED_SQL = _check_sql("Q6")
AUDIT_EMAIL_PATTERN_SQL = _check_sql("Q7")
AUDIT_HAS_ID_CHOICE_SQL = _check_sql("Q8")
AUDIT_ID_REQUIRED_IF_SQL = _check_sql("Q9")
AUDIT_PHOTO_REQUIRED_IF_SQL = _check_sql("Q10")
AUDIT_REGISTERED_CHOICE_SQL = _check_sql("Q11")
AUDIT_TIN_REQUIRED_IF_SQL = _check_sql("Q12")

_ALL_FAILURES = AUDIT_VIEW_SQL + ", log AS (" + " UNION ALL ".join(
    f"SELECT '{q}' AS question, row_number, response_id, submitted_by_id, {col} AS current_value, {reason} AS error_reason FROM audit"
    for q, (col, reason) in _REASONS.items()) + ") "

AUDIT_FAILURES_BY_QUESTION_SQL = _ALL_FAILURES + """SELECT question, count(*) AS failures FROM log
WHERE error_reason IS NOT NULL GROUP BY question"""

AUDIT_FAILURE_PREVIEW_SQL = _ALL_FAILURES + """, f AS (SELECT question, row_number, response_id, error_reason,
    row_number() OVER (PARTITION BY question ORDER BY row_number) AS k FROM log WHERE error_reason IS NOT NULL)
SELECT question, row_number, response_id, error_reason FROM f WHERE k <= 5"""

AUDIT_PASS_RATES_SQL = _ALL_FAILURES + """, c AS (SELECT count(*) AS checked FROM audit),
q AS (SELECT question, count(error_reason) AS failed FROM log GROUP BY question)
SELECT question, checked, checked - failed AS passed, failed,
       CASE WHEN checked > 0 THEN round_even(100.0 * (checked - failed) / checked, 1) END AS pass_pct,
       CASE WHEN checked > 0 THEN round_even(100.0 * failed / checked, 1) END AS fail_pct
FROM q, c"""

ENUMERATOR_FAILURE_RATES_SQL = _ALL_FAILURES + """, s AS (SELECT response_id, submitted_by_id,
    bool_or(error_reason IS NOT NULL) AS failed FROM log GROUP BY response_id, submitted_by_id)
SELECT submitted_by_id, count(*) AS checked, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE failed) / count(*) AS fail_rate FROM s GROUP BY submitted_by_id"""

AUDIT_FAILURE_LOG_SQL = _ALL_FAILURES + """, texts(question, question_text, valid_options) AS (VALUES
  ('Q1', 'What is the type of the VCA?', 'Individual, Registered Company, Cooperative'),
  ('Q2', 'What is the position of the VCA representative?', 'Owner, Manager'),
  ('Q3', 'VCA full name', 'Required text field'), ('Q4', 'VCA age', '18-99'), ('Q5', 'VCA gender', 'Male, Female'),
  ('Q6', 'VCA phone number', 'Required phone number'), ('Q7', 'VCA email', 'Valid email format (optional)'),
  ('Q8', 'Does VCA have National ID?', 'Yes, No'), ('Q9', 'National ID number', 'Required when Q8=Yes'),
  ('Q10', 'Photo of National ID', 'Required when Q8=Yes'), ('Q11', 'Is VCA legally registered?', 'Yes, No'),
  ('Q12', 'TIN number', 'Required when Q11=Yes'))
SELECT question, question_text, row_number, response_id, current_value, error_reason, valid_options
FROM log JOIN texts USING (question) WHERE error_reason IS NOT NULL"""
