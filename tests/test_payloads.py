"""Payloads that only look like JSON objects, repeated nested keys, and very large ages. All made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldform.functions.json import distinct_key_count, is_json_object
from fieldform.operators import audit, definitions, extract, fieldwork, pivot, respondents
from fieldform.operators.partitioning import spread
from fieldform.spec import VALUE_CHAIN
from fieldform.streaming.submissions import daily_counts

OBJECTS = {'{}': 0, ' {"a": 1, "b": {"c": [1]}} ': 2, '{"a": 1, "a": 2}': 1, '{"a": "}] x"}': 1}
OTHERS = ['{"a": 1} xyz', '{"a": 1}}', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": 1', '{"a": ', '[]', '""', 'null',
          'NaN', '', None, '{"a": 1}]']


def test_only_whole_objects_count(spark):
    rows = spark.createDataFrame([(t,) for t in [*OBJECTS, *OTHERS]], "t string")
    got = {r.t: (r.ok, r.n) for r in rows.select("t", is_json_object(F.col("t")).alias("ok"), distinct_key_count(F.col("t")).alias("n")).collect()}
    assert got == {t: (True, n) for t, n in OBJECTS.items()} | {t: (False, 0) for t in OTHERS}


def test_nested_repeated_key_keeps_its_last_value(spark):
    rows = spark.createDataFrame([
        ("a", '{"q_candidate_info": {"name": "Old", "phone": 12, "name": "New"}}'),
        ("b", '{"q_candidate_info": {"name": "X"}} tail'), ("c", '{"q_candidate_info": "{\\"name\\": \\"text\\"}"}')], "cce_id string, responses string")
    got = {r.cce_id: (r.candidate_name, r.candidate_phone) for r in extract.candidate_fields(rows).collect()}
    assert got == {"a": ("New", "12"), "b": (None, None), "c": (None, None)}


@pytest.mark.parametrize("age, reason", [
    ('"12345678901234567890"', "Invalid age: 12345678901234567890. Must be between 18 and 99"),
    ('9007199254740993', "Invalid age: 9007199254740993. Must be between 18 and 99"),
    ('"' + "9" * 40 + '"', f"Invalid age: {'9' * 40}. Must be between 18 and 99"),
    ('"+018"', None), ('99.9', None), ('100', "Invalid age: 100. Must be between 18 and 99"),
    ('"-5"', "Invalid age: -5. Must be between 18 and 99"), ('"old"', "Invalid value: 'old'. Must be numeric between 18-99")])
def test_age_reasons(spark, age, reason):
    rows = spark.createDataFrame([("a", '{"q_type_of_vca": "x", "q_vca_age": ' + age + "}")], "cce_id string, responses string")
    question = next(q for q, c in audit.CHECKS_BY_QUESTION.items() if c.column == "vca_age")
    assert [r.error_reason for r in audit.check_failures(rows, question).collect()] == [reason] * (reason is not None)


def test_response_with_unlisted_questions_keeps_its_row(spark):
    rows = spark.createDataFrame([("r1", 1, "q4_age", None, "30"), ("r2", 1, "something_else", None, "x")],
                                 "response_id string, ord int, question_key string, category string, value string")
    got = {r.response_id: r.q4_age for r in pivot.pivot_stored_by_question(rows, VALUE_CHAIN).collect()}
    assert got == {"r1": "30", "r2": None}
    assert {r.response_id for r in pivot.pivot_stored_by_category(rows, VALUE_CHAIN).collect()} == {"r1", "r2"}


def test_columns_follow_the_printed_form():
    columns = ["q10_new", "q2_vca_position", "q_candidate_name", "q22_type_of_coffee_all", "q1_type_of_vca__dq_pass", "response_id",
               "q22_type_of_coffee__dq_present", "q1_type_of_vca", "q22_type_of_coffee", "q1_type_of_vca__dq_contact_ok"]
    assert pivot.in_question_order(columns, ["response_id"], VALUE_CHAIN.column_order) == [
        "response_id", "q1_type_of_vca", "q1_type_of_vca__dq_contact_ok", "q1_type_of_vca__dq_pass", "q2_vca_position",
        "q22_type_of_coffee", "q22_type_of_coffee__dq_present", "q22_type_of_coffee_all", "q10_new", "q_candidate_name"]


def test_latest_upload_of_a_response(spark):
    rows = spark.createDataFrame([
        ("a", "r", "2024-02-01 10:00:00+00:00"), ("b", "r", "2024-10-01 10:00:00+00:00"), ("c", "r", "2024-10-01 09:00:00+00:00"),
        ("b", "r", "2024-10-01 10:00:00+00:00"), ("d", "s", None), ("e", None, None), ("f", None, None)], "cce_id string, response_id string, created string")
    assert sorted(r.cce_id for r in respondents.latest_extract_rows(rows).collect()) == ["b", "d", "e", "f"]


def test_days_are_utc_in_any_session(spark):
    at = dt.datetime(2024, 1, 1, 22, 30, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, at)], "submitted_by_id long, created timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Kampala")
    try:
        assert [r.day for r in daily_counts(rows).collect()] == [dt.date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_repeated_nested_keys_leave_a_document_readable(spark):
    rows = spark.createDataFrame([("a", "r", "2024-01-01", '{"x": {"k": 1, "k": 2}, "y": "40.0", "z": 1}'),
                                  ("b", "r", "2024-01-02", '{"x": {"k": 2}, "y": 40.0, "z": 2}')], "cce_id string, response_id string, created string, responses string")
    changes = fieldwork.resubmission_changes(rows.withColumn("created", F.col("created").cast("timestamp"))).collect()
    assert [(r.answer_key, r.old_value, r.new_value) for r in changes] == [("z", "1", "2")]


def test_repeated_nested_keys_leave_a_form_readable(spark):
    forms = spark.createDataFrame([(1, 7, None, '{"meta": {"k": 1, "k": 2}, "name": "Ana"}')], "submission_id long, form_id long, created timestamp, answers string")
    questions = spark.createDataFrame([(7, "name", "name", "text", True, None, None, None, None, None)],
                                      "form_id long, question_key string, field string, kind string, required boolean, options array<string>, "
                                      "min_value double, max_value double, required_when_field string, required_when_value string")
    assert definitions.judge_answers(forms, questions).first().answers[0].value == "Ana"


def test_text_after_a_document_spoils_it(spark):
    rows = spark.createDataFrame([("a", '{"q_vca_position": "Owner"} junk', "{}"), ("b", '{"q_vca_position": "Owner"}', '{"name": "Bo"} junk')],
                                 "cce_id string, responses string, farmer_responses string")
    got = {r.cce_id: (r.q_vca_position, r.fr_name) for r in extract.submissions_to_extract(rows, VALUE_CHAIN).collect()}
    assert got == {"a": (None, None), "b": ("Owner", None)}


def test_spreading_runs_no_shuffle(spark, small_dir):
    """Only building the plan: no job may start."""
    table = spark.read.parquet(f"{small_dir}/raw_extract.parquet")
    spark.sparkContext.setJobGroup("spreading", "spreading")
    spread(respondents.latest_extract_rows(table), table)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("spreading")
    spark.sparkContext.setJobGroup("other", "other")
    assert list(started) == []
