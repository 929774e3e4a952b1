"""Audit checks over submission payloads: twelve checks, a failure log and its summaries.

The audit view parses each answer document once (a repeated key keeps its last value) and keeps
the submissions whose ``q_type_of_vca`` is present and not null. Every check is a pair of
Columns over the view: the checked value as text and the failure reason (null on a pass). The
failure log evaluates all twelve in one pass and emits only failing rows with ``inline``.

Row numbers are the lines of a dump file with a header, ordered by ``cce_id``: 2 plus the number
of submissions with a smaller ``cce_id``, counted over all submissions, not only those in scope.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions.json import (
    variant_is_boolean, variant_is_number, variant_member, variant_present, variant_text,
)
from fieldform.functions.text import strip_text
from fieldform.operators.computed import with_computed, with_members
from fieldform.operators.order import dump_row_numbers

# Audit view column -> answer document key (candidate fields are members of q_candidate_info).
VIEW_FIELDS = (
    ("vca_type", "q_type_of_vca"),
    ("vca_position", "q_vca_position"),
    ("vca_full_name", "q_candidate_info.name"),
    ("vca_age", "q_vca_age"),
    ("vca_gender", "q_vca_gender"),
    ("vca_phone_number", "q_candidate_info.phone"),
    ("vca_email", "q_vca_email_address"),
    ("has_national_id", "q_vca_id_number_available"),
    ("national_id_number", "q_vca_id_number"),
    ("photo_id_card", "q_photo_id_card"),
    ("legally_registered", "q_legally_registered"),
    ("tin_number", "q_tin_number"),
)

# A strict e-mail address: local part, '@', domain with a dot and a top-level part of letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


@dataclass(frozen=True)
class Check:
    question: str
    column: str
    question_text: str
    valid_options: str
    # view -> reason Column (null on a pass)
    reason: Callable[[], Column]


def _v(name: str) -> Column:
    return F.col(f"_t_{name}")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_text(c) == "")


def _choice(column: str, options: tuple[str, ...], any_case: bool, missing_if_null: bool = True) -> Callable[[], Column]:
    def reason() -> Column:
        v = _v(column)
        t = strip_text(v)
        ok = F.lower(t).isin([o.lower() for o in options]) if any_case else t.isin(list(options))
        listed = ", ".join(options)
        invalid = F.format_string(f"Invalid value: '%s'. Must be one of: {listed}", v)
        missing = _missing(v) if missing_if_null else (v == "")
        return F.when(missing, F.lit("Missing value")).when(v.isNotNull() & ~ok, invalid)
    return reason


def _yes_no(column: str) -> Callable[[], Column]:
    def reason() -> Column:
        v = _v(column)
        ok = strip_text(v).isin("Yes", "No")
        return F.when(_missing(v), F.lit("Missing value")).when(
            ~ok, F.format_string("Invalid value: '%s'. Must be Yes or No", v))
    return reason


def _required(column: str) -> Callable[[], Column]:
    return lambda: F.when(_blank(_v(column)), F.lit("Missing value"))


def _age() -> Column:
    v = _v("vca_age")
    raw = F.col("_age")
    # Whole numbers are judged as text, so none is too large. A JSON number with a point or an
    # exponent is truncated toward zero; a JSON boolean counts as 1 or 0.
    as_int = F.when(variant_is_number(raw), F.try_variant_get(raw, "$", "double").try_cast("long").cast("decimal(38,0)")) \
        .when(variant_is_boolean(raw), F.try_variant_get(raw, "$", "boolean").cast("int").cast("decimal(38,0)"))
    trimmed = strip_text(v)
    whole = F.regexp_replace(F.regexp_replace(trimmed, r"^(-?)\+?0*(?=[0-9])", "$1"), "^-0$", "0")
    n = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), whole).when(
        variant_is_number(raw) | variant_is_boolean(raw), as_int.cast("string"))
    return (F.when(_missing(v), F.lit("Missing value"))
            .when(n.isNull(), F.format_string("Invalid value: '%s'. Must be numeric between 18-99", v))
            .when(~n.rlike("^(1[89]|[2-9][0-9])$"), F.format_string("Invalid age: %s. Must be between 18 and 99", n)))


def _required_if_yes(trigger: str, column: str, message: str) -> Callable[[], Column]:
    return lambda: F.when((strip_text(_v(trigger)) == "Yes") & _blank(_v(column)), F.lit(message))


def _photo() -> Column:
    raw = F.col("_photo")
    truthy = (variant_is_boolean(raw) & F.coalesce(F.try_variant_get(raw, "$", "boolean"), F.lit(False))) | (
        variant_is_number(raw) & (F.try_variant_get(raw, "$", "double") == 1.0))
    return F.when((strip_text(_v("has_national_id")) == "Yes") & ~F.coalesce(truthy, F.lit(False)),
                  F.lit("Missing photo of National ID (required when Q8=Yes)"))


def _email() -> Column:
    v = _v("vca_email")
    t = strip_text(v)
    return F.when(~_missing(v) & ~t.rlike(EMAIL_PATTERN), F.format_string("Invalid email format: '%s'", t))


# The twelve checks: question, view column, question text, valid options, rule.
CHECKS = (
    Check("Q1", "vca_type", "What is the type of the VCA?", "Individual, Registered Company, Cooperative",
          _choice("vca_type", ("Individual", "Registered Company", "Cooperative"), any_case=True,
                  missing_if_null=False)),
    Check("Q2", "vca_position", "What is the position of the VCA representative?", "Owner, Manager",
          _choice("vca_position", ("Owner", "Manager"), any_case=True)),
    Check("Q3", "vca_full_name", "VCA full name", "Required text field", _required("vca_full_name")),
    Check("Q4", "vca_age", "VCA age", "18-99", _age),
    Check("Q5", "vca_gender", "VCA gender", "Male, Female", _choice("vca_gender", ("Male", "Female"), any_case=False)),
    Check("Q6", "vca_phone_number", "VCA phone number", "Required phone number", _required("vca_phone_number")),
    Check("Q7", "vca_email", "VCA email", "Valid email format (optional)", _email),
    Check("Q8", "has_national_id", "Does VCA have National ID?", "Yes, No", _yes_no("has_national_id")),
    Check("Q9", "national_id_number", "National ID number", "Required when Q8=Yes",
          _required_if_yes("has_national_id", "national_id_number",
                           "Missing National ID number (required when Q8=Yes)")),
    Check("Q10", "photo_id_card", "Photo of National ID", "Required when Q8=Yes", _photo),
    Check("Q11", "legally_registered", "Is VCA legally registered?", "Yes, No", _yes_no("legally_registered")),
    Check("Q12", "tin_number", "TIN number", "Required when Q11=Yes",
          _required_if_yes("legally_registered", "tin_number", "Missing TIN number (required when Q11=Yes)")),
)
CHECKS_BY_QUESTION = {c.question: c for c in CHECKS}


def parsed_view(submissions: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every submission with its audited answers as text (``_t_<view column>``), the typed age
    and photo answers, and ``_in_scope``. Each document is parsed once; numbering is added separately."""
    parsed = with_members(submissions, sorted({k.split(".")[0] for _, k in VIEW_FIELDS}))
    d = F.col("_doc")
    values = {}
    for name, key in VIEW_FIELDS:
        parent, _, member = key.partition(".")
        values[f"_v_{name}"] = variant_member(d[parent], member) if member else d[parent]
    found = with_computed(parsed.select("cce_id", *extra_columns, "_doc"), values)
    texts = {f"_t_{name}": variant_text(F.col(f"_v_{name}")) for name, _ in VIEW_FIELDS}
    return with_computed(found, texts).select(
        "cce_id", *extra_columns, *texts, F.col("_v_vca_age").alias("_age"), F.col("_v_photo_id_card").alias("_photo"),
        variant_present(F.col("_v_vca_type")).alias("_in_scope"))


def with_row_numbers(rows: DataFrame, submissions: DataFrame) -> DataFrame:
    """``rows`` with the dump row number of their upload, counted over all submissions.

    Only the ids are sorted and numbered; the numbers then join the rows that are reported.
    """
    return rows.join(dump_row_numbers(submissions), "cce_id")


def audit_view(submissions: DataFrame) -> DataFrame:
    """The twelve audited answers of each in-scope submission, with its dump row number.
    ``response_id`` is the submission's ``cce_id``."""
    v = with_row_numbers(parsed_view(submissions).where("_in_scope"), submissions)
    return v.select("row_number", F.col("cce_id").alias("response_id"),
                    *[F.col(f"_t_{name}").alias(name) for name, _ in VIEW_FIELDS])


def check_failures(submissions: DataFrame, question: str) -> DataFrame:
    """The failing rows of one check: row_number, response_id, current_value, error_reason."""
    check = CHECKS_BY_QUESTION[question]
    failed = parsed_view(submissions).where("_in_scope").select(
        "cce_id", F.col(f"_t_{check.column}").alias("current_value"), check.reason().alias("error_reason")
    ).where(F.col("error_reason").isNotNull())
    return with_row_numbers(failed, submissions).select(
        "row_number", F.col("cce_id").alias("response_id"), "current_value", "error_reason")


def _failure_entries() -> Column:
    return F.array(*[
        F.struct(F.lit(c.question).alias("question"), F.lit(c.question_text).alias("question_text"),
                 F.col(f"_t_{c.column}").alias("current_value"), c.reason().alias("error_reason"),
                 F.lit(c.valid_options).alias("valid_options"))
        for c in CHECKS
    ])


def judged(submissions: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every submission with ``in_scope`` and ``failures``, the checks it fails in their order (null when
    out of scope). Each document is parsed once for all twelve checks."""
    failed = F.filter(_failure_entries(), lambda e: e["error_reason"].isNotNull())
    checked = with_computed(parsed_view(submissions, extra_columns), {"failures": F.when(F.col("_in_scope"), failed)})
    return checked.select("cce_id", *extra_columns, F.col("_in_scope").alias("in_scope"), "failures")


def failure_log(judged_rows: DataFrame, submissions: DataFrame) -> DataFrame:
    """The failure log: one row per failed check of each submission in ``judged_rows``."""
    numbered = with_row_numbers(judged_rows.where(F.size("failures") > 0).select("cce_id", "failures"), submissions)
    exploded = numbered.select("row_number", F.col("cce_id").alias("response_id"), F.inline("failures"))
    return exploded.select("question", "question_text", "row_number", "response_id", "current_value",
                           "error_reason", "valid_options")


def pass_rates(judged_rows: DataFrame) -> DataFrame:
    """Per check: in-scope submissions checked, passed and failed, with percentages rounded half
    to even to one decimal. One aggregate; all twelve checks appear."""
    failed = F.col("failures.question")
    totals = judged_rows.where("in_scope").agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.array_contains(failed, c.question)).alias(f"_f_{c.question}") for c in CHECKS])
    rows = F.array(*[F.struct(F.lit(c.question).alias("question"), F.col(f"_f_{c.question}").alias("failed"))
                     for c in CHECKS])
    out = totals.select("checked", F.inline(rows)).withColumn("passed", F.col("checked") - F.col("failed"))
    pct = lambda x: F.when(F.col("checked") > 0, F.bround(F.col(x) * 100.0 / F.col("checked"), 1))
    return out.select("question", "checked", "passed", "failed", pct("passed").alias("pass_pct"),
                      pct("failed").alias("fail_pct"))


def failures_by_question(judged_rows: DataFrame) -> DataFrame:
    """Failure-log rows per question; questions without failures do not appear."""
    return judged_rows.select(F.explode("failures.question").alias("question")).groupBy("question").agg(F.count(F.lit(1)).alias("failures"))


def failure_preview(log: DataFrame, per_question: int = 5) -> DataFrame:
    """The first ``per_question`` failures of each check in dump order.

    The filter on ``row_number()`` lets Spark keep only the top rows per question in every map
    task before the shuffle, so a check that fails on most submissions stays cheap.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("question").orderBy("row_number")
    ranked = log.select("question", "row_number", "response_id", "error_reason",
                        F.row_number().over(w).alias("_k"))
    return ranked.where(F.col("_k") <= per_question).drop("_k")


def enumerator_failure_rates(submissions: DataFrame) -> DataFrame:
    """Per enumerator: in-scope submissions checked, those failing at least one check, and the
    share failing. A partial aggregate, so a busy enumerator costs one row per map task."""
    v = judged(submissions, ("submitted_by_id",)).where("in_scope")
    agg = v.groupBy("submitted_by_id").agg(F.count(F.lit(1)).alias("checked"),
                                           F.count_if(F.size("failures") > 0).alias("failed"))
    return agg.select("submitted_by_id", F.col("checked").cast("long"), F.col("failed").cast("long"),
                      (F.col("failed") / F.col("checked")).alias("fail_rate"))
