"""Which questions a respondent had to answer, and the quality of what they answered or owed.

Some questions are always due, some only after another answer, and some once per selected business
category. A blank answer to a question that was not due is no fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions import sql
from fieldform.functions.text import clean_text
from fieldform.operators import rules
from fieldform.operators.order import global_rank
from fieldform.sources.tables import save_shared
from fieldform.spec import Questionnaire

ALWAYS_DUE = ("q1_type_of_vca", "q2_vca_position", "q3_full_name", "q4_age", "q5_gender", "q6_phone_number",
              "q8_has_national_id", "q11_is_legally_registered", "q13_business_category", "q28_vca_gps_latitude",
              "q28_vca_gps_longitude")
DUE_AFTER_YES = {rules.HAS_ID_KEY: "q9_national_id_number", rules.REGISTERED_KEY: "q12_tin_number"}
DUE_FOR_CATEGORY = {"other": ("q14_other_business_category",),
                    "hs": ("q20_hullers_operated", "q21_total_processing_per_year")}
# Due once per selected category; the second group is not asked for the category ``other``.
PER_CATEGORY = ("q15_business_name", "q16_business_address", "q18_max_operating_capacity", "q19_max_storage")
PER_NAMED_CATEGORY = ("q22_type_of_coffee", "q23_coffee_form", "q24_districts_received_from",
                      "q25_annual_kgs_received", "q26_receive_coffee_from")


def _texts(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def _per_category(key: str, categories: Column) -> Column:
    return F.transform(categories, lambda c: F.concat(F.lit(f"{key}__"), c))


def due_key() -> Column:
    """The name under which an answer counts: ``question__category`` where it is due per category."""
    q = F.col("question_key")
    return F.when(q.isin(*PER_CATEGORY, *PER_NAMED_CATEGORY), F.concat(q, F.lit("__"), F.col("category"))).otherwise(q)


def due_questions(answers: DataFrame) -> DataFrame:
    """(response_id, due, given): the questions each response had to answer, and those it did answer.

    One aggregate whose sets are bounded by the questionnaire. Copies of rows change nothing.
    """
    q, v = F.col("question_key"), clean_text(F.col("value"))
    said_yes = [F.max((q == key) & (F.lower(v) == "yes")).alias(f"_yes_{key}") for key in DUE_AFTER_YES]
    seen = answers.groupBy("response_id").agg(
        F.collect_set(F.when(v.isNotNull(), due_key())).alias("given"),
        F.collect_set(F.when(q == rules.CATEGORY_KEY, F.col("category"))).alias("_selected"), *said_yes)
    none = _texts(())
    due = [_texts(ALWAYS_DUE)]
    due += [F.when(F.col(f"_yes_{key}"), _texts((then,))).otherwise(none) for key, then in DUE_AFTER_YES.items()]
    due += [F.when(F.array_contains("_selected", c), _texts(keys)).otherwise(none) for c, keys in DUE_FOR_CATEGORY.items()]
    for key in PER_CATEGORY + PER_NAMED_CATEGORY:
        asked = F.col("_selected") if key in PER_CATEGORY else F.array_remove("_selected", "other")
        due.append(_per_category(key, asked))
    return seen.select("response_id", F.concat(*due).alias("due"), "given")


def response_completeness(answers: DataFrame) -> DataFrame:
    """Per response: questions due and answered, the share, what is missing, and its place in the list of
    interviews to call back (the least complete first; equal shares have equal places)."""
    missing = F.sort_array(F.array_except("due", "given"))
    found = due_questions(answers).select("response_id", F.size("due").cast("long").alias("applicable"), missing.alias("missing"))
    answered = F.col("applicable") - F.size("missing")
    shares = save_shared(found.select("response_id", "applicable", answered.alias("answered"),
                                      (answered / F.col("applicable")).alias("share"), "missing"), "completeness")
    return global_rank(shares, [F.col("share").asc()], "call_rank", dense_keys=["share"])


def flag_due_answers(answers: DataFrame, labelled: DataFrame, spec: Questionnaire) -> DataFrame:
    """The distinct long table with ``applicable`` and the quality flags of applicable answers.

    An answer is applicable when it was given or due; all flags of other answers are null. ``labelled``
    (response_id, label_categories) says whose per-category values start with a category label, which is
    left out before judging. Commas in numbers group digits: ``1,200`` is 1200.
    """
    known = answers.join(due_questions(answers).select("response_id", "due"), "response_id").join(
        labelled.select("response_id", "label_categories"), "response_id", "left")
    label = F.concat(F.upper("category"), F.lit(": "))
    has_label = F.col("label_categories") & (F.col("category") != "all") & F.startswith("value", label)
    bare = F.when(has_label, F.substr(F.col("value"), F.length(label) + 1)).otherwise(F.col("value"))
    applicable = F.col("value").isNotNull() | F.coalesce(F.array_contains(F.col("due"), due_key()), F.lit(False))
    rows = known.select(*[c for c in answers.columns if c != "value"], applicable.alias("applicable"), bare.alias("value"))
    flagged = rules.flag_stored_answers(rows, spec, number=sql.lenient_number("replace(value, ',', '')"))
    flags = [F.when(F.col("applicable"), F.col(c)).alias(c) for c in rules.ALL_FLAG_COLUMNS]
    return flagged.select(*rows.columns, *flags)


def enumerator_quality(flagged: DataFrame, spec: Questionnaire) -> DataFrame:
    """Per enumerator and quality flag: applicable answers that the flag's rules read, those that pass, and
    the pass rate. ``dq_present`` and ``dq_pass`` read every answer."""
    names = [*rules.FLAGS, "dq_pass"]
    read = {f: sorted({k for r in rules.rules_for(spec) if r.flag == f for k in r.keys}) for f in names}
    checked = {f: F.col("question_key").isin(keys) if keys else F.lit(True) for f, keys in read.items()}
    totals = flagged.where("applicable").groupBy("submitted_by_id").agg(
        *[F.count_if(c).alias(f"_c_{f}") for f, c in checked.items()],
        *[F.count_if(c & F.col(f)).alias(f"_p_{f}") for f, c in checked.items()])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"_c_{f}").alias("checked"), F.col(f"_p_{f}").alias("passed"))
                     for f in names])
    return totals.select("submitted_by_id", F.inline(rows)).where("checked > 0").withColumn(
        "pass_rate", F.col("passed") / F.col("checked"))
