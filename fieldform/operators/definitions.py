"""Validation of any questionnaire's submissions from a stored definition of its questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions.json import is_json_object, let_last_key_win, variant_present, variant_text, variant_type
from fieldform.functions.numbers import lenient_number
from fieldform.functions.text import clean_text

QUESTION = ("question_key", "field", "kind", "required", "options", "min_value", "max_value", "required_when_field",
            "required_when_value")


def _scalar_text(v: Column) -> Column:
    t = variant_type(v)
    return F.when(variant_present(v) & ~t.startswith("OBJECT") & ~t.startswith("ARRAY"), clean_text(variant_text(v)))


def answer_items(v: Column) -> Column:
    """The items of an answer: one for a text, number or boolean, a list's own in order, else none. Items are
    trimmed and blank ones dropped."""
    listed = F.transform(F.try_variant_get(v, "$", "array<variant>"), _scalar_text)
    return F.array_compact(F.when(variant_present(v) & variant_type(v).startswith("ARRAY"), listed).otherwise(F.array(_scalar_text(v))))


def judge_answers(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Every submission of a defined form with ``answers``: per question its key, value, ok and reason.

    ``questions`` has one row per question; a form's questions travel together, so each document is parsed
    once. A repeated member keeps its last value.
    """
    let_last_key_win(submissions.sparkSession)
    forms = questions.groupBy("form_id").agg(F.sort_array(F.collect_list(F.struct(*QUESTION))).alias("_questions"))
    text = F.when(is_json_object(F.col("answers")), F.col("answers"))
    members = F.map_entries(F.from_json(text, "map<string,variant>"))
    given = F.transform(members, lambda m: F.struct(m["key"].alias("field"), answer_items(m["value"]).alias("items")))
    rows = submissions.select("submission_id", "form_id", "created", given.alias("_given")).join(forms, "form_id")

    def items(field: Column) -> Column:
        last = F.try_element_at(F.filter("_given", lambda g: g["field"] == field), F.lit(-1))
        return F.coalesce(last["items"], F.array().cast("array<string>"))

    def value(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.array_join(found, " | "))

    def out_of_range(q: Column, item: Column) -> Column:
        n = lenient_number(item)
        return n.isNull() | F.isnan(n) | F.coalesce(n < q["min_value"], F.lit(False)) | F.coalesce(n > q["max_value"], F.lit(False))

    read = F.transform("_questions", lambda q: F.struct(
        q.alias("q"), items(q["field"]).alias("items"),
        F.coalesce(F.lower(value(items(q["required_when_field"]))) == F.lower(q["required_when_value"]), F.lit(False)).alias("due")))

    def reason(r: Column) -> Column:
        q, found = r["q"], r["items"]
        return (F.when((F.size(found) == 0) & (q["required"] | r["due"]), "missing")
                .when(q["options"].isNotNull() & (F.size(F.array_except(found, q["options"])) > 0), "invalid_choice")
                .when((q["kind"] == "number") & F.exists(found, lambda i: out_of_range(q, i)), "invalid_number"))

    told = F.transform("_read", lambda r: F.struct(r["q"]["question_key"].alias("question_key"), value(r["items"]).alias("value"),
                                                   reason(r).isNull().alias("ok"), reason(r).alias("reason")))
    return rows.withColumn("_read", read).select("submission_id", "form_id", "created", told.alias("answers"))


def wide_answers(judged: DataFrame, keys: list[str]) -> DataFrame:
    """One row per submission of one form, with the value of each question and whether it is ok."""
    found = lambda key: F.try_element_at(F.filter("answers", lambda a: a["question_key"] == key), F.lit(1))
    return judged.select("submission_id", "created", *[c for key in keys for c in (
        found(key)["value"].alias(key), found(key)["ok"].alias(f"{key}__ok"))])
