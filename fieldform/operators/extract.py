"""Extraction from submissions: project filter, payload parsing and the flat text extract.

A submission carries two JSON documents: ``responses`` (the answers) and ``farmer_responses``
(the respondent's profile). The flat extract lifts every answer key to its own text column:
scalars as text (numbers and booleans in JSON spelling), objects and lists as JSON text, and the
candidate's and profile's fields from nested objects. Each document is parsed once, with a
schema that names only the keys wanted, so the parser skips the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions.json import (
    distinct_key_count, is_json_object, strict_members, variant_member, variant_text,
)
from fieldform.operators.computed import with_computed, with_members
from fieldform.spec import Questionnaire

MULTI_SELECT_BASES = ("q_type_coffee_sourced", "q_coffee_form", "q_recieve_coffee_from")
OBJECT_COLUMNS = (("metadata_json", "metadata"), ("q28_vca_gps_json", "q_vca_gps"),
                  ("q_candidate_info_json", "q_candidate_info"))
IDENTITY_KEYS = ("q_type_of_vca", "q_vca_position", "q_vca_gender", "q_vca_email_address",
                 "q_vca_id_number_available", "q_vca_id_number", "q_legally_registered", "q_tin_number")
MISC_KEYS = ("q_other_business_category", "q_huller_operated", "q_total_processing_per_year_hs",
             "q_recieve_coffee_from_others_trader")
PER_CATEGORY_TEMPLATES = ("q_{s}_business_name", "q_{s}_bussines_address", "q_{s}_max_operating_capacity",
                          "q_{s}_max_storage")
GENERAL_AND_CATEGORY_BASES = ("q_district_coffee_received", "q_coffee_recieved_in_a_year_kgs")
CANDIDATE_MEMBERS = (("q_candidate_name", "name"), ("q_candidate_phone", "phone"),
                     ("q_candidate_id_number", "id_number"))
# Profile column -> profile keys tried in order (the phone key is spelled two ways in the field).
PROFILE_MEMBERS = (("fr_name", ("name",)), ("fr_age", ("age",)), ("fr_gender", ("gender",)),
                   ("fr_phone_number", ("phone-number", "phone_number")), ("fr_id_number", ("id_number",)))


def filter_project(submissions: DataFrame, project_id: int) -> DataFrame:
    """The submissions of one project. Test uploads stay; nothing else is removed.
    The predicate reaches the Parquet or JDBC scan."""
    return submissions.where(F.col("project_id") == F.lit(project_id))


def payload_status(submissions: DataFrame, column: str = "responses") -> DataFrame:
    """Whether each answer document is a JSON object and how many distinct keys it has."""
    doc = F.col(column)
    return submissions.select("cce_id", is_json_object(doc).alias("is_object"),
                              distinct_key_count(doc).cast("int").alias("n_keys"))


def candidate_fields(submissions: DataFrame) -> DataFrame:
    """The candidate's name, phone and id number from the nested ``q_candidate_info`` object.

    Strings are returned exactly (untrimmed); numbers and booleans in JSON spelling; null when
    the document or the candidate is not an object or the member is absent or null. A repeated
    key keeps its last value, at either level.
    """
    members = ("name", "phone", "id_number")
    parsed = with_members(submissions, ["q_candidate_info"]).select("cce_id", "_doc")
    found = with_computed(parsed, {m: variant_member(F.col("_doc.q_candidate_info"), m) for m in members})
    return found.select("cce_id", *[variant_text(F.col(m)).alias(f"candidate_{m}") for m in members])


def multi_select_keys(spec: Questionnaire) -> list[str]:
    not_other = [s for s in spec.suffixes if s != spec.other_suffix]
    keys = []
    for base in MULTI_SELECT_BASES:
        keys.append(base)
        keys.extend(f"{base}_{s}" for s in not_other)
    return keys


def scalar_answer_keys(spec: Questionnaire) -> list[str]:
    not_other = [s for s in spec.suffixes if s != spec.other_suffix]
    keys = list(IDENTITY_KEYS) + [c.flag_key for c in spec.categories] + list(MISC_KEYS)
    for t in PER_CATEGORY_TEMPLATES:
        keys.extend(t.format(s=s) for s in spec.suffixes)
    for base in GENERAL_AND_CATEGORY_BASES:
        keys.append(base)
        keys.extend(f"{base}_{s}" for s in not_other)
    return keys


def extract_columns(spec: Questionnaire) -> list[str]:
    """Column names of the flat extract, in order."""
    return (["cce_id", *spec.meta_columns] + [c for c, _ in OBJECT_COLUMNS]
            + [f"{k}_json" for k in multi_select_keys(spec)] + scalar_answer_keys(spec)
            + [c for c, _ in CANDIDATE_MEMBERS] + [c for c, _ in PROFILE_MEMBERS])


def submissions_to_extract(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """The flat text extract of submissions: metadata columns kept as they are, every answer as
    text. One parse per document, which must hold one JSON object and nothing more; no shuffle."""
    objects = [k for _, k in OBJECT_COLUMNS]
    multi = multi_select_keys(spec)
    scalars = scalar_answer_keys(spec)
    names = list(dict.fromkeys(objects + multi + scalars))
    profile_keys = list(dict.fromkeys(k for _, ks in PROFILE_MEMBERS for k in ks))
    texts = lambda keys: ",".join(f"`{key}`:string" for key in keys)
    cand_schema = "struct<" + ",".join(f"{m}:string" for _, m in CANDIDATE_MEMBERS) + ">"

    rsp = F.col("_rsp")
    meta = [c for c in spec.meta_columns if c in submissions.columns]
    parsed = submissions.select(
        "cce_id", *meta,
        strict_members(F.col("responses"), texts(names)).alias("_rsp"),
        strict_members(F.col("farmer_responses"), texts(profile_keys)).alias("_frp"),
    )
    cand = F.from_json(rsp["q_candidate_info"], cand_schema)
    cols: list[Column] = [F.col("cce_id"), *[F.col(c) for c in meta]]
    cols += [rsp[k].alias(c) for c, k in OBJECT_COLUMNS]
    cols += [rsp[k].alias(f"{k}_json") for k in multi]
    cols += [rsp[k].alias(k) for k in scalars]
    cols += [cand[m].alias(c) for c, m in CANDIDATE_MEMBERS]
    cols += [F.coalesce(*[F.col("_frp")[k] for k in ks]).alias(c) for c, ks in PROFILE_MEMBERS]
    return parsed.select(*cols)
