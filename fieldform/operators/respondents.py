"""Respondent-level operators over submissions: resubmission de-duplication, linking uploads of
the same respondent, and per-district category counts.

All are aggregates with map-side combining, so a response, district or key held by a large share
of the rows costs one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldform.functions.json import variant_is_string, variant_member
from fieldform.functions.text import strip_text
from fieldform.operators.components import connected_components
from fieldform.operators.computed import with_members
from fieldform.sources.tables import save_shared
from fieldform.spec import Questionnaire


def latest_upload_order() -> Column:
    """Sort key of an upload among resubmissions: later ``created`` wins (unknown is oldest),
    ties go to the larger ``cce_id``."""
    created_known = F.col("created").isNotNull()
    return F.struct(created_known.alias("k"), F.col("created").alias("c"), F.col("cce_id").alias("i"))


def dedupe_resubmissions(submissions: DataFrame) -> DataFrame:
    """One row per response_id: the latest upload's ``cce_id`` and the number of uploads."""
    return submissions.groupBy("response_id").agg(
        F.max_by(F.col("cce_id"), latest_upload_order()).alias("cce_id"),
        F.count(F.lit(1)).alias("n_uploads"),
    )


def latest_uploads(submissions: DataFrame) -> DataFrame:
    """The submissions rows that are the latest upload of their response (whole rows kept)."""
    chosen = dedupe_resubmissions(submissions).select("cce_id")
    return submissions.join(chosen, "cce_id", "left_semi")


def latest_of_each(rows: DataFrame) -> DataFrame:
    """The ``rows`` that are the latest upload of their response, for rows without documents: the whole rows are
    shuffled once, and older uploads go before that."""
    newest = Window.partitionBy("response_id").orderBy(latest_upload_order().desc())
    return rows.withColumn("_nth", F.rank().over(newest)).where("_nth = 1").drop("_nth")


def latest_extract_rows(extract: DataFrame) -> DataFrame:
    """The rows of a text extract that are the latest upload of their response: later ``created`` as a
    time, then the larger ``cce_id``. An upload without a response_id stands for itself. Copies and
    older uploads go before the shuffle, so a response sent very often stays cheap."""
    known = F.col("created").try_cast("timestamp")
    newest = Window.partitionBy(F.coalesce("response_id", F.concat(F.lit("upload "), F.col("cce_id")))).orderBy(
        known.desc_nulls_last(), F.col("cce_id").desc_nulls_last())
    return extract.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")


def selected_categories_from_payload(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """(cce_id, response_id, adm_2_id, suffix) for every category a payload selects: its flag
    member is a JSON string that, trimmed and lower-cased, is a truthy option."""
    keys = [c.flag_key for c in spec.categories]
    truthy = sorted({t.lower() for t in spec.truthy})
    picks = []
    for c in spec.categories:
        v = F.col("_doc")[c.flag_key]
        text = F.try_variant_get(v, "$", "string")
        is_sel = variant_is_string(v) & F.lower(strip_text(text)).isin(truthy)
        picks.append(F.when(is_sel, F.lit(c.suffix)))
    parsed = with_members(submissions, keys)
    return parsed.select("cce_id", "response_id", "adm_2_id",
                         F.explode(F.array_compact(F.array(*picks))).alias("suffix"))


def district_category_counts(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """Distinct respondents per (district, selected category); null districts form a group."""
    sel = selected_categories_from_payload(submissions, spec)
    # distinct first: (district, category, response) rows, combined map-side, then counted
    pairs = sel.select("adm_2_id", "suffix", "response_id").distinct()
    return pairs.groupBy("adm_2_id", "suffix").agg(F.count(F.lit(1)).alias("respondents"))


# ---- linking submissions of one respondent ---------------------------------------------------

def link_keys(submissions: DataFrame) -> DataFrame:
    """(cce_id, key) for every linking key of a submission with an object payload.

    Keys are typed strings: the response id, the trimmed upper-cased id number, and the digits
    of the candidate's phone when it has 9 to 15 of them.
    """
    parsed = with_members(submissions, ["q_vca_id_number", "q_candidate_info"]).where("_doc IS NOT NULL").select(
        "cce_id", "response_id", F.col("_doc.q_vca_id_number").alias("_id"),
        variant_member(F.col("_doc.q_candidate_info"), "phone").alias("_phone"))
    idv = F.col("_id")
    id_text = F.upper(strip_text(F.when(variant_is_string(idv), F.try_variant_get(idv, "$", "string"))))
    phone = F.col("_phone")
    phone_text = F.when(variant_is_string(phone), F.try_variant_get(phone, "$", "string"))
    digits = F.regexp_replace(phone_text, r"\P{Nd}", "")
    keys = F.array_compact(F.array(
        F.concat(F.lit("r:"), F.col("response_id")),
        F.when(id_text != "", F.concat(F.lit("i:"), id_text)),
        F.when(F.length(digits).between(9, 15), F.concat(F.lit("p:"), digits)),
    ))
    return parsed.select("cce_id", F.explode(keys).alias("key"))


def connected_groups(members: DataFrame) -> DataFrame:
    """Connected components of a bipartite (cce_id, key) graph: (cce_id, group_id) with group_id
    the smallest cce_id of the item's component.

    Every item is linked to the smallest item that shares one of its keys, so no pairs are formed
    and a key shared by a third of the items costs one edge per item.
    """
    members = save_shared(members.select("cce_id", "key").distinct(), "members")
    firsts = save_shared(members.groupBy("key").agg(F.min("cce_id").alias("first")), "firsts")
    groups = connected_components(members.join(firsts, "key").select("cce_id", "first"))
    items = members.select("cce_id").distinct()
    return items.join(groups, items["cce_id"] == groups["node"], "left").select(
        "cce_id", F.coalesce("component", "cce_id").alias("group_id"))


def link_duplicate_respondents(submissions: DataFrame) -> DataFrame:
    """Groups of submissions linked by a shared response id, id number or phone (transitively):
    cce_id, group_id (smallest cce_id of the group) and group_size."""
    groups = save_shared(connected_groups(link_keys(submissions)), "groups")
    sizes = save_shared(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "sizes")
    return groups.join(sizes, "group_id").select("cce_id", "group_id", "group_size")
