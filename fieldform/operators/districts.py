"""Names of districts, where their coffee comes from over several steps, and misspelt names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.functions.json import let_last_key_win, strict_members, variant_is_string, variant_text
from fieldform.operators.fieldwork import business_answers, plain_name, sourcing_flows
from fieldform.operators.respondents import latest_uploads
from fieldform.sources.tables import save_shared
from fieldform.spec import Questionnaire

MAIN_SOURCE_SHARE = 0.05
CHARACTERS_PER_EDIT = 3


def district_names(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """The name of each district: of the parts of its business addresses that are named as a source district
    anywhere, the one in most of its responses."""
    let_last_key_win(submissions.sparkSession)
    keys = [f"q_{s}_bussines_address" for s in spec.suffixes]
    parsed = latest_uploads(submissions).where("adm_2_id IS NOT NULL").select(
        "adm_2_id", strict_members(F.col("responses"), ",".join(f"`{k}`:variant" for k in keys)).alias("_doc"))
    addresses = F.array_compact(F.array(*[F.when(variant_is_string(F.col("_doc")[k]), variant_text(F.col("_doc")[k])) for k in keys]))
    parts = parsed.select("adm_2_id", F.explode(F.array_distinct(F.transform(
        F.flatten(F.transform(addresses, lambda a: F.split(a, r"[,\r\n]"))), plain_name))).alias("name"))
    known = sourcing_flows(submissions, spec).select(F.col("source_district").alias("name")).distinct()
    counts = parts.groupBy("adm_2_id", "name").agg(F.count(F.lit(1)).alias("responses")).join(known, "name", "left_semi")
    best = counts.groupBy("adm_2_id").agg(F.min(F.struct((-F.col("responses")).alias("less"), "name")).alias("best"))
    return best.select("adm_2_id", F.col("best.name").alias("name"), (-F.col("best.less")).alias("responses"))


def upstream_districts(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """Every district from which another gets coffee through main sources, and over how many steps at least.

    A main source gives at least a twentieth of a district's supply. Each step goes one link further from the pairs
    found last, and pairs found before are left out, so circles come to an end.
    """
    flows = save_shared(sourcing_flows(submissions, spec).where("adm_2_id IS NOT NULL").select(
        "adm_2_id", "source_district", F.coalesce("annual_kgs", F.lit(0.0)).alias("kgs")), "flows")
    ids = district_names(submissions, spec).groupBy(F.col("name").alias("source_district")).agg(F.min("adm_2_id").alias("upstream_id"))
    supply = flows.groupBy("adm_2_id").agg(F.sum("kgs").alias("supply")).where("supply > 0")
    given = flows.join(ids, "source_district").groupBy("adm_2_id", "upstream_id").agg(F.sum("kgs").alias("kgs"))
    main = (F.col("kgs") >= MAIN_SOURCE_SHARE * F.col("supply")) & (F.col("adm_2_id") != F.col("upstream_id"))
    links = save_shared(given.join(supply, "adm_2_id").where(main).select("adm_2_id", "upstream_id"), "links")
    further = links.select(F.col("adm_2_id").alias("upstream_id"), F.col("upstream_id").alias("_next"))
    found = newest = links.withColumn("steps", F.lit(1))
    while not newest.isEmpty():
        reached = newest.join(further, "upstream_id").where("_next <> adm_2_id").select(
            "adm_2_id", F.col("_next").alias("upstream_id"), (F.col("steps") + 1).alias("steps")).distinct()
        newest = save_shared(reached.join(found, ["adm_2_id", "upstream_id"], "left_anti"), "further")
        found = found.union(newest)
    return found


# ---- misspelt names -----------------------------------------------------------------------------

def typed_names(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """(kind, cce_id, response_id, text) of each source district and other business category that a response names."""
    let_last_key_win(submissions.sparkSession)
    text = lambda v: plain_name(F.when(variant_is_string(v), variant_text(v))).alias("text")
    sources = business_answers(submissions, spec, {"source": "q_district_coffee_received_{s}"}).select(
        F.lit("district").alias("kind"), "cce_id", "response_id", text(F.col("source")))
    others = latest_uploads(submissions).select("cce_id", "response_id", strict_members(
        F.col("responses"), "q_other_business_category:variant").alias("_doc")).select(
        F.lit("category").alias("kind"), "cce_id", "response_id", text(F.col("_doc.q_other_business_category")))
    return sources.unionByName(others).where("text <> ''")


def match_spellings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The known name that each distinct text of a ``kind`` most likely means, with the edits it takes.

    ``texts`` has kind, response_id and text, ``names`` kind and name. One edit per three characters is allowed. A text
    with n edits, cut into n + 1 pieces, keeps one piece whole; so only names that hold a piece near its place are compared.
    """
    counted = save_shared(texts.groupBy("kind", "text").agg(F.count_distinct("response_id").alias("responses")), "typed-names")
    length = F.char_length("text")
    most = F.floor(length / CHARACTERS_PER_EDIT).cast("int")
    begin = lambda i: F.floor(i * length / (most + 1)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), most), lambda i: F.struct(
        begin(i).alias("at"), F.substring("text", begin(i) + 1, begin(i + 1) - begin(i)).alias("piece")))
    cut = counted.select("kind", "text", most.alias("most"), F.inline(pieces))
    places = F.sequence(F.lit(0), F.char_length("name") - 1)
    held = names.where("name <> ''").distinct().select("kind", "name", F.explode(places).alias("place")).select(
        "kind", "name", "place", F.explode(F.sequence(F.lit(1), F.least(F.lit(CHARACTERS_PER_EDIT), F.char_length("name") - F.col("place")))).alias("n"))
    held = held.select("kind", "name", "place", F.substring("name", F.col("place") + 1, F.col("n")).alias("piece"))
    near = cut.join(held, ["kind", "piece"]).where(F.abs(F.col("at") - F.col("place")) <= F.col("most")).select(
        "kind", "text", "name", "most").distinct()
    best = near.withColumn("edits", F.levenshtein("text", "name")).where("edits <= most").groupBy("kind", "text").agg(
        F.min(F.struct("edits", "name")).alias("best"))
    return counted.join(best, ["kind", "text"], "left").select(
        "kind", "text", "responses", F.col("best.name").alias("match"), F.col("best.edits").alias("edits"))
