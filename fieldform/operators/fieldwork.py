"""Reports on businesses, enumerators' journeys, resubmissions and weekly progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldform.functions.json import (
    is_json_object, let_last_key_win, variant_is_number, variant_is_string, variant_member, variant_present, variant_text, variant_type,
)
from fieldform.functions.numbers import lenient_number
from fieldform.functions.text import strip_text
from fieldform.operators.audit import judged
from fieldform.operators.computed import with_computed, with_members
from fieldform.operators.respondents import latest_of_each, latest_uploads, selected_categories_from_payload
from fieldform.sources.tables import save_shared
from fieldform.spec import Questionnaire

EARTH_RADIUS_KM = 6371.0


# ---- businesses ---------------------------------------------------------------------------------

def _quantity(v: Column) -> Column:
    """A declared quantity: a finite number of zero or more (commas group digits), else null."""
    n = lenient_number(F.replace(F.when(variant_is_string(v) | variant_is_number(v), variant_text(v)), F.lit(","), F.lit("")))
    return F.when((n >= 0) & (n < float("inf")), n)


def plain_name(c: Column) -> Column:
    """A place or category as typed, without regard to case and spacing."""
    return F.lower(strip_text(F.regexp_replace(c, r"(?U)\s+", " ")))


def business_answers(submissions: DataFrame, spec: Questionnaire, answers: dict[str, str]) -> DataFrame:
    """One row per response and selected category (cce_id, response_id, adm_2_id, suffix) with the category's
    own ``answers``, given as column name -> key with ``{s}`` for the category, as variants."""
    latest = latest_uploads(submissions)
    suffixes = [c.suffix for c in spec.categories]
    keys = [key.format(s=s) for s in suffixes for key in answers.values()]
    own = F.array(*[F.struct(F.lit(s).alias("suffix"), *[F.col("_doc")[key.format(s=s)].alias(name)
                                                         for name, key in answers.items()]) for s in suffixes])
    details = with_members(latest, keys).select("cce_id", F.inline(own))
    return selected_categories_from_payload(latest, spec).join(details, ["cce_id", "suffix"])


def category_capacity(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """Per district and category: businesses, and total and median declared capacity and storage.

    Medians are exact. Spark counts equal quantities, so a group holds one entry per distinct quantity.
    """
    rows = business_answers(submissions, spec, {"capacity": "q_{s}_max_operating_capacity", "storage": "q_{s}_max_storage"})
    rows = rows.select("adm_2_id", "suffix", _quantity(F.col("capacity")).alias("capacity"), _quantity(F.col("storage")).alias("storage"))
    return rows.groupBy("adm_2_id", "suffix").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("capacity").alias("capacity_total"), F.median("capacity").alias("capacity_median"),
        F.sum("storage").alias("storage_total"), F.median("storage").alias("storage_median"))


def sourcing_flows(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """Per source district (as typed, without regard to case and spacing) and business district: businesses
    supplied and kilograms received in a year."""
    rows = business_answers(submissions, spec, {"source": "q_district_coffee_received_{s}",
                                                "kgs": "q_coffee_recieved_in_a_year_kgs_{s}"})
    source = F.when(variant_is_string(F.col("source")), variant_text(F.col("source")))
    named = rows.select(plain_name(source).alias("source_district"),
                        "adm_2_id", "response_id", _quantity(F.col("kgs")).alias("kgs")).where("source_district <> ''")
    per_business = named.groupBy("source_district", "adm_2_id", "response_id").agg(F.sum("kgs").alias("kgs"))
    return per_business.groupBy("source_district", "adm_2_id").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("kgs").alias("annual_kgs"))


# ---- journeys -----------------------------------------------------------------------------------

def with_previous(rows: DataFrame, group: str, order: list[str], carried: list[str]) -> DataFrame:
    """``rows`` with ``previous``: the ``carried`` columns of the row before it in its group, else null.

    Rows are sorted by range, so a group of any size spreads over many tasks; only the last row of each
    range is handed on to the next one. ``group`` and ``order`` together must be unique.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = save_shared(rows.repartitionByRange(n, group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    held = F.struct(group, *carried)
    inside = Window.partitionBy("_range").orderBy(group, *order)
    last = ranged.groupBy("_range").agg(F.max_by(held, F.struct(group, *order)).alias("_last"))
    handed = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_handed"))  # one row per range
    before = ranged.withColumn("_before", F.lag(held).over(inside)).join(F.broadcast(handed), "_range")
    previous = F.coalesce("_before", "_handed")
    return before.select(*rows.columns, F.when(previous[group] == F.col(group), previous).alias("previous"))


def latest_places(submissions: DataFrame, carried: list[str]) -> DataFrame:
    """The ``carried`` columns with ``latitude`` and ``longitude``, of each response's latest upload if its GPS answer is
    a place on earth. Places are read before the latest upload is sought, so that no document is shuffled."""
    names = ("latitude", "longitude")
    kept = list(dict.fromkeys(["response_id", "created", "cce_id", *carried]))
    read = with_members(submissions, ["q_vca_gps"]).select(*kept, "_doc")
    for step in (lambda name: variant_member(F.col("_doc.q_vca_gps"), name), lambda name: variant_text(F.col(name)),
                 lambda name: lenient_number(F.col(name))):
        read = with_computed(read, {f"_{name}": step(name) for name in names}).select(
            *kept, "_doc", *[F.col(f"_{name}").alias(name) for name in names])
    return latest_of_each(read.select(*kept, *names)).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180").select(*carried, *names)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance over the ground between two places given in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lon = (F.radians(lon_a) - F.radians(lon_b)) / 2
    chord = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def travel_speeds(submissions: DataFrame) -> DataFrame:
    """Gap, distance and speed between consecutive interviews of an enumerator."""
    placed = latest_places(submissions, ["cce_id", "submitted_by_id", "start_time", "end_time"])
    timed = placed.where("submitted_by_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time")
    rows = with_previous(timed, "submitted_by_id", ["start_time", "cce_id"], ["cce_id", "end_time", "latitude", "longitude"])
    rows = rows.where("previous IS NOT NULL")
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    gap = (micros(F.col("start_time")) - micros(F.col("previous.end_time"))) / 1e6
    distance = great_circle_km(*[F.col(c) for c in ("latitude", "longitude", "previous.latitude", "previous.longitude")])
    return rows.select("cce_id", "submitted_by_id", F.col("previous.cce_id").alias("previous_cce_id"),
                       gap.alias("gap_seconds"), distance.alias("distance_km")).withColumn(
        "speed_kmh", F.when(F.col("gap_seconds") > 0, F.col("distance_km") / (F.col("gap_seconds") / 3600)))


# ---- resubmissions ------------------------------------------------------------------------------

def resubmission_changes(submissions: DataFrame) -> DataFrame:
    """Answers that each resubmission added, removed or changed against the upload before it.

    Uploads are paired by id first; only documents of paired uploads are then taken apart. Numbers are compared as
    they are written.
    """
    let_last_key_win(submissions.sparkSession)
    readable = submissions.where(is_json_object(F.col("responses")))
    known = readable.select("response_id", "cce_id", F.coalesce(F.unix_micros(F.col("created").cast("timestamp")),
                                                                F.lit(-2**63)).alias("created"))
    pairs = save_shared(with_previous(known, "response_id", ["created", "cce_id"], ["cce_id"]).where("previous IS NOT NULL").select(
        "response_id", F.col("cce_id").alias("later"), F.col("previous.cce_id").alias("earlier")), "upload-pairs")
    sides = pairs.select("response_id", "later", "earlier", F.inline(F.array(
        F.struct(F.col("later").alias("cce_id"), F.lit(True).alias("is_later")),
        F.struct(F.col("earlier").alias("cce_id"), F.lit(False).alias("is_later")))))
    answers = readable.join(sides.drop("response_id"), "cce_id").select(
        "response_id", "later", "earlier", "is_later",
        F.map_entries(F.from_json("responses", "map<string,variant>")).alias("_typed"),
        F.map_values(F.from_json("responses", "map<string,string>")).alias("_text"))
    answers = answers.select("response_id", "later", "earlier", "is_later", F.posexplode(F.arrays_zip("_typed", "_text")).alias("pos", "_member"))
    answers = answers.select("response_id", "later", "earlier", "is_later", "pos", F.col("_member._typed.key").alias("answer_key"),
                             F.col("_member._typed.value").alias("answer"), F.col("_member._text").alias("text"))
    v = F.col("answer")
    nested = variant_type(v).startswith("OBJECT") | variant_type(v).startswith("ARRAY")
    told = answers.select("response_id", "later", "earlier", "answer_key", "is_later", "pos",
                          F.when(variant_present(v), F.struct(nested.alias("nested"), F.when(nested, variant_text(v)).otherwise(F.col("text")).alias("text"))).alias("answer"))
    side = lambda is_later: F.max_by(F.struct("answer"), F.when(F.col("is_later") == is_later, F.col("pos")))["answer"]
    both = told.groupBy("response_id", "later", "earlier", "answer_key").agg(side(True).alias("new"), side(False).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        F.col("later").alias("cce_id"), "answer_key", "response_id", F.col("earlier").alias("previous_cce_id"),
        change.alias("change"), F.col("old.text").alias("old_value"), F.col("new.text").alias("new_value"))


# ---- progress -----------------------------------------------------------------------------------

def weekly_progress(submissions: DataFrame) -> DataFrame:
    """Per project and week (named by its Monday, UTC): uploads, responses new to the project and so far,
    and uploads checked and failed by the audit. Weeks without uploads between others have zeros."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("created").cast("timestamp")) / 86400).cast("int"))
    rows = judged(submissions.where("created IS NOT NULL"), ("project_id", "response_id", "created"))
    rows = rows.select("project_id", "response_id", F.date_sub(day, F.weekday(day)).alias("week"), "in_scope",
                       (F.col("in_scope") & (F.size("failures") > 0)).alias("fails"))
    weekly = save_shared(rows.groupBy("project_id", "response_id", "week").agg(
        F.count(F.lit(1)).alias("uploads"), F.count_if("in_scope").alias("checked"), F.count_if("fails").alias("failed")), "weekly")
    zero = F.lit(0).cast("long")
    uploads = weekly.select("project_id", "week", "uploads", zero.alias("new_responses"), "checked", "failed")
    new = weekly.groupBy("project_id", "response_id").agg(F.min("week").alias("week")).select(
        "project_id", "week", zero, F.lit(1).cast("long"), zero, zero)
    calendar = weekly.groupBy("project_id").agg(F.min("week").alias("a"), F.max("week").alias("b")).select(
        "project_id", F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week"), zero, zero, zero, zero)
    report = uploads.union(new).union(calendar).groupBy("project_id", "week").agg(
        *[F.sum(c).alias(c) for c in ("uploads", "new_responses", "checked", "failed")])
    so_far = Window.partitionBy("project_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return report.select("project_id", "week", "uploads", "new_responses",
                         F.sum("new_responses").over(so_far).alias("total_responses"), "checked", "failed")
