"""Answer-level quality rules: six flags, a verdict and ordered failure reasons.

A rule is (question keys, flag, failure condition, reason). Rules are written once as Column
builders over an answer's value and category plus the response's context, and are applied in
two settings:

* in the row, while a flat extract is reshaped (the context comes from the same row, so no join);
* over a stored long table, where the context is one small aggregate per response joined back.

Every flag is true unless one of its rules fires and is never null. ``dq_pass`` is the AND of the
six flags; ``dq_failed_reason`` is ``''`` on a pass, else the fired reasons in rule order joined
by ``;``, else ``failed``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.functions import sql
from fieldform.spec import Questionnaire

FLAGS = ("dq_present", "dq_valid_choice", "dq_numeric_ok", "dq_dependency_ok", "dq_contact_ok", "dq_gps_ok")
VERDICT = ("dq_pass", "dq_failed_reason")
ALL_FLAG_COLUMNS = FLAGS + VERDICT

# Question keys read by the rules.
AGE_KEY = "q4_age"
QUANTITY_KEYS = ("q18_max_operating_capacity", "q19_max_storage", "q20_hullers_operated", "q25_annual_kgs_received")
REGISTERED_KEY = "q11_is_legally_registered"
TIN_KEY = "q12_tin_number"
HAS_ID_KEY = "q8_has_national_id"
ID_KEYS = ("q9_national_id_number", "fr_id_number")
SELECTED_REQUIRED_KEYS = ("q15_business_name", "q16_business_address", "q18_max_operating_capacity",
                          "q19_max_storage")
EMAIL_KEY = "q7_email"
PHONE_KEYS = ("q6_phone_number", "q_candidate_phone")
OTHER_KEY = "q14_other_business_category"
CATEGORY_KEY = "q13_business_category"
GPS_BOUNDS = {"q28_vca_gps_latitude": (90.0, "lat_out_of_range"), "q28_vca_gps_longitude": (180.0, "lon_out_of_range")}


@dataclass(frozen=True)
class Context:
    """What a rule may know about the whole response besides the answer itself (SQL text)."""

    selected: str        # array<string> of selected category suffixes
    has_tin: str         # boolean: a tax number was given
    has_id: str          # boolean: an id number was given (in either source)
    other_selected: str  # boolean: the ``other`` category is selected


EMPTY_CONTEXT = Context(sql.EMPTY_STRINGS, "false", "false", "false")


@dataclass(frozen=True)
class Rule:
    """A quality rule: the flag it clears, the question keys it reads, and ``fires``:
    (key, value, category, context, number) -> [(failure condition, reason)] as SQL text, in
    reason order. ``number`` is the SQL of the value read as a number; ``numeric`` rules use it,
    so a caller may compute it once and pass a column name."""

    name: str
    flag: str
    keys: tuple[str, ...]
    fires: Callable[[str, str, str, Context, str], list[tuple[str, str]]]
    numeric: bool = False


def rules_for(spec: Questionnaire) -> tuple[Rule, ...]:
    """The rule set of a questionnaire, in the order their reasons are reported."""
    choice_keys = tuple(spec.choice_lists)

    def choice(key, v, cat, ctx, n):
        options = spec.vocabularies[spec.choice_lists[key]]
        return [(f"({v} IS NOT NULL AND NOT {sql.in_list(v, options)})", "'invalid_choice'")]

    def age(key, v, cat, ctx, n):
        return [(f"({n} IS NULL OR isnan({n}) OR NOT ({n} BETWEEN 18 AND 99))", "'age_out_of_range'")]

    def quantity(key, v, cat, ctx, n):
        return [(f"({n} IS NULL OR {n} < 0)", "'invalid_number'")]

    def tin(key, v, cat, ctx, n):
        return [(f"(lower({v}) = 'yes' AND NOT {ctx.has_tin})", "'missing_tin_when_registered'")]

    def id_number(key, v, cat, ctx, n):
        return [(f"(lower({v}) = 'yes' AND NOT {ctx.has_id})", "'missing_id_number_when_available'")]

    def selected_required(key, v, cat, ctx, n):
        fires = f"({cat} IS NOT NULL AND array_contains({ctx.selected}, {cat}) AND {v} IS NULL)"
        return [(fires, f"concat('missing_value_for_selected_category:', {cat})")]

    def email(key, v, cat, ctx, n):
        bad = f"(NOT contains({v}, '@') OR startswith({v}, '@') OR endswith({v}, '@'))"
        return [(f"({v} IS NOT NULL AND {bad})", "'bad_email_format'")]

    def phone(key, v, cat, ctx, n):
        digits = f"regexp_count({v}, {sql.lit(r'\p{Nd}')})"
        return [(f"({v} IS NOT NULL AND NOT ({digits} BETWEEN 9 AND 15))", "'bad_phone_length'")]

    labels = spec.labels_except_other()
    aliases = sorted({a.lower() for a in spec.category_aliases})

    def other_missing(key, v, cat, ctx, n):
        return [(f"({ctx.other_selected} AND {v} IS NULL)", "'missing_q14_when_other_selected'")]

    def other_valid(key, v, cat, ctx, n):
        known = f"({sql.in_list(v, labels)} OR {sql.in_list(f'lower({v})', aliases)})"
        return [(f"({ctx.other_selected} AND {v} IS NOT NULL AND NOT {known})", "'q14_not_valid_category'")]

    def gps(key, v, cat, ctx, n):
        bound, reason = GPS_BOUNDS[key]
        return [(f"({v} IS NOT NULL AND ({n} IS NULL OR isnan({n}) OR abs({n}) > {bound}))", sql.lit(reason))]

    return (
        Rule("choice", "dq_valid_choice", choice_keys, choice),
        Rule("age_range", "dq_numeric_ok", (AGE_KEY,), age, numeric=True),
        Rule("non_negative", "dq_numeric_ok", QUANTITY_KEYS, quantity, numeric=True),
        Rule("tin_required", "dq_dependency_ok", (REGISTERED_KEY,), tin),
        Rule("id_required", "dq_dependency_ok", (HAS_ID_KEY,), id_number),
        Rule("selected_category_required", "dq_dependency_ok", SELECTED_REQUIRED_KEYS, selected_required),
        Rule("email", "dq_contact_ok", (EMAIL_KEY,), email),
        Rule("phone", "dq_contact_ok", PHONE_KEYS, phone),
        Rule("other_category_missing", "dq_dependency_ok", (OTHER_KEY,), other_missing),
        Rule("other_category_valid", "dq_valid_choice", (OTHER_KEY,), other_valid),
        Rule("gps_range", "dq_gps_ok", tuple(GPS_BOUNDS), gps, numeric=True),
    )


def needs_number(rules: tuple[Rule, ...], key: str) -> bool:
    """Whether a rule that reads the value as a number applies to the key."""
    return any(r.numeric and key in r.keys for r in rules)


def rule_hits_for_key(rules: tuple[Rule, ...], key: str, v: str, cat: str, ctx: Context,
                      only: tuple[str, ...] | None = None, n: str | None = None) -> list[tuple[str, str, str]]:
    """(flag, fires, reason) for every rule that applies to a known question key. ``n`` is the
    SQL of the value as a number (computed from ``v`` when not given)."""
    n = n if n is not None else sql.lenient_number(v)
    hits = []
    for r in rules:
        if key in r.keys and (only is None or r.name in only):
            hits.extend((r.flag, c, reason) for c, reason in r.fires(key, v, cat, ctx, n))
    return hits


def rule_hits_for_column(rules: tuple[Rule, ...], q: str, v: str, cat: str, ctx: Context,
                         only: tuple[str, ...] | None = None, n: str | None = None) -> list[tuple[str, str, str]]:
    """(flag, fires, reason) for every rule, gated on a question-key column ``q``. ``n`` is the SQL of
    the value as a number (computed from ``v`` when not given)."""
    n = n if n is not None else sql.lenient_number(v)
    hits = []
    for r in rules:
        if only is not None and r.name not in only:
            continue
        per_key = [(k, r.fires(k, v, cat, ctx, n)) for k in r.keys]
        for i in range(len(per_key[0][1])):
            fires = " ".join(f"WHEN {q} = {sql.lit(k)} THEN coalesce({pairs[i][0]}, false)" for k, pairs in per_key)
            reason = " ".join(f"WHEN {q} = {sql.lit(k)} THEN {pairs[i][1]}" for k, pairs in per_key)
            hits.append((r.flag, f"(CASE {fires} ELSE false END)", f"(CASE {reason} END)"))
    return hits


def verdict_fields(v: str, hits: list[tuple[str, str, str]]) -> list[tuple[str, str]]:
    """(name, SQL) of the six flags, dq_pass and dq_failed_reason from rule hits."""
    fired = [(flag, f"coalesce({c}, false)", reason) for flag, c, reason in hits]
    out = {"dq_present": f"({v} IS NOT NULL)"}
    for flag in FLAGS[1:]:
        conds = [c for f, c, _ in fired if f == flag]
        out[flag] = "(" + " AND ".join(f"NOT {c}" for c in conds) + ")" if conds else "true"
    passed = "(" + " AND ".join(out[f] for f in FLAGS) + ")"
    if fired:
        joined = "concat_ws(';', " + ", ".join(f"CASE WHEN {c} THEN {reason} END" for _, c, reason in fired) + ")"
        reason = f"CASE WHEN {passed} THEN '' ELSE coalesce(nullif({joined}, ''), 'failed') END"
    else:
        reason = f"CASE WHEN {passed} THEN '' ELSE 'failed' END"
    out["dq_pass"] = passed
    out["dq_failed_reason"] = reason
    return [(name, out[name]) for name in ALL_FLAG_COLUMNS]


# ---- stored long tables -----------------------------------------------------------------------
#
# The functions below expect a long table without exact copies (see ``distinct_answers``), ideally
# partitioned by response_id: then the context aggregate and its join back need no new shuffle.

def distinct_answers(long_df: DataFrame) -> DataFrame:
    """A stored long table with exact copies removed: one row per (response_id, ord)."""
    return long_df.dropDuplicates(["response_id", "ord"])


CONTEXT_RULES = ("tin_required", "id_required", "selected_category_required", "other_category_missing",
                 "other_category_valid")


def response_context(long_df: DataFrame, spec: Questionnaire) -> DataFrame:
    """One row per response with the context the cross-field rules need: whether a tax number and
    an id number were given, and the sorted set of selected categories.

    A partial aggregate (max and set union are idempotent, so copies would not matter).
    """
    q, v = F.col("question_key"), F.col("value")
    rows = long_df.where(q.isin(TIN_KEY, *ID_KEYS, CATEGORY_KEY))
    return rows.groupBy("response_id").agg(
        F.max(F.when(q == TIN_KEY, v.isNotNull())).alias("_has_tin"),
        F.max(F.when(q.isin(*ID_KEYS), v.isNotNull())).alias("_has_id"),
        F.sort_array(F.collect_set(F.when(q == CATEGORY_KEY, F.col("category")))).alias("_selected"),
    )


def stored_context(spec: Questionnaire) -> Context:
    selected = f"coalesce(_selected, {sql.EMPTY_STRINGS})"
    return Context(selected=selected, has_tin="coalesce(_has_tin, false)", has_id="coalesce(_has_id, false)",
                   other_selected=f"array_contains({selected}, {sql.lit(spec.other_suffix)})")


def with_context(rows: DataFrame, spec: Questionnaire, context_from: DataFrame) -> DataFrame:
    """Attach the response context by a left join on response_id; a response without context
    rows gets the empty context."""
    return rows.join(response_context(context_from, spec), "response_id", "left")


def flag_stored_answers(answers: DataFrame, spec: Questionnaire, number: str | None = None) -> DataFrame:
    """Every column of the (distinct) long table plus the six flags, dq_pass and dq_failed_reason.
    ``number`` is the SQL that reads ``value`` as a number, when not the usual lenient way."""
    rules = rules_for(spec)
    numeric = sorted({k for r in rules if r.numeric for k in r.keys})
    # read once into a column of its own, as several rules use it
    read = f"CASE WHEN {sql.in_list('question_key', numeric)} THEN {number or sql.lenient_number('value')} END"
    rows = with_context(answers, spec, context_from=answers).withColumn("_number", F.expr(read))
    hits = rule_hits_for_column(rules, "question_key", "value", "category", stored_context(spec), n="_number")
    flags = [f"{expr} AS {name}" for name, expr in verdict_fields("value", hits)]
    return rows.selectExpr(*[sql.ident(c) for c in answers.columns], *flags)


RULE_QUERIES = {
    "choice_check": ("choice",),
    "age_range_check": ("age_range",),
    "non_negative_check": ("non_negative",),
    "tin_required_check": ("tin_required",),
    "id_required_check": ("id_required",),
    "selected_category_required_check": ("selected_category_required",),
    "email_check": ("email",),
    "phone_check": ("phone",),
    "other_category_check": ("other_category_missing", "other_category_valid"),
    "gps_range_check": ("gps_range",),
}


def check_stored_answers(answers: DataFrame, spec: Questionnaire, rule_names: tuple[str, ...]) -> DataFrame:
    """One rule (or a pair) over a long table: one row per distinct answer of the rules' keys, with
    ``ok`` (never null) and the first fired reason (null when none fires).

    The table may hold exact copies. Other questions are filtered out first, at the scan, so only the
    answers that the rules read are de-duplicated."""
    rules = tuple(r for r in rules_for(spec) if r.name in rule_names)
    keys = sorted({k for r in rules for k in r.keys})
    rows = distinct_answers(answers.where(F.col("question_key").isin(keys)))
    if any(r.name in CONTEXT_RULES for r in rules):
        rows = with_context(rows, spec, context_from=answers)
        ctx = stored_context(spec)
    else:
        ctx = EMPTY_CONTEXT
    hits = rule_hits_for_column(rules, "question_key", "value", "category", ctx)
    ok = "NOT (" + " OR ".join(c for _, c, _ in hits) + ")"
    reason = "CASE " + " ".join(f"WHEN {c} THEN {r}" for _, c, r in hits) + " END"
    return rows.selectExpr("response_id", "ord", f"{ok} AS ok", f"{reason} AS reason")
