"""Queries over a stored long table of answers: merged cells, pivots, per-rule checks, flags
and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.functions.text import column_key
from fieldform.operators import pivot, rules, stored
from fieldform.plans.common import distinct_answers, spec_from_tables, stored_answers
from fieldform.sources.tables import new_run_dir
from fieldform.spec import VALUE_CHAIN

FLAG_OUTPUT = ("response_id", "ord") + rules.ALL_FLAG_COLUMNS


def parse_number_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct quantity answer text read as a number, the lenient way the rules read it."""
    return stored.number_readings(stored_answers(spark, tables_dir))


def collect_selected_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business categories each response selected."""
    return stored.selected_categories(stored_answers(spark, tables_dir))


def joined_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's answers to a question merged into one cell, first-seen order."""
    return pivot.joined_answers(stored_answers(spark, tables_dir))


def pivot_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per response, one merged-value column per question key of the questionnaire."""
    return pivot.pivot_stored_by_question(stored_answers(spark, tables_dir), VALUE_CHAIN)


def pivot_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per response, one merged-value column per question and category pair."""
    return pivot.pivot_stored_by_category(stored_answers(spark, tables_dir), VALUE_CHAIN)


def presence_rate_by_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question, stored answers present and their share."""
    return stored.presence_rates(rules.distinct_answers(stored_answers(spark, tables_dir)))


def category_column_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide-table column key of each stored question and category pair."""
    return stored.column_keys(stored_answers(spark, tables_dir))


def _check(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    return rules.check_stored_answers(stored_answers(spark, tables_dir), spec_from_tables(spark, tables_dir),
                                      rules.RULE_QUERIES[query])


def choice_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-choice and multi-select answers against their allowed options, exact case. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "choice_check")


def age_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The respondent's age must read as a number from 18 to 99. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "age_range_check")


def non_negative_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity, storage, huller and yearly quantities must read as non-negative numbers. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "non_negative_check")


def tin_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A registered business must give a tax number (flag on the registration answer). One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "tin_required_check")


def id_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A respondent with a national id must give its number in either source. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "id_required_check")


def selected_category_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, address, capacity and storage are required for every selected category. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "selected_category_required_check")


def email_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A given email must contain '@', not at either end. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "email_check")


def phone_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A given phone must hold 9 to 15 digits. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "phone_check")


def other_category_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With Other selected, a valid named other category is required. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "other_category_check")


def gps_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given latitude and longitude must lie within world bounds. One row per answer the rule reads: ok and reason."""
    return _check(spark, tables_dir, "gps_range_check")


def flagged_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct stored answers with the six flags, verdict and reasons."""
    return rules.flag_stored_answers(distinct_answers(spark, tables_dir), spec_from_tables(spark, tables_dir))


def flag_stored_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags, verdict and ordered reasons of every distinct stored answer.

    Saves the whole flagged long table in a fresh run folder and returns its key and flag
    columns, read back from what was saved.
    """
    out = new_run_dir(spark, "flag_stored_answers")
    flagged_answers(spark, tables_dir).write.parquet(out)
    return spark.read.parquet(out).select(*FLAG_OUTPUT)


def question_flags_per_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response and question: AND of dq_pass and the distinct reason strings, first seen first."""
    return pivot.fold_stored_flags(flagged_answers(spark, tables_dir))


def quality_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass rate of each quality dimension over all stored answers."""
    return stored.flag_pass_rates(flagged_answers(spark, tables_dir).select(*rules.FLAGS, "dq_pass"))


def pivot_by_question_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged wide table of a stored long table: per question its merged value and the
    columns ``<key>__<flag>`` for the six flags, dq_pass and the reasons, columns ordered."""
    keys = list(VALUE_CHAIN.question_keys())
    return pivot.pivot_stored_with_flags(flagged_answers(spark, tables_dir), keys, questions=VALUE_CHAIN.column_order)


def pivot_by_category_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagged wide table by question and category of a stored long table: one value column
    per ``question__category`` key, then one block of flag columns per flag."""
    spec = VALUE_CHAIN
    pairs = spec.key_categories()
    keys = sorted(dict.fromkeys(k if c in (None, "", "all") else f"{k}__{c}" for k, c in pairs))
    flagged = flagged_answers(spark, tables_dir)
    with_key = flagged.withColumn("column_key", column_key(F.col("question_key"), F.col("category")))
    return pivot.pivot_stored_with_flags(with_key, keys, key_col="column_key", layout="category")


# ---- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

# Stored answers without exact copies.
_DISTINCT_ANSWERS = "(SELECT DISTINCT ON (response_id, ord) * FROM answer_rows)"

# Trimmed text, blank as null (Unicode white space at either end).
_TRIM = r"nullif(regexp_replace(regexp_replace(value, '^[\s\p{Z}]+', ''), '[\s\p{Z}]+$', ''), '')"

COLLECT_SELECTED_CATEGORIES_SQL = f"""
SELECT response_id,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE question_key = 'q13_business_category'
                                                               AND category IS NOT NULL))), []) AS selected
FROM {_DISTINCT_ANSWERS} a GROUP BY response_id
"""

JOINED_ANSWERS_SQL = f"""
WITH v AS (SELECT response_id, question_key, ord, {_TRIM} AS v FROM {_DISTINCT_ANSWERS} a),
     firsts AS (SELECT response_id, question_key, v, min(ord) AS o FROM v GROUP BY ALL)
SELECT response_id, question_key,
       nullif(string_agg(v, ' | ' ORDER BY o) FILTER (WHERE v IS NOT NULL), '') AS joined
FROM firsts GROUP BY response_id, question_key
"""

PRESENCE_RATE_BY_QUESTION_SQL = f"""
SELECT question_key, count(*) AS rows, count({_TRIM}) AS present, count({_TRIM}) / count(*) AS present_rate
FROM {_DISTINCT_ANSWERS} a GROUP BY question_key
"""

CATEGORY_COLUMN_KEY_SQL = """
SELECT DISTINCT question_key, category,
       CASE WHEN category IS NULL OR category = '' OR category = 'all' THEN question_key
            ELSE question_key || '__' || category END AS column_key
FROM answer_rows
"""

CHOICE_CHECK_SQL = f"""
WITH keys(question_key, list_name) AS (VALUES
  ('q1_type_of_vca', 'type_of_vca'), ('q2_vca_position', 'vca_position'),
  ('q22_type_of_coffee', 'type_of_coffee'), ('q22_type_of_coffee_all', 'type_of_coffee'),
  ('q23_coffee_form', 'coffee_form'), ('q23_coffee_form_all', 'coffee_form'),
  ('q26_receive_coffee_from', 'receive_coffee_from'), ('q26_receive_coffee_from_all', 'receive_coffee_from')),
rows AS (SELECT a.response_id, a.ord, a.value, k.list_name FROM {_DISTINCT_ANSWERS} a JOIN keys k USING (question_key)),
judged AS (SELECT r.*, value IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM choice_options o WHERE o.list_name = r.list_name AND o.option = r.value) AS fires
           FROM rows r)
SELECT response_id, ord, NOT fires AS ok, CASE WHEN fires THEN 'invalid_choice' END AS reason FROM judged
"""

# Lenient number reading of a text ``v``: first token when it is a decimal, else digits only.
_DEC = r"'^[+-]?(([0-9](_?[0-9])*)(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?$|^[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$'"


def _number(v: str) -> str:
    first = f"regexp_extract(replace({v}, ',', ' '), '^[\\s\\p{{Z}}]*([^\\s\\p{{Z}}]+)', 1)"
    digits = f"regexp_replace({v}, '[^0-9.\\-]', '', 'g')"
    return (f"coalesce(CASE WHEN regexp_full_match({first}, {_DEC}) THEN TRY_CAST(replace({first}, '_', '') AS DOUBLE) END, "
            f"CASE WHEN regexp_full_match({digits}, {_DEC}) THEN TRY_CAST(replace({digits}, '_', '') AS DOUBLE) END)")


PARSE_NUMBER_COLUMNS_SQL = f"""
SELECT DISTINCT value, {_number('value')} AS number FROM answer_rows
WHERE question_key IN ('q18_max_operating_capacity', 'q19_max_storage', 'q20_hullers_operated',
                       'q25_annual_kgs_received') AND value IS NOT NULL
"""

AGE_RANGE_CHECK_SQL = f"""
WITH r AS (SELECT response_id, ord, {_number('value')} AS n FROM {_DISTINCT_ANSWERS} a WHERE question_key = 'q4_age'),
j AS (SELECT *, n IS NULL OR isnan(n) OR n < 18 OR n > 99 AS fires FROM r)
SELECT response_id, ord, NOT fires AS ok, CASE WHEN fires THEN 'age_out_of_range' END AS reason FROM j
"""

NON_NEGATIVE_CHECK_SQL = f"""
WITH r AS (SELECT response_id, ord, {_number('value')} AS n FROM {_DISTINCT_ANSWERS} a
           WHERE question_key IN ('q18_max_operating_capacity', 'q19_max_storage', 'q20_hullers_operated',
                                  'q25_annual_kgs_received')),
j AS (SELECT *, n IS NULL OR n < 0 AS fires FROM r)
SELECT response_id, ord, NOT fires AS ok, CASE WHEN fires THEN 'invalid_number' END AS reason FROM j
"""

GPS_RANGE_CHECK_SQL = f"""
WITH r AS (SELECT response_id, ord, question_key, value, {_number('value')} AS n FROM {_DISTINCT_ANSWERS} a
           WHERE question_key IN ('q28_vca_gps_latitude', 'q28_vca_gps_longitude')),
j AS (SELECT *, value IS NOT NULL AND (n IS NULL OR isnan(n) OR abs(n) >
        CASE WHEN question_key = 'q28_vca_gps_latitude' THEN 90 ELSE 180 END) AS fires FROM r)
SELECT response_id, ord, NOT fires AS ok,
       CASE WHEN fires THEN CASE WHEN question_key = 'q28_vca_gps_latitude' THEN 'lat_out_of_range'
                                 ELSE 'lon_out_of_range' END END AS reason FROM j
"""

_CONTEXT = f"""ctx AS (SELECT response_id,
    bool_or(value IS NOT NULL) FILTER (WHERE question_key = 'q12_tin_number') AS has_tin,
    bool_or(value IS NOT NULL) FILTER (WHERE question_key IN ('q9_national_id_number', 'fr_id_number')) AS has_id,
    list(category) FILTER (WHERE question_key = 'q13_business_category' AND category IS NOT NULL) AS selected
  FROM {_DISTINCT_ANSWERS} a GROUP BY response_id)"""

TIN_REQUIRED_CHECK_SQL = f"""
WITH {_CONTEXT},
j AS (SELECT a.response_id, a.ord, lower(a.value) = 'yes' AND NOT coalesce(c.has_tin, false) AS fires
      FROM {_DISTINCT_ANSWERS} a LEFT JOIN ctx c USING (response_id) WHERE a.question_key = 'q11_is_legally_registered')
SELECT response_id, ord, NOT coalesce(fires, false) AS ok,
       CASE WHEN fires THEN 'missing_tin_when_registered' END AS reason FROM j
"""

ID_REQUIRED_CHECK_SQL = f"""
WITH {_CONTEXT},
j AS (SELECT a.response_id, a.ord, lower(a.value) = 'yes' AND NOT coalesce(c.has_id, false) AS fires
      FROM {_DISTINCT_ANSWERS} a LEFT JOIN ctx c USING (response_id) WHERE a.question_key = 'q8_has_national_id')
SELECT response_id, ord, NOT coalesce(fires, false) AS ok,
       CASE WHEN fires THEN 'missing_id_number_when_available' END AS reason FROM j
"""

SELECTED_CATEGORY_REQUIRED_CHECK_SQL = f"""
WITH {_CONTEXT},
j AS (SELECT a.response_id, a.ord, a.category,
             a.category IS NOT NULL AND list_contains(coalesce(c.selected, []), a.category) AND a.value IS NULL AS fires
      FROM {_DISTINCT_ANSWERS} a LEFT JOIN ctx c USING (response_id)
      WHERE a.question_key IN ('q15_business_name', 'q16_business_address', 'q18_max_operating_capacity',
                               'q19_max_storage'))
SELECT response_id, ord, NOT coalesce(fires, false) AS ok,
       CASE WHEN fires THEN 'missing_value_for_selected_category:' || category END AS reason FROM j
"""

EMAIL_CHECK_SQL = f"""
WITH j AS (SELECT response_id, ord, value IS NOT NULL AND (NOT contains(value, '@') OR starts_with(value, '@')
                  OR ends_with(value, '@')) AS fires
           FROM {_DISTINCT_ANSWERS} a WHERE question_key = 'q7_email')
SELECT response_id, ord, NOT fires AS ok, CASE WHEN fires THEN 'bad_email_format' END AS reason FROM j
"""

PHONE_CHECK_SQL = f"""
WITH j AS (SELECT response_id, ord, value IS NOT NULL AND
                  NOT (length(regexp_replace(value, '[^\\p{{Nd}}]', '', 'g')) BETWEEN 9 AND 15) AS fires
           FROM {_DISTINCT_ANSWERS} a WHERE question_key IN ('q6_phone_number', 'q_candidate_phone'))
SELECT response_id, ord, NOT fires AS ok, CASE WHEN fires THEN 'bad_phone_length' END AS reason FROM j
"""

OTHER_CATEGORY_CHECK_SQL = f"""
WITH {_CONTEXT},
j AS (SELECT a.response_id, a.ord, a.value, list_contains(coalesce(c.selected, []), 'other') AS trig
      FROM {_DISTINCT_ANSWERS} a LEFT JOIN ctx c USING (response_id)
      WHERE a.question_key = 'q14_other_business_category'),
k AS (SELECT *, CASE WHEN trig AND value IS NULL THEN 'missing_q14_when_other_selected'
                     WHEN trig AND NOT (value IN (SELECT label FROM categories WHERE suffix <> 'other')
                                        OR lower(value) IN (SELECT lower(option) FROM choice_options
                                                            WHERE list_name = 'business_category_alias'))
                     THEN 'q14_not_valid_category' END AS reason FROM j)
SELECT response_id, ord, reason IS NULL AS ok, reason FROM k
"""

# The rule queries in reason order, with the quality dimension each one lowers. The other-category
# rule lowers valid_choice or dependency depending on its reason.
_RULES_IN_ORDER = (
    (CHOICE_CHECK_SQL, "'valid_choice'"),
    (AGE_RANGE_CHECK_SQL, "'numeric'"),
    (NON_NEGATIVE_CHECK_SQL, "'numeric'"),
    (TIN_REQUIRED_CHECK_SQL, "'dependency'"),
    (ID_REQUIRED_CHECK_SQL, "'dependency'"),
    (SELECTED_CATEGORY_REQUIRED_CHECK_SQL, "'dependency'"),
    (EMAIL_CHECK_SQL, "'contact'"),
    (PHONE_CHECK_SQL, "'contact'"),
    (OTHER_CATEGORY_CHECK_SQL,
     "CASE WHEN reason = 'q14_not_valid_category' THEN 'valid_choice' ELSE 'dependency' END"),
    (GPS_RANGE_CHECK_SQL, "'gps'"),
)

_FIRED = " UNION ALL ".join(
    f"SELECT response_id, ord, {i} AS pos, {dim} AS dim, reason FROM ({body}) WHERE NOT ok"
    for i, (body, dim) in enumerate(_RULES_IN_ORDER, start=1))

_FLAGGED = f"""
fired AS ({_FIRED}),
per_row AS (SELECT response_id, ord,
                   bool_or(dim = 'valid_choice') AS c, bool_or(dim = 'numeric') AS n, bool_or(dim = 'dependency') AS d,
                   bool_or(dim = 'contact') AS t, bool_or(dim = 'gps') AS g,
                   string_agg(reason, ';' ORDER BY pos) AS reasons
            FROM fired GROUP BY response_id, ord),
flagged AS (SELECT a.response_id, a.ord, a.question_key, a.value IS NOT NULL AS dq_present,
                   NOT coalesce(p.c, false) AS dq_valid_choice, NOT coalesce(p.n, false) AS dq_numeric_ok,
                   NOT coalesce(p.d, false) AS dq_dependency_ok, NOT coalesce(p.t, false) AS dq_contact_ok,
                   NOT coalesce(p.g, false) AS dq_gps_ok, p.reasons
            FROM {_DISTINCT_ANSWERS} a LEFT JOIN per_row p USING (response_id, ord)),
verdict AS (SELECT *, dq_present AND dq_valid_choice AND dq_numeric_ok AND dq_dependency_ok AND dq_contact_ok
                      AND dq_gps_ok AS dq_pass FROM flagged),
final AS (SELECT response_id, ord, question_key, dq_present, dq_valid_choice, dq_numeric_ok, dq_dependency_ok,
                 dq_contact_ok, dq_gps_ok, dq_pass,
                 CASE WHEN dq_pass THEN '' WHEN reasons IS NOT NULL THEN reasons ELSE 'failed' END AS dq_failed_reason
          FROM verdict)"""

FLAG_STORED_ANSWERS_SQL = f"""
WITH {_FLAGGED}
SELECT response_id, ord, dq_present, dq_valid_choice, dq_numeric_ok, dq_dependency_ok, dq_contact_ok, dq_gps_ok,
       dq_pass, dq_failed_reason FROM final
"""

QUESTION_FLAGS_PER_RESPONSE_SQL = f"""
WITH {_FLAGGED},
firsts AS (SELECT response_id, question_key, dq_failed_reason AS reason, min(ord) AS o FROM final
           WHERE dq_failed_reason <> '' GROUP BY ALL),
joined AS (SELECT response_id, question_key, string_agg(reason, ';' ORDER BY o) AS reasons FROM firsts GROUP BY ALL),
passes AS (SELECT response_id, question_key, bool_and(dq_pass) AS all_pass FROM final GROUP BY ALL)
SELECT p.response_id, p.question_key, p.all_pass, j.reasons
FROM passes p LEFT JOIN joined j ON p.response_id = j.response_id AND p.question_key IS NOT DISTINCT FROM j.question_key
"""

QUALITY_PASS_RATES_SQL = f"""
WITH {_FLAGGED},
cells AS (UNPIVOT (SELECT dq_present, dq_valid_choice, dq_numeric_ok, dq_dependency_ok, dq_contact_ok, dq_gps_ok,
                          dq_pass FROM final)
          ON dq_present, dq_valid_choice, dq_numeric_ok, dq_dependency_ok, dq_contact_ok, dq_gps_ok, dq_pass
          INTO NAME flag VALUE ok),
names(flag) AS (VALUES ('dq_present'), ('dq_valid_choice'), ('dq_numeric_ok'), ('dq_dependency_ok'),
                       ('dq_contact_ok'), ('dq_gps_ok'), ('dq_pass'))
SELECT n.flag, count(c.ok) AS answers, count_if(c.ok) AS passed,
       CASE WHEN count(c.ok) > 0 THEN count_if(c.ok) / count(c.ok) END AS pass_rate
FROM names n LEFT JOIN cells c USING (flag) GROUP BY n.flag
"""


def _pivot_by_question_sql(keys: tuple[str, ...]) -> str:
    cells = ",\n       ".join(f"max(joined) FILTER (WHERE question_key = '{k}') AS {k}" for k in keys)
    return f"""
WITH j AS ({JOINED_ANSWERS_SQL}),
ids AS (SELECT DISTINCT response_id FROM answer_rows)
SELECT ids.response_id,
       {cells}
FROM ids LEFT JOIN j USING (response_id) GROUP BY ids.response_id
"""


PIVOT_BY_QUESTION_SQL = _pivot_by_question_sql(tuple(VALUE_CHAIN.question_keys()))


_FLAG_MEASURES = (("dq_present", "p"), ("dq_valid_choice", "c"), ("dq_numeric_ok", "n"), ("dq_dependency_ok", "d"),
                  ("dq_contact_ok", "t"), ("dq_gps_ok", "g"), ("dq_pass", "ok"))


def _pivot_by_question_flags_sql(keys: tuple[str, ...]) -> str:
    cells = {}
    for k in keys:
        cells[k] = f"max(joined) FILTER (WHERE question_key = '{k}')"
        for flag, alias in _FLAG_MEASURES:
            cells[f"{k}__{flag}"] = f"bool_and({alias}) FILTER (WHERE question_key = '{k}')"
        cells[f"{k}__dq_failed_reason"] = f"max(reasons) FILTER (WHERE question_key = '{k}')"
    order = pivot.in_question_order(["response_id", *cells], ["response_id"], VALUE_CHAIN.column_order)
    select = ",\n       ".join(f'{cells[n]} AS "{n}"' for n in order if n != "response_id")
    bools = ", ".join(f"bool_and({flag}) AS {alias}" for flag, alias in _FLAG_MEASURES)
    return f"""
WITH {_FLAGGED},
j AS ({JOINED_ANSWERS_SQL}),
firsts AS (SELECT response_id, question_key, dq_failed_reason AS reason, min(ord) AS o FROM final
           WHERE dq_failed_reason <> '' GROUP BY ALL),
rs AS (SELECT response_id, question_key, string_agg(reason, ';' ORDER BY o) AS reasons FROM firsts GROUP BY ALL),
fl AS (SELECT response_id, question_key, {bools} FROM final GROUP BY ALL),
per_key AS (SELECT fl.*, j.joined, rs.reasons FROM fl LEFT JOIN j USING (response_id, question_key)
            LEFT JOIN rs USING (response_id, question_key))
SELECT response_id,
       {select}
FROM per_key GROUP BY response_id
"""


PIVOT_BY_QUESTION_FLAGS_SQL = _pivot_by_question_flags_sql(tuple(VALUE_CHAIN.question_keys()))
