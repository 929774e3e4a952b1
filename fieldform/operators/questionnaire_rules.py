"""The questionnaire's written rules on businesses, as a function that analysts call from their own SQL.

    SELECT cce_id, inline(broken) FROM (SELECT cce_id, broken_rules(responses) AS broken FROM my_uploads)

``broken_rules`` takes an answer document and lists the rules it breaks, each with the category concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldform.functions.json import let_last_key_win
from fieldform.functions.sql import clean_text, is_truthy, lenient_number, lit, strip_text
from fieldform.spec import Questionnaire

FUNCTION = "broken_rules"
RULE = "STRUCT<question: STRING, category: STRING>"


def _type(key: str) -> str:
    return f"coalesce(schema_of_variant(try_variant_get(d, '$.{key}', 'variant')), '')"


def _text(key: str) -> str:
    """A string or number as text, else null."""
    return f"CASE WHEN {_type(key)} RLIKE '^(STRING|BIGINT|DOUBLE|DECIMAL)' THEN try_variant_get(d, '$.{key}', 'string') END"


def _given(key: str) -> str:
    return f"({clean_text(_text(key))} IS NOT NULL)"


def _positive(key: str, whole: bool = False) -> str:
    """A declared quantity above zero; commas group digits."""
    number = lenient_number(f"replace({_text(key)}, ',', '')")
    finite = f"{number} BETWEEN double('4.9E-324') AND double('1.7976931348623157E308')"  # told once, as it is long
    return f"coalesce({finite}" + (f" AND {number} % 1 = 0" if whole else "") + ", false)"


def _says(text: str, word: str) -> str:
    return f"coalesce(lower({strip_text(text)}) = {lit(word)}, false)"


def _recorded(key: str) -> str:
    """A photo answer of JSON true or 1."""
    value = f"try_variant_get(d, '$.{key}', 'double')"
    return f"({_type(key)} RLIKE '^(BOOLEAN|BIGINT|DOUBLE|DECIMAL)' AND coalesce({value} = 1, false))"


def rules(spec: Questionnaire) -> list[tuple[str, str, str, str]]:
    """(question, category, SQL of when the rule applies, SQL of when it is kept); ``d`` is the document."""
    def chosen(suffix: str) -> str:
        key = next(c.flag_key for c in spec.categories if c.suffix == suffix)
        return f"({_type(key)} = 'STRING' AND {is_truthy(_text(key), spec.truthy)})"

    found = [("Q13", "all", "true", "(" + " OR ".join(chosen(s) for s in spec.suffixes) + ")")]
    for s in spec.suffixes:
        for question, key in (("Q18", f"q_{s}_max_operating_capacity"), ("Q19", f"q_{s}_max_storage")):
            found.append((question, s, chosen(s), f"({_positive(key)} OR {_says(_text(key), 'unknown')})"))
    if "hs" in spec.suffixes:
        found += [("Q20", "hs", chosen("hs"), _positive("q_huller_operated", whole=True)),
                  ("Q21", "hs", chosen("hs"), _given("q_total_processing_per_year_hs"))]
    if "trader" in spec.suffixes:
        sources = "q_recieve_coffee_from_trader"
        other = (f"({_says(_text(sources), 'other')} OR exists(coalesce(try_variant_get(d, '$.{sources}', 'array<string>'), array()), "
                 f"x -> {_says('x', 'other')}))")
        found.append(("Q27", "trader", f"{chosen('trader')} AND {other}", _given("q_recieve_coffee_from_others_trader")))
    return found + [("Q29", "all", "true", _recorded("q_vca_photo_sign_post")), ("Q30", "all", "true", _recorded("q_vca_photo_premises"))]


def register_rules(spark: SparkSession, spec: Questionnaire) -> None:
    """Makes ``broken_rules(document)`` known to the session's SQL; null for text that is no JSON object.

    The document is parsed once, as the one item of a list whose items are then checked.
    """
    let_last_key_win(spark)
    broken = ", ".join(f"CASE WHEN {applies} AND NOT {kept} THEN named_struct('question', {lit(question)}, 'category', {lit(category)}) END"
                       for question, category, applies, kept in rules(spec))
    items = "from_json(concat('[', document, ',null]'), 'array<variant>', map('allowSingleQuotes', 'false'))"
    checked = f"CASE WHEN schema_of_variant(d) LIKE 'OBJECT%' THEN array_compact(array({broken})) END"
    # text after the document would make more than two items, or none
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION}(document STRING) RETURNS ARRAY<{RULE}> "
              f"RETURN get(transform(filter(array({items}), i -> size(i) = 2), i -> get(transform(slice(i, 1, 1), d -> {checked}), 0)), 0)")


def violations(submissions: DataFrame, spec: Questionnaire) -> DataFrame:
    """One row per submission and broken rule: cce_id, question, category."""
    register_rules(submissions.sparkSession, spec)
    return submissions.selectExpr("cce_id", f"{FUNCTION}(responses) AS broken").selectExpr("cce_id", "inline(broken)")
