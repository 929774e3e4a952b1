"""The questionnaire's rules called from SQL, and embedded objects, against plain Python."""

from __future__ import annotations

import ast
import json
import math
import re

import pytest

from fieldform.functions.text import WHITE_SPACE
from fieldform.operators import embedded, questionnaire_rules
from fieldform.plans import extract_queries, fieldwork_queries
from fieldform.sources.tables import read_table
from fieldform.spec import VALUE_CHAIN

from test_fieldwork import _document, _number


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _broken(doc, flags, truthy):
    text = lambda key: str(doc[key]) if isinstance(doc.get(key), (str, int, float)) and not isinstance(doc[key], bool) else None
    given = lambda key: bool((text(key) or "").strip(WHITE_SPACE))
    told = lambda key: (text(key) or "").replace(",", "")
    read = lambda t: _number(t) if _number(t) is not None else _number(re.sub(r"[^0-9.\-]", "", t))
    amount = lambda key: read(told(key)) or 0
    fine = lambda n: 0 < n < math.inf
    recorded = lambda key: doc.get(key) is True or (isinstance(doc.get(key), (int, float)) and doc[key] == 1)
    chosen = [s for s, key in flags.items() if isinstance(doc.get(key), str) and doc[key].strip(WHITE_SPACE).lower() in truthy]
    found = set() if chosen else {("Q13", "all")}
    for s in chosen:
        for question, key in (("Q18", f"q_{s}_max_operating_capacity"), ("Q19", f"q_{s}_max_storage")):
            if not fine(amount(key)) and (text(key) or "").strip(WHITE_SPACE).lower() != "unknown":
                found.add((question, s))
    if "hs" in chosen:
        hullers = amount("q_huller_operated")
        found |= {("Q20", "hs")} if not fine(hullers) or hullers % 1 else set()
        found |= set() if given("q_total_processing_per_year_hs") else {("Q21", "hs")}
    sources = doc.get("q_recieve_coffee_from_trader")
    named = [x.strip(WHITE_SPACE).lower() for x in (sources if isinstance(sources, list) else [sources]) if isinstance(x, str)]
    if "trader" in chosen and "other" in named and not given("q_recieve_coffee_from_others_trader"):
        found.add(("Q27", "trader"))
    return found | {(q, "all") for q, key in (("Q29", "q_vca_photo_sign_post"), ("Q30", "q_vca_photo_premises")) if not recorded(key)}


def test_rules_over_a_folder(spark, folder):
    truthy = {r.option.lower() for r in read_table(spark, folder, "choice_options").where("list_name = 'truthy'").collect()}
    flags = {r.suffix: r.flag_key for r in read_table(spark, folder, "categories").collect()}
    want = {(r.cce_id, *rule) for r in read_table(spark, folder, "submissions").collect()
            if (doc := _document(r.responses)) is not None for rule in _broken(doc, flags, truthy)}
    got = [tuple(r) for r in fieldwork_queries.questionnaire_rules_job(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_rules_on_a_table_the_caller_names(spark):
    """A made-up table; its second document is none."""
    questionnaire_rules.register_rules(spark, VALUE_CHAIN)
    spark.createDataFrame([(1, '{"q_vca_photo_premises": 1, "q_vca_photo_sign_post": {"a": 1, "a": 2}}'), (2, "{} x")], "id long, doc string").createOrReplaceTempView("own_uploads")
    got = {tuple(r) for r in spark.sql("SELECT id, inline(broken) FROM (SELECT id, broken_rules(doc) AS broken FROM own_uploads)").collect()}
    assert got == {(1, "Q13", "all"), (1, "Q29", "all")}


@pytest.mark.parametrize("text, members", [
    ("""{'name': "O'Neil", 'phone': None, 'ok': True}""", {"name": "O'Neil", "phone": None, "ok": "true"}),
    ('{"name": "O\'Neil", "phone": null, "ok": true}', {"name": "O'Neil", "phone": None, "ok": "true"}),
    ('{"n": 1.50, "n": 1e3, "e": "", "s": " a\\n"}', {"n": "1e3", "e": "", "s": " a\n"}), ("{'n': 1.50, 'm': -2, 's': 'it\\'s'}", {"n": "1.50", "m": "-2", "s": "it's"}),
    ("{}", {}), ("{'a'}", None), ("{'a': b}", None), ("{1: 2}", None), ("{'a': 1} x", None), ("[1]", None), ("", None), (None, None), ("{" * 5000, None)])
def test_objects_of_both_styles(text, members):
    assert embedded.object_members(text) == members


def test_embedded_columns(spark, folder):
    want = {}
    for r in read_table(spark, folder, "raw_extract").dropDuplicates(["cce_id"]).collect():
        for column in ("metadata_json", "q28_vca_gps_json", "q_candidate_info_json"):
            for read in (json.loads, ast.literal_eval):
                try:
                    found = read((r[column] or "").strip(WHITE_SPACE))
                except (ValueError, SyntaxError):
                    continue
                if isinstance(found, dict):
                    want |= {(r.cce_id, column, k): v for k, v in found.items()}
                break
    got = {(r.cce_id, r.column_name, r.member): r.value for r in extract_queries.decode_embedded_columns(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == v for k, v in want.items() if v is None or isinstance(v, str))
