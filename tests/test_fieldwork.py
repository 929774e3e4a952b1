"""The fieldwork reports against plain Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest

from fieldform.functions.text import WHITE_SPACE
from fieldform.plans import audit_queries, fieldwork_queries, stored_queries
from fieldform.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _document(text):
    """The JSON object in the text, a repeated key keeping its last value, else None."""
    try:
        found = json.loads(text or "")
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _created(row):
    return (row.created is not None, row.created.timestamp() if row.created else 0, row.cce_id)


def _latest(rows):
    uploads = defaultdict(list)
    for r in rows:
        uploads[r.response_id].append(r)
    return [max(u, key=_created) for u in uploads.values()]


def _number(text):
    """Plain decimal text, for the forms that hold a unit or a comma; None for what the test leaves out."""
    try:
        return float(text.split()[0])
    except (ValueError, IndexError):
        return None


def test_dump_audit_equals_direct_audit(spark, folder):
    got = {r.cce_id: r.failed_questions for r in audit_queries.csv_dump_audit_job(spark, folder).collect()}
    log = defaultdict(list)
    for r in audit_queries.audit_failure_log_job(spark, folder).collect():
        log[r.response_id].append(r.question)
    scope = {r.response_id for r in audit_queries.audit_view(spark, folder).collect()}
    ids = [r.cce_id for r in read_table(spark, folder, "submissions").select("cce_id").collect()]
    assert got == {i: sorted(log[i], key=lambda q: int(q[1:])) if i in scope else None for i in ids}


def test_completeness(spark, folder):
    always = ["q1_type_of_vca", "q2_vca_position", "q3_full_name", "q4_age", "q5_gender", "q6_phone_number", "q8_has_national_id",
              "q11_is_legally_registered", "q13_business_category", "q28_vca_gps_latitude", "q28_vca_gps_longitude"]
    every = ["q15_business_name", "q16_business_address", "q18_max_operating_capacity", "q19_max_storage"]
    named = ["q22_type_of_coffee", "q23_coffee_form", "q24_districts_received_from", "q25_annual_kgs_received", "q26_receive_coffee_from"]
    responses = defaultdict(list)
    for r in read_table(spark, folder, "answer_rows").collect():
        responses[r.response_id].append(r)
    want = {}
    for i, rows in responses.items():
        given = {(r.question_key, r.category) for r in rows if (r.value or "").strip(WHITE_SPACE)}
        yes = {r.question_key for r in rows if (r.value or "").lower() == "yes"}
        picked = {r.category for r in rows if r.question_key == "q13_business_category" and r.category is not None}
        due = always + ["q9_national_id_number"] * ("q8_has_national_id" in yes) + ["q12_tin_number"] * ("q11_is_legally_registered" in yes)
        due += ["q14_other_business_category"] * ("other" in picked)
        due += ["q20_hullers_operated", "q21_total_processing_per_year"] * ("hs" in picked)
        pairs = [(k, c) for c in picked for k in every + (named if c != "other" else [])]
        missing = [k for k in due if k not in {g[0] for g in given}] + [f"{k}__{c}" for k, c in pairs if (k, c) not in given]
        want[i] = (len(due) + len(pairs), sorted(missing))
    got = fieldwork_queries.respondent_completeness(spark, folder).collect()
    assert {r.response_id: (r.applicable, r.missing) for r in got} == want
    for r in got:
        assert r.answered == r.applicable - len(r.missing) and r.share == r.answered / r.applicable
        assert r.call_rank == 1 + sum(o.share < r.share for o in got)


def test_due_flags_excuse_only_answers_nobody_owed(spark, folder):
    flagged = {(r.response_id, r.ord): r for r in stored_queries.flag_stored_answers(spark, folder).collect()}
    due = fieldwork_queries.applicable_answer_flags(spark, folder).collect()
    assert {(r.response_id, r.ord) for r in due} == set(flagged) and len(due) == len(flagged)
    for r in due:
        plain = flagged[r.response_id, r.ord]
        if r.applicable:
            assert (r.dq_present, r.dq_contact_ok, r.dq_gps_ok) == (plain.dq_present, plain.dq_contact_ok, plain.dq_gps_ok)
            assert r.dq_valid_choice or not plain.dq_valid_choice
        else:
            assert not plain.dq_present and r.dq_present is None and r.dq_pass is None and r.dq_failed_reason is None
    totals = fieldwork_queries.enumerator_quality_summary(spark, folder).where("flag = 'dq_pass'").collect()
    assert sum(r.checked for r in totals) == sum(r.applicable for r in due)
    assert sum(r.passed for r in totals) == sum(bool(r.dq_pass) for r in due)


def _selected(spark, folder):
    """(latest upload, its document, category suffix) for every category that a response selects."""
    truthy = {r.option.lower() for r in read_table(spark, folder, "choice_options").where("list_name = 'truthy'").collect()}
    flags = {r.suffix: r.flag_key for r in read_table(spark, folder, "categories").collect()}
    for r in _latest(read_table(spark, folder, "submissions").collect()):
        doc = _document(r.responses) or {}
        for suffix, key in flags.items():
            if isinstance(doc.get(key), str) and doc[key].strip(WHITE_SPACE).lower() in truthy:
                yield r, doc, suffix


def _declared(told):
    """The quantities among the answers, or None if one is in a form the test leaves out."""
    numbers = [_number(str(t).replace(",", "")) for t in told if t is not None and not isinstance(t, (bool, list, dict))]
    return None if None in numbers else [n for n in numbers if 0 <= n < math.inf]


def test_sourcing_flows(spark, folder):
    flows = defaultdict(lambda: (set(), []))
    for r, doc, suffix in _selected(spark, folder):
        source = doc.get(f"q_district_coffee_received_{suffix}")
        if isinstance(source, str) and source.strip(WHITE_SPACE):
            named = " ".join(source.translate(dict.fromkeys(map(ord, WHITE_SPACE), " ")).split()).lower()
            responses, told = flows[named, r.adm_2_id]
            responses.add(r.response_id)
            told.append(doc.get(f"q_coffee_recieved_in_a_year_kgs_{suffix}"))
    got = {(r.source_district, r.adm_2_id): r for r in fieldwork_queries.district_sourcing_flows(spark, folder).collect()}
    assert {k: r.businesses for k, r in got.items()} == {k: len(v[0]) for k, v in flows.items()}
    for key, (_, told) in flows.items():
        numbers = _declared(told)
        if numbers is not None:
            assert got[key].annual_kgs == (pytest.approx(sum(numbers)) if numbers else None)


def test_capacity_totals(spark, folder):
    groups = defaultdict(list)
    for r, doc, suffix in _selected(spark, folder):
        groups[r.adm_2_id, suffix].append(doc.get(f"q_{suffix}_max_storage"))
    got = {(r.adm_2_id, r.suffix): r for r in fieldwork_queries.category_capacity_totals(spark, folder).collect()}
    assert {k: r.businesses for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for key, told in groups.items():
        numbers = _declared(told)
        if numbers is not None:
            assert got[key].storage_median == (pytest.approx(median(numbers)) if numbers else None)
            assert got[key].storage_total == (pytest.approx(sum(numbers)) if numbers else None)


def test_travel_pairs_each_interview_with_the_one_before(spark, folder):
    journeys = defaultdict(list)
    for r in _latest(read_table(spark, folder, "submissions").collect()):
        gps = (_document(r.responses) or {}).get("q_vca_gps")
        if None in (r.submitted_by_id, r.start_time, r.end_time) or r.end_time < r.start_time or not isinstance(gps, dict):
            continue
        lat, lon = (_number(str(gps.get(k))) for k in ("latitude", "longitude"))
        if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            journeys[r.submitted_by_id].append((r.start_time, r.cce_id, r.end_time, math.radians(lat), math.radians(lon)))
    want = {}
    for stops in journeys.values():
        stops.sort()
        for a, b in zip(stops, stops[1:]):
            cos = math.sin(a[3]) * math.sin(b[3]) + math.cos(a[3]) * math.cos(b[3]) * math.cos(a[4] - b[4])
            want[b[1]] = (a[1], (b[0] - a[2]).total_seconds(), 6371 * math.acos(min(1.0, cos)))
    got = {r.cce_id: r for r in fieldwork_queries.interview_travel_speeds(spark, folder).collect()}
    assert {i: r.previous_cce_id for i, r in got.items()} == {i: w[0] for i, w in want.items()}
    for i, (_, gap, km) in want.items():
        assert got[i].gap_seconds == pytest.approx(gap, abs=1e-5) and got[i].distance_km == pytest.approx(km, abs=1e-2)
        assert (got[i].speed_kmh is None) == (gap <= 0)


def test_resubmission_changes(spark, folder):
    uploads = defaultdict(list)
    for r in read_table(spark, folder, "submissions").collect():
        if _document(r.responses) is not None:
            uploads[r.response_id].append(r)

    def told(v):
        return v if isinstance(v, str) else json.dumps(v, sort_keys=True)

    want = set()
    for rows in uploads.values():
        rows.sort(key=_created)
        for a, b in zip(rows, rows[1:]):
            old, new = ({k: told(v) for k, v in _document(r.responses).items() if v is not None} for r in (a, b))
            for k in old.keys() | new.keys():
                if old.get(k) != new.get(k):
                    want.add((b.cce_id, k, a.cce_id, "added" if k not in old else "removed" if k not in new else "changed"))
    got = fieldwork_queries.resubmission_changes(spark, folder).collect()
    assert {(r.cce_id, r.answer_key, r.previous_cce_id, r.change) for r in got} == want and len(got) == len(want)


def test_weekly_progress(spark, folder):
    rows = [r for r in read_table(spark, folder, "submissions").collect() if r.created]
    uploads, first = defaultdict(int), {}
    for r in rows:
        week = r.created.date() - timedelta(days=r.created.weekday())
        uploads[r.project_id, week] += 1
        key = (r.project_id, r.response_id)
        first[key] = min(first.get(key, week), week)
    got = fieldwork_queries.progress_report_job(spark, folder).collect()
    assert {(r.project_id, r.week): r.uploads for r in got if r.uploads} == uploads
    for r in got:
        assert r.new_responses == sum(p == r.project_id and w == r.week for (p, _), w in first.items())
        assert r.total_responses == sum(p == r.project_id and w <= r.week for (p, _), w in first.items())
    for project in {r.project_id for r in got}:
        weeks = sorted(r.week for r in got if r.project_id == project)
        assert all(b - a == timedelta(days=7) for a, b in zip(weeks, weeks[1:]))


def test_any_form_by_its_definition(spark, folder):
    forms = defaultdict(list)
    for q in read_table(spark, folder, "form_questions").collect():
        forms[q.form_id].append(q)

    def items(doc, field):
        v = doc.get(field)
        listed = v if isinstance(v, list) else [v]
        texts = [x if isinstance(x, str) else json.dumps(x) for x in listed if x is not None and not isinstance(x, (dict, list))]
        return [t.strip(WHITE_SPACE) for t in texts if t.strip(WHITE_SPACE)]

    want = {}
    for r in read_table(spark, folder, "form_submissions").collect():
        doc = _document(r.answers) or {}
        for q in forms.get(r.form_id, []):
            found = items(doc, q.field)
            due = q.required_when_field and " | ".join(items(doc, q.required_when_field)).lower() == q.required_when_value.lower()
            fault = None
            if not found and (q.required or due):
                fault = "missing"
            elif q.options is not None and set(found) - set(q.options):
                fault = "invalid_choice"
            want[r.submission_id, q.question_key] = (" | ".join(found) or None, fault)
    got = {(r.submission_id, r.question_key): r for r in fieldwork_queries.survey_by_definition_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (value, fault) in want.items():
        assert got[key].value == value and got[key].ok == (got[key].reason is None)
        assert got[key].reason == fault or (fault is None and got[key].reason == "invalid_number")
