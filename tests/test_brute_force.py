"""Queries without reference SQL, checked against plain-Python versions written from their
descriptions, over the smallest scale and the odd-rows copy of the tables."""

from __future__ import annotations

import ast
import json
from collections import Counter

import pandas as pd
import pytest

from fieldform.plans import extract_queries as eq

LAT, LON, RAW = "q28_vca_gps_latitude", "q28_vca_gps_longitude", "q28_vca_gps_raw"
OBJECT_CELLS = {"metadata_json", "q28_vca_gps_json", "q_candidate_info_json"}


def _clean(x):
    if x is None:
        return None
    s = str(x).strip()
    return s or None


def _decode(text):
    """JSON first, then a Python-style literal (single quotes); None when neither parses."""
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        pass
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None


def _distinct_extract(folder):
    df = pd.read_parquet(f"{folder}/raw_extract.parquet")
    return df.drop_duplicates("cce_id")


def _folders(request):
    return [request.getfixturevalue("small_dir"), request.getfixturevalue("odd_dir")]


def _gps_rows(cce_id, cell):
    if cell is not None:
        obj = _decode(cell.strip())
        if isinstance(obj, dict):
            return [(cce_id, LAT, _clean(obj.get("latitude"))), (cce_id, LON, _clean(obj.get("longitude")))]
    return [(cce_id, RAW, _clean(cell))]


def _list_items(cell):
    if cell is None:
        return []
    t = cell.strip()
    if t == "":
        return []
    parsed = _decode(t)
    if isinstance(parsed, list):
        items = parsed
    elif isinstance(parsed, str) and t[0] in "\"'":
        items = [parsed]
    elif isinstance(parsed, dict):
        return []
    else:
        items = [t]
    return [s.strip() for s in items if isinstance(s, str) and s.strip()]


@pytest.mark.parametrize("which", [0, 1])
def test_split_gps(spark, request, which):
    folder = _folders(request)[which]
    want = Counter()
    for r in _distinct_extract(folder).itertuples():
        want.update(_gps_rows(r.cce_id, r.q28_vca_gps_json))
    got = Counter(tuple(r) for r in eq.split_gps(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_coerce_list_columns(spark, request, which):
    folder = _folders(request)[which]
    df = _distinct_extract(folder)
    cols = [c for c in df.columns if c.endswith("_json") and c not in OBJECT_CELLS]
    assert len(cols) == 33
    want = Counter()
    for row in df.to_dict("records"):
        for c in cols:
            for i, item in enumerate(_list_items(row[c]), start=1):
                want[(row["cce_id"], c, i, item)] += 1
    got = Counter(tuple(r) for r in eq.coerce_list_columns(spark, folder).collect())
    assert got == want


def _link_keys(row):
    try:
        doc = json.loads(row.responses) if row.responses is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    keys = {("r", row.response_id)}
    idn = doc.get("q_vca_id_number")
    if isinstance(idn, str) and idn.strip():
        keys.add(("i", idn.strip().upper()))
    cand = doc.get("q_candidate_info")
    phone = cand.get("phone") if isinstance(cand, dict) else None
    if isinstance(phone, str):
        digits = "".join(ch for ch in phone if ch.isdecimal())
        if 9 <= len(digits) <= 15:
            keys.add(("p", digits))
    return keys
