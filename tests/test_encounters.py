"""Interviews that meet in time or space, and the last event before a row, against plain loops."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fieldform.operators import encounters, pairing
from fieldform.plans import fieldwork_queries
from fieldform.sources.tables import read_table

from test_fieldwork import _document, _latest, _number


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _upload(i, lat=0.0, lon=0.0, by=1, start="2024-05-01 08:00:00", end="2024-05-01 09:00:00", district=1):
    """A made-up upload."""
    return (f"c{i:04}", f"r{i:04}", district, by, start, end, f'{{"q_vca_gps": {{"latitude": "{lat}", "longitude": "{lon}"}}}}')


def _uploads(spark, rows):
    made = spark.createDataFrame(rows, "cce_id string, response_id string, adm_2_id long, submitted_by_id long, start_time string, end_time string, responses string")
    return made.withColumns({c: F.col(c).cast("timestamp") for c in ("start_time", "end_time")}).withColumn("created", F.lit(None).cast("timestamp"))


def _metres(a, b):
    """Distance from the angle between two places, by another formula than the library's."""
    (x, y), (u, v) = ([math.radians(n) for n in p] for p in (a, b))
    p, q = ([math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)], [math.cos(u) * math.cos(v), math.cos(u) * math.sin(v), math.sin(u)])
    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(p, q) / 2))


@pytest.mark.parametrize("block_rows", [3, 5000])
def test_every_pair_of_a_key_once(spark, block_rows):
    rows = spark.createDataFrame([(i, None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 5}") for i in range(60)], "id long, key string")
    got = [(r.a.id, r.b.id) for r in pairing.pairs_by_key(rows, ["key"], "id", block_rows).collect()]
    key = {r.id: r.key for r in rows.collect()}
    want = {frozenset((i, j)) for i in key for j in key if i < j and key[i] is not None and key[i] == key[j]}
    assert len(got) == len(want) and {frozenset(p) for p in got} == want


def test_simultaneous_interviews(spark, folder):
    held = [r for r in _latest(read_table(spark, folder, "submissions").collect())
            if None not in (r.adm_2_id, r.submitted_by_id, r.start_time, r.end_time) and timedelta(0) <= r.end_time - r.start_time <= timedelta(days=1)]
    want = {}
    for n, a in enumerate(held):
        for b in held[:n]:
            both = min(a.end_time, b.end_time) - max(a.start_time, b.start_time)
            if a.adm_2_id == b.adm_2_id and a.submitted_by_id != b.submitted_by_id and both > timedelta(0):
                want[min(a.cce_id, b.cce_id), max(a.cce_id, b.cce_id)] = (a.adm_2_id, both.total_seconds())
    got = fieldwork_queries.simultaneous_interviews(spark, folder).collect()
    assert {(r.cce_id_a, r.cce_id_b): (r.adm_2_id, r.overlap_seconds) for r in got} == want and len(got) == len(want)


def test_overlaps_at_the_edges(spark):
    rows = [_upload(0), _upload(1, by=2, start="2024-05-01 09:00:00", end="2024-05-01 09:30:00"),  # only touches the first
            _upload(2, by=3, start="2024-05-01 08:30:00", end="2024-05-01 08:30:00"),  # no duration
            _upload(3, by=4, start="2024-05-01 08:59:59.5", end="2024-05-02 08:59:59.5"),  # 24 hours
            _upload(4, by=5, start="2024-05-01 08:00:00", end="2024-05-02 08:00:01"),  # longer than a day
            _upload(5, by=1), _upload(6, by=6, district=2)]
    got = {(r.cce_id_a, r.cce_id_b): r.overlap_seconds for r in encounters.simultaneous_interviews(_uploads(spark, rows)).collect()}
    assert got == {("c0000", "c0003"): 0.5, ("c0001", "c0003"): 1800.0, ("c0003", "c0005"): 0.5}


def test_nearby_businesses(spark, folder):
    places = {}
    for r in _latest(read_table(spark, folder, "submissions").collect()):
        gps = (_document(r.responses) or {}).get("q_vca_gps")
        if isinstance(gps, dict):
            lat, lon = (_number(str(gps.get(k))) for k in ("latitude", "longitude"))
            if lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
                places[r.cce_id] = lat, lon
    want = {(a, b): d for a in places for b in places if a < b and (d := _metres(places[a], places[b])) <= 200}
    got = fieldwork_queries.nearby_businesses(spark, folder).collect()
    assert {(r.cce_id_a, r.cce_id_b) for r in got} == want.keys() and len(got) == len(want)
    assert all(r.distance_m == pytest.approx(want[r.cce_id_a, r.cce_id_b], abs=1e-3) for r in got)


def test_near_everywhere_on_the_globe(spark, monkeypatch):
    """Made-up places around spots on the date line, at a pole and elsewhere, many on one spot."""
    monkeypatch.setattr(pairing, "BLOCK_ROWS", 10)
    rng = random.Random(3)
    spots = [(0.3, 32.5), (10.0, 180.0), (-45.0, -180.0), (89.9995, 0.0), (-90.0, 77.0)]
    places = [(0.3, 32.5)] * 30
    for lat, lon in spots * 12:
        stretch = max(math.cos(math.radians(lat)), 1e-5)
        east = lon + rng.uniform(-0.002, 0.002) / stretch
        places.append((max(-90.0, min(90.0, lat + rng.uniform(-0.002, 0.002))), (east + 180) % 360 - 180))
    rows = [_upload(i, repr(lat), repr(lon)) for i, (lat, lon) in enumerate(places)]
    got = [(r.cce_id_a, r.cce_id_b) for r in encounters.nearby_businesses(_uploads(spark, rows)).collect()]
    want = {(rows[i][0], rows[j][0]) for j in range(len(rows)) for i in range(j) if _metres(places[i], places[j]) <= 200}
    assert set(got) == want and len(got) == len(want) > 600


def test_last_before(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, *range(40)])) for i in range(150)]
    events = [(rng.choice([None, 1, 1, 2, 4]), rng.choice([None, *range(0, 40, 3)]), rng.randint(0, 3), rng.choice([None, "a", "b"])) for _ in range(90)]
    events += events[:20]
    found = encounters.last_before(spark.createDataFrame(rows, "id long, user long, at long"),
                                   spark.createDataFrame(events, "user long, at long, number long, kind string"), "user", "at", ["number", "kind"])
    got = {r.id: r["last"] and tuple(r["last"]) for r in found.collect()}
    want = {}
    for i, user, at in rows:
        before = [e for e in events if None not in (user, at, e[1]) and e[0] == user and e[1] < at]
        want[i] = max(before, key=lambda e: (e[1], e[2], e[3] or ""), default=None)
    assert got == want


def test_no_rows(spark):
    none = _uploads(spark, [])
    assert encounters.simultaneous_interviews(none).count() == encounters.nearby_businesses(none).count() == 0
