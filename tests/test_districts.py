"""District names, coffee from further upstream, and misspelt names against plain loops."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldform.functions.text import WHITE_SPACE
from fieldform.operators import districts
from fieldform.plans import fieldwork_queries
from fieldform.sources.tables import read_table

from test_fieldwork import _document, _latest


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _plain(text):
    return " ".join(text.translate(dict.fromkeys(map(ord, WHITE_SPACE), " ")).split(" ")).strip().lower() if text else ""


def _squeezed(text):
    return re.sub(" +", " ", _plain(text))


def test_district_names(spark, folder):
    known = {r.source_district for r in fieldwork_queries.district_sourcing_flows(spark, folder).collect()}
    suffixes = [r.suffix for r in read_table(spark, folder, "categories").collect()]
    counts = defaultdict(lambda: defaultdict(int))
    for r in _latest(read_table(spark, folder, "submissions").collect()):
        doc = _document(r.responses) or {}
        texts = [doc[k] for s in suffixes if isinstance(doc.get(k := f"q_{s}_bussines_address"), str)]
        for part in {_squeezed(p) for t in texts for p in re.split(r"[,\r\n]", t)} & known:
            if r.adm_2_id is not None:
                counts[r.adm_2_id][part] += 1
    want = {i: min(parts.items(), key=lambda p: (-p[1], p[0])) for i, parts in counts.items()}
    got = fieldwork_queries.district_names(spark, folder).collect()
    assert {r.adm_2_id: (r.name, r.responses) for r in got} == want and len(got) == len(want)


def test_upstream_districts(spark, folder):
    named = defaultdict(list)
    for r in fieldwork_queries.district_names(spark, folder).collect():
        named[r.name].append(r.adm_2_id)
    given, supply = defaultdict(float), defaultdict(float)
    for r in fieldwork_queries.district_sourcing_flows(spark, folder).where("adm_2_id IS NOT NULL").collect():
        supply[r.adm_2_id] += r.annual_kgs or 0
        if r.source_district in named:
            given[r.adm_2_id, min(named[r.source_district])] += r.annual_kgs or 0
    links = defaultdict(set)
    for (i, source), kgs in given.items():
        if i != source and supply[i] > 0 and kgs >= 0.05 * supply[i]:
            links[i].add(source)
    want = {}
    for start in list(links):
        level, steps, seen = {start}, 0, {start}
        while level := {s for i in level for s in links.get(i, ())} - seen:
            steps += 1
            seen |= level
            want |= {(start, s): steps for s in level}
    got = fieldwork_queries.upstream_districts(spark, folder).collect()
    assert {(r.adm_2_id, r.upstream_id): r.steps for r in got} == want and len(got) == len(want)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spellings_find_the_nearest_name(spark):
    """Made-up names and texts that are up to a few edits away from them."""
    rng = random.Random(4)
    names = ["".join(rng.choices("abcdé ", k=rng.randint(1, 12))).strip() or "x" for _ in range(60)]
    texts = ["a", "ab", "zzz", "nothing like it"]
    for name in names * 4:
        letters = list(name)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "q"])
        texts.append("".join(letters) or "b")
    rows = [("place" if i % 2 else "trade", f"r{i % 90}", t) for i, t in enumerate(texts)]
    known = [("place", n) for n in names[:40]] + [("trade", n) for n in names[20:]]
    got = districts.match_spellings(spark.createDataFrame(rows, "kind string, response_id string, text string"),
                                    spark.createDataFrame(known, "kind string, name string")).collect()
    want = {}
    for kind, _, text in rows:
        edits, name = min((_edits(text, n), n) for k, n in known if k == kind)
        want[kind, text] = (len({r for k, r, t in rows if (k, t) == (kind, text)}), *((name, edits) if edits <= len(text) // 3 else (None, None)))
    assert {(r.kind, r.text): (r.responses, r.match, r.edits) for r in got} == want and len(got) == len(want)


def test_typed_names_are_plain(spark, small_dir):
    from fieldform.plans.common import spec_from_tables, submissions
    found = districts.typed_names(submissions(spark, small_dir), spec_from_tables(spark, small_dir))
    flows = fieldwork_queries.district_sourcing_flows(spark, small_dir)
    texts = lambda df, c: {r[0] for r in df.select(c).distinct().collect()}
    assert texts(found.where("kind = 'district'"), "text") == texts(flows, "source_district")
    assert found.where("kind = 'category'").count() > 0 and found.where(F.col("text") != F.trim(F.lower("text"))).count() == 0
