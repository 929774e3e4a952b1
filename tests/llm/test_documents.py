"""The document operators on small invented texts, against plain brute force."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldform.llm import html_text, mixing, packing, pii, quality_model, quality_rules, repeats, sharding, simhash, vectors
from fieldform.llm.queries import ranks_path

SCHEMA = "doc_id long, text string, source string, shard string, size string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, junk, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    out = [prose(rng.randint(60, 200)) for _ in range(40)]
    out += [out[0]] * 6 + [out[1] + " end", out[1] + " End"] + [f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(5)]
    return out + ["", None, "one", "é" * 120, "long " * 3000, "x" * 9000, "1 " * 6000, "\U0001F600 " * 150]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a null and a repeated id, and columns whose names clash with results."""
    ids = [*range(len(texts) - 2), None, 5]
    rows = [(i, t, None if n % 7 == 0 else f"s{n % 3}", "own", "own") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _strings(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_growing_moves_records_only_to_the_new_shard(spark):
    rows = spark.range(4000).select("id", sharding.shard_of(["id"], [1, 1, 2]).alias("a"), sharding.shard_of(["id"], [1, 1, 2, 1]).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in rows)
    assert 1800 < sum(r.a == 2 for r in rows) < 2200
    assert 650 < sum(r.b == 3 for r in rows) < 950


def test_slots_have_no_gaps(documents):
    rows = documents.select("doc_id", (F.length("text") % 2).alias("part"))
    parts = {}
    for r in sharding.number_slots(rows, "part", ["doc_id"]).collect():
        parts.setdefault(r.part, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in parts.values())


def test_mix_fills_up_to_three_epochs(spark):
    rows = [(i, s, n) for s, count, n in (("a", 10, 10), ("b", 400, 10), (None, 500, 10), ("z", 3, 0)) for i in range(count)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(sizes, mixing.plan_mix(sizes, [5.0, 2.0, 1.0])).collect()
    target = {r.source: r.target for r in mixed}
    assert target["a"] == 300 and target["z"] == 0 and abs(sum(target.values()) - 9100) < 1e-6
    for source, want in target.items():
        assert abs(sum(r.size * r.repeats for r in mixed if r.source == source) - want) <= 5
    assert mixed == mixing.mix(sizes, mixing.plan_mix(sizes, [5.0, 2.0, 1.0])).collect()


def test_close_pairs_equal_all_pairs():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 150, np.uint64)
    prints = np.r_[prints, prints[:60] ^ np.uint64(0b1111), prints[:60] ^ np.uint64(0b11111 << 30), prints[:5]]
    got = {(int(a), int(b)) for i, j in simhash.close_pairs(prints, 4) for a, b in zip(i, j)}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert got == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 4)) if a < b}


def test_near_duplicates_leave_one(documents, texts):
    rows = simhash.near_duplicate_groups(simhash.fingerprints(documents, 4), 4).collect()
    assert len(rows) == len(texts)
    group = {r.doc_id: r.component_id for r in rows if r.doc_id != 5}
    assert {group[i] for i in (0, *range(40, 46))} == {0} and group[46] == group[47] and group[2] == 2
    kept = [r.doc_id for r in simhash.drop_near_duplicates(documents, 4, 4).collect()]
    assert 0 in kept and not {40, 45} & set(kept) and None in kept


def test_counts_and_verdicts(documents, texts):
    rows = quality_rules.judge(documents).collect()
    want = Counter()
    for t in texts:
        words = _strings(t)
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        want[len(words), len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})] += 1
    assert Counter((r.n_words, r.n_repeat_words) for r in rows) == want
    assert all(r.kept for r in rows if r.doc_id in range(6, 40)) and not any(r.kept for r in rows if r.n_words < 50)


def test_personal_data_is_found_and_masked(spark):
    text = "\U0001F600 write to jo.x@mail.example.com, call +1 (200) 555-0100 or 10.0.0.256 10.0.0.7; card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "a" * 50000), (4, "plain")], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in pii.find_private(rows).collect()}
    assert spans == {1: [("email", "jo.x@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (200) 555-0100")], 2: [], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in pii.sanitise(rows).collect()}
    assert masked[1] == "\U0001F600 write to <email>, call <phone> or 10.0.0.256 <ip>; card <card> not 4111 1111 1111 1112" and masked[4] == "plain"


def test_a_term_that_gives_an_entity_away(spark):
    """The name and the address are made up."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = [(i, " ".join(word() for _ in range(9)) + " Zaphira jo@x.example " + " ".join(word() for _ in range(9))) for i in range(6)]
    rows += [(i, " ".join(word() for _ in range(20))) for i in range(6, 300)]
    found = pii.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("size(terms) > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(6)) and {s.value for r in found for s in r.terms} == {"Zaphira"}


def test_repeated_passages_go(spark, texts):
    texts = [t for t in texts if t is None or len(t) < 5000] + ["ab" * 200]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            gone[at:at + 100] |= window in seen
            seen.add(window)
        want[i] = len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(rows, 100).collect()}
    assert got == want


def test_packing_is_whole_and_tight(documents, texts):
    pieces = packing.pack(packing.tokenize(documents, ranks_path(), 128, keep_ids=True), 128).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 128
    total = sum(p.length for p in pieces)
    assert total == sum(len(p.ids) for p in pieces) and len(sequences) <= 1.1 * total / 128 + 2


def test_packed_sequences_hold_their_tokens(spark, documents):
    rows = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    assert rows and all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, np.uint32).tobytes()) == r.ids_crc32 for r in rows)


def test_tokens_equal_the_public_tokenizer(texts):
    tokenizers = pytest.importorskip("tokenizers")
    from fieldform.llm.tokens import Encoder, added_tokens
    reference = tokenizers.Tokenizer.from_file(ranks_path().replace(".tiktoken", ".json"))
    with open(ranks_path()) as file:
        encoder = Encoder(file.read(), added_tokens(ranks_path()))
    for t in [*texts, "a  b", "a \n b", "\n\n \n b", " x ", "don't, 's", "a\0 b", "x\t y  ", "a <|endoftext|> b<|endoftext|>", "<|endoftext|>"]:
        assert encoder.ids(t or "") == np.array(reference.encode(t or "", add_special_tokens=False).ids, np.uint32).tobytes()


def test_classifier_tells_unseen_texts(texts):
    rng = random.Random(9)
    good = [" ".join(rng.choices(["the", "sun", "rose", "over", "quiet", "hills", "and", "we", "walked."], k=60)) for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in g.split()) for g in good[:150]]
    model = quality_model.QualityModel(good[:200] + bad[:100], [1] * 200 + [0] * 100)
    assert (model.scores(good[200:]) > 0.5).mean() > 0.95 and (model.scores(bad[100:]) < 0.5).mean() > 0.95
    assert ((model.scores(["", None, "x"]) >= 0) & (model.scores(["", None, "x"]) <= 1)).all()


def test_no_labels_no_opinion(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    documents = spark.createDataFrame([(1, "a text"), (2, None), (3, "")], "doc_id long, text string")
    score = quality_model.scorer(quality_model.fit(documents, none))
    assert [r.s for r in documents.select(score("text").alias("s")).collect()] == [0.5] * 3


def test_different_texts_of_one_id_both_stay(spark):
    """The texts are made up; the first comes twice."""
    texts = [" ".join(f"{word}{i}" for i in range(80)) for word in ("tea", "tea", "rain")]
    rows = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_duplicates(rows, 4, 4).collect()) == sorted(set(texts))


def test_pages_keep_articles_and_lose_what_a_host_repeats(spark):
    site = "Read all about tea and coffee on our little site"
    pages = [(i, f"https://a.example/{i}", f"<div>{site}</div><p>story {i}{i} is &lt;new&gt;<br>here<script>var x='</p>'</script>") for i in range(4)]
    pages += [(9, "https://a.example/9", f"<nav>menu</nav><article><h1>Title</h1><p>{site}<p>more &amp; more</article><footer>foot</footer>"), (10, None, None)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}{i} is <new> here" for i in range(4)} | {9: f"Title\n{site}\nmore & more", 10: ""}


def test_hosts_lose_furniture_but_no_phrases_or_repeated_articles(spark):
    """The pages are made up; each word of ``own`` stands on one page only."""
    own = lambda i, n=12: " ".join(f"w{i}x{k}" for k in range(n))
    plea = "please subscribe to our letter to read more such fine stories every week"
    pages = [(i, f"<article><p>{own(i)}</p><p>{plea}</p></article>") for i in range(6)]
    pages += [(i, f"<p>{own(i)} at the end of the day it was {own(-i)}</p>") for i in range(10, 16)]
    pages += [(i, f"<p>{own(99, 30)}</p><p>{own(98, 20)}</p><p>seen {i}</p>") for i in range(20, 26)]
    rows = [(i, f"https://a.example/{i}", html) for i, html in pages]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: own(i) for i in range(6)} | {i: f"{own(i)} at the end of the day it was {own(-i)}" for i in range(10, 16)}
                   | {i: f"{own(99, 30)}\n{own(98, 20)}\nseen {i}" for i in range(20, 26)})


@pytest.mark.parametrize("html", [
    '<div class="content with-sidebar"><nav>menu</nav><article><p>the story</p></article></div>',
    '<article class="post category-social"><p>the story</p><div class="share">tell</div></article>',
    '<div class="content with-sidebar"><p>the story</p></div>',
    "<html><head><title>Title</title><body><p>the story</p></body></html>",
    "<head><meta charset=utf-8><title>Title</title><p>the story</p>",
    '<article><p>the story</p><div class="comments"><article>me too</article></div></article>',
])
def test_class_words_and_open_heads_keep_the_article(html):
    assert html_text.page_blocks(html)[1] == ["the story"]


def test_similar_vectors_link(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((120, 16))
    points = np.r_[base, base[:60] + 0.15 * rng.standard_normal((60, 16)), base[:20]].astype(np.float32)
    rows = [(i, p.tolist(), i % 120 % 3) for i, p in enumerate(points)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, points[0].tolist(), None), (904, [1.0, 2.0], 1)]
    got = {r.vec_id: r for r in vectors.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    label = np.arange(len(points)) % 120 % 3
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    assert [got[i].n_links for i in range(len(points))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_a_dense_group_keeps_its_links_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 100)
    rng = np.random.default_rng(6)
    points = rng.standard_normal((3000, 64))
    points[:1000] = points[0] + 0.23 * rng.standard_normal((1000, 64))
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points.astype(np.float32))]
    got = vectors.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert sum(r.n_links for r in got) >= 0.98 * ((unit @ unit.T >= 0.93).sum() - len(points))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    sizes = none.select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    vectors_of = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [sharding.number_slots(none, "shard", ["doc_id"]), mixing.mix(sizes, mixing.plan_mix(sizes, [1.0])), quality_rules.judge(none),
               simhash.drop_near_duplicates(none, 4, 4), pii.sanitise(none), repeats.remove_repeats(none), vectors.link_similar(vectors_of, 0.9),
               packing.pack(packing.tokenize(none, ranks_path(), 64), 64),
               html_text.extract(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
