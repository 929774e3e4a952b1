"""Secrets and revealing terms in made-up texts; all names, addresses and tokens are invented."""

import hashlib
import random

from fieldform.llm import pii, queries

SECRET = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_secrets_are_masked_and_plain_words_stay(spark):
    texts = {f'set token = "{SECRET}" first': 'set token = "<secret>" first', '{"api_key": "abc12345XY=="}': '{"api_key": "<secret>"}',
             "PASSWORD: hunter2hunter2": "PASSWORD: <secret>", "password: required, token = something": None, f"commit {SECRET}": None,
             "token = ": None, "": None, "x" * 50000: None}
    rows = spark.createDataFrame([(t, i, "own") for i, t in enumerate(texts)], "text string, doc_id int, spans string")
    found = pii.sanitise(rows)
    assert found.columns == rows.columns
    assert {r.doc_id: r.text for r in found.collect()} == {i: want or t for i, (t, want) in enumerate(texts.items())}


def test_short_and_distant_names_go_wherever_they_stand(spark):
    rng = random.Random(4)
    texts = [f"{_prose(rng, 9)} the Ana {_prose(rng, 25)} +1 (200) 555-0100 the {_prose(rng, 9)}" for _ in range(8)]
    texts += [f"{_prose(rng, 9)} Ana {_prose(rng, 9)}"] + [f"the {_prose(rng, 20)}" for _ in range(400)]
    copied = f"{_prose(rng, 30)} jo@x.example {_prose(rng, 30)}"
    texts += [f"{copied} {_prose(rng, 1)}" for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.terms] for r in pii.find_private(rows).where("size(terms) > 0").collect()}
    assert found == {i: ["Ana"] for i in range(9)}


def test_result_columns(spark, tmp_path):
    text = f'\U0001F600 10.0.0.7 jo@x.example token = "{SECRET}"'
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.sanitise_documents(spark, str(tmp_path)).collect()}
    base = "email:11:23,ip:2:10"
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and rows[1].spans == f"{base},secret:33:73"
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone, rows[1].n_spans) == (1, 1, 0, 0, 3)
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].spans == "" and rows[2].n_spans == 0
