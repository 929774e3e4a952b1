"""Token ids and decoded texts against the public tokenizers library."""

import os
import random

import numpy as np
import pytest

from fieldform.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd spaces, marks, other scripts, runs of one letter, long texts, nothing."""
    rng = random.Random(8)
    odd = [*map(chr, range(0x250)), *" \n\t\x1c\x85  'sdtm" * 20, *"etaoinshr" * 40, *"日本語हिन्दी😀👨‍👩‍👧"]
    out = ["".join(rng.choices(odd, k=rng.randint(0, 60))) for _ in range(3000)]
    return out + ["", None, "x" * 5000, " " * 3000 + "a", "aaab" * 500, "a <|endoftext|> b<|endoftext|>", "<|endoftext|>", out[0]]


def test_ids_and_text_equal_the_library(texts, path, monkeypatch):
    monkeypatch.setattr(bpe, "SEGMENT_CHARS", 1500)  # long texts are cut, words are forgotten
    monkeypatch.setattr(bpe, "MOST_WORDS", 500)
    reference = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    long_text = " ".join(t for t in texts[:400] if t)
    for text, ids in zip([*texts, long_text], vocabulary.encode([*texts, long_text]), strict=True):
        want = reference.encode(text or "", add_special_tokens=False).ids
        assert ids == np.array(want, "<u4").tobytes()
        assert vocabulary.decode(ids) == reference.decode(want, skip_special_tokens=False)


def test_documents_round_trip(spark, texts, path):
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "a", "own")], "doc_id long, text string, ids string").repartition(3)
    decode = bpe.decoder(path)
    got = bpe.encode_documents(rows, path, decode=True).select("doc_id", "decoded", decode("ids").alias("text")).collect()
    want = {i: t or "" for i, t in enumerate(texts)} | {None: "a"}
    assert {r.doc_id: r.text for r in got} == {r.doc_id: r.decoded for r in got} == want and len(got) == len(want)
    assert bpe.encode_documents(rows.limit(0), path).count() == 0
