"""The corpus operators applied to a folder of corpus tables, with production settings.

Each function takes ``(spark, tables_dir)`` and returns one digest row per record (or piece), small
enough to compare between runs; texts and spans come from the operators themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.llm import (bpe, html_text, importance, mixing, packing, pii, quality_model, quality_rules, repeats,
                           sharding, simhash, vectors)
from fieldform.llm.words import word_count
from fieldform.sources.tables import read_table

SHARDS = 24
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SHINGLE_WORDS, MOST_BITS = 4, 4
LEAST_COSINE = 0.93
REPEATED_BYTES = 100
LEAST_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
RANKS_FILE = "byte_bpe_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
DRAWN_PERCENT, DRAW_SEED = 10, "2024"


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents over 24 equal shards by id, their slot there, and their shard if there were 25."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.shard_of(["doc_id"], [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.number_slots(rows, "shard", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources, with at most three epochs of a source."""
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(rows, mixing.plan_mix(rows, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    prints = simhash.fingerprints(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS)
    return simhash.near_duplicate_groups(prints, MOST_BITS).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary's rank file in ``tokenizer_dir`` (default: the TOKENIZER_DIR variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document piece in training sequences of 2048 tokens."""
    pieces = packing.tokenize(read_table(spark, tables_dir, "documents"), ranks_path(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the learnt verdict on each document."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def sanitise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, secrets, and terms that reveal a person."""
    rows = pii.find_private(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter("spans", of(kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                       listed(F.concat("spans", "terms")).alias("spans"), (F.size("spans") + F.size("terms")).cast("long").alias("n_spans"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return vectors.link_similar(read_table(spark, tables_dir, "embeddings"), LEAST_COSINE)


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that came earlier."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), REPEATED_BYTES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    documents = read_table(spark, tables_dir, "documents")
    score = quality_model.scorer(quality_model.fit(documents, read_table(spark, tables_dir, "labels")))
    return documents.select("doc_id", quality_model.held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark's."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"),
                               DRAWN_PERCENT, DRAW_SEED)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), path, decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
