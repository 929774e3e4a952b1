"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. All but
the last return documents (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldform.llm import mixing, packing, pii, quality_model, queries, simhash
from fieldform.llm.words import word_count
from fieldform.sources.tables import read_table, save_shared

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the classifier, learnt from the folder's labels, rejects."""
    score = quality_model.scorer(quality_model.fit(docs, read_table(spark, tables_dir, "labels")))
    return docs.select(DOCUMENT).where(score("text") >= queries.LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT), queries.SHINGLE_WORDS, queries.MOST_BITS)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    return pii.sanitise(docs.select(DOCUMENT)).withColumn("n_chars", F.char_length("text").cast("long")).select(DOCUMENT)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents so that each source has its share of the words."""
    sized = docs.select(*DOCUMENT, word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, mixing.plan_mix(sized, queries.SOURCE_WEIGHTS)).where("repeats > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(DOCUMENT)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each piece, and its place in the training sequences."""
    pieces = packing.tokenize(docs, queries.ranks_path(), queries.SEQUENCE_TOKENS, keep_ids=True)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is saved and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_shared(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
