"""Shared loading steps of the ready-to-run queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldform.operators.partitioning import dedupe_on, spread, work_partitions
from fieldform.operators.respondents import latest_extract_rows
from fieldform.sources.tables import read_table
from fieldform.spec import VALUE_CHAIN, Questionnaire


def spec_from_tables(spark: SparkSession, tables_dir: str) -> Questionnaire:
    """The built-in questionnaire with categories and vocabularies taken from the folder's
    ``categories`` and ``choice_options`` tables (small configuration tables, size-checked)."""
    return VALUE_CHAIN.with_tables(read_table(spark, tables_dir, "categories"),
                                   read_table(spark, tables_dir, "choice_options"))


def submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submissions")


def distinct_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text extract with exact re-exported copies removed (rows equal in cce_id are copies).

    Copies combine map-side; a small extract is then spread over all cores for the wide per-row
    work that follows (see :func:`dedupe_on`).
    """
    return dedupe_on(read_table(spark, tables_dir, "raw_extract"), ["cce_id"])


def latest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text extract with one row per response, its latest upload, spread over all cores."""
    extract = read_table(spark, tables_dir, "raw_extract")
    return spread(latest_extract_rows(extract), extract)


def stored_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored long table as it is, exact copies included, for results that copies cannot change."""
    return read_table(spark, tables_dir, "answer_rows")


def distinct_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored long table with exact copies removed, partitioned by response.

    Rows equal in (response_id, ord) are copies. They are removed first, combining in every map
    task, so a response copied any number of times costs one row per answer and task. The distinct
    rows are then hash-partitioned on response_id, which every later per-response aggregate and
    join reuses. After de-duplication a response has at most one row per emitted answer (bounded
    by the questionnaire's size), so no partition skews.
    """
    return stored_answers(spark, tables_dir).dropDuplicates(["response_id", "ord"]).repartition(work_partitions(spark), "response_id")
