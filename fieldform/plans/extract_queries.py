"""Queries over the flat text extract: the cell-level cleaning views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldform.operators import cells, embedded
from fieldform.operators.extract import OBJECT_COLUMNS
from fieldform.plans.common import distinct_extract, spec_from_tables
from fieldform.spec import VALUE_CHAIN


def split_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS cells split into latitude and longitude answers, or one raw answer."""
    return cells.split_gps(distinct_extract(spark, tables_dir), VALUE_CHAIN)


def clean_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the extract trimmed, blanks made null, one row per cell."""
    return cells.clean_text_cells(distinct_extract(spark, tables_dir))


def coerce_list_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer items of every multi-select cell, with their positions."""
    return cells.list_item_cells(distinct_extract(spark, tables_dir))


def normalize_flag_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each extract row selects each business category."""
    return cells.category_flag_cells(distinct_extract(spark, tables_dir), spec_from_tables(spark, tables_dir))


def parse_boolean_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract's is_test text read as a boolean."""
    return cells.boolean_cells(distinct_extract(spark, tables_dir), "is_test")


def decode_embedded_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of the extract's embedded objects: metadata, GPS position and candidate."""
    return embedded.decode_objects(distinct_extract(spark, tables_dir), [column for column, _ in OBJECT_COLUMNS])


# ---- reference SQL (DuckDB) over the same tables, used by the tests ---------------------------

PARSE_BOOLEAN_COLUMNS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (cce_id) cce_id, is_test FROM raw_extract),
t AS (SELECT cce_id, lower(regexp_replace(regexp_replace(is_test, '^[\s\p{Z}]+', ''), '[\s\p{Z}]+$', '')) AS v FROM d)
SELECT cce_id, CASE WHEN v = 'true' THEN true WHEN v = 'false' THEN false END AS is_test FROM t
"""

NORMALIZE_FLAG_COLUMNS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (cce_id) * FROM raw_extract),
cells AS (SELECT d.cce_id, k.suffix,
                 CASE k.flag_key WHEN 'q_vca_grading_facility' THEN q_vca_grading_facility
                   WHEN 'q_vca_hulling_station' THEN q_vca_hulling_station WHEN 'q_vca_warehouse' THEN q_vca_warehouse
                   WHEN 'q_vca_mill' THEN q_vca_mill WHEN 'q_vca_shop' THEN q_vca_shop WHEN 'q_vca_store' THEN q_vca_store
                   WHEN 'q_vca_trader' THEN q_vca_trader WHEN 'q_vca_roaster' THEN q_vca_roaster
                   WHEN 'q_vca_exporter' THEN q_vca_exporter WHEN 'q_vca_extractor' THEN q_vca_extractor
                   WHEN 'q_vca_other' THEN q_vca_other END AS cell
          FROM d CROSS JOIN categories k)
SELECT cce_id, suffix,
       coalesce(lower(regexp_replace(regexp_replace(cell, '^[\s\p{Z}]+', ''), '[\s\p{Z}]+$', ''))
                IN (SELECT lower(option) FROM choice_options WHERE list_name = 'truthy'), false) AS selected
FROM cells
"""

CLEAN_TEXT_COLUMNS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (cce_id) * FROM raw_extract),
cells AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (cce_id)))))
SELECT cce_id, column_name,
       nullif(regexp_replace(regexp_replace(cell, '^[\s\p{Z}]+', ''), '[\s\p{Z}]+$', ''), '') AS value
FROM cells
"""
