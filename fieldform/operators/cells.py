"""Cell-level views of the flat extract: each cleaning step shown as a long table of
(cce_id, column, result) rows, so every cell's treatment can be inspected or joined.

Each is a single generator over the scan (``inline`` / ``posexplode`` of a per-row array),
narrow and shuffle-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.functions import sql
from fieldform.functions.json import json_map
from fieldform.functions.text import clean_text, is_truthy, parse_boolean, python_literals_as_json
from fieldform.operators.extract import OBJECT_COLUMNS
from fieldform.spec import Questionnaire

GPS_COLUMN = "q28_vca_gps_json"


def split_gps(extract: DataFrame, spec: Questionnaire, column: str = GPS_COLUMN) -> DataFrame:
    """Latitude and longitude answers of an object GPS cell (even ``{}``), else one raw answer.

    Objects may be JSON or single-quoted (Python-style, ``None`` allowed); members are trimmed and blanks made null; accuracy and
    altitude are dropped and nothing is parsed as a number.
    """
    lat_key, lon_key, raw_key = spec.gps_question_keys()
    cell = F.col(column)
    is_json = json_map(cell).isNotNull()
    text = F.when(is_json, cell).otherwise(python_literals_as_json(cell))
    point = F.from_json(text, "struct<latitude:string,longitude:string>")
    pair = lambda k, v: F.struct(F.lit(k).alias("question_key"), v.alias("value"))
    rows = F.when(is_json | json_map(text).isNotNull(),
                  F.array(pair(lat_key, clean_text(point["latitude"])), pair(lon_key, clean_text(point["longitude"])))
                  ).otherwise(F.array(pair(raw_key, clean_text(cell))))
    return extract.select("cce_id", F.inline(rows))


def clean_text_cells(extract: DataFrame) -> DataFrame:
    """(cce_id, column_name, value) for every cell except cce_id: trimmed of Unicode white
    space, blank made null. Inner spaces, case, accents and the text ``NA`` are kept."""
    cols = [c for c in extract.columns if c != "cce_id"]
    cells = ", ".join(f"named_struct('column_name', {sql.lit(c)}, 'value', "
                      f"{sql.clean_text(f'CAST({sql.ident(c)} AS STRING)')})" for c in cols)
    return extract.selectExpr("cce_id", f"inline(array({cells}))")


def list_columns(extract: DataFrame) -> list[str]:
    """The multi-select columns of an extract: ``*_json`` except the object columns."""
    objects = {c for c, _ in OBJECT_COLUMNS}
    return [c for c in extract.columns if c.endswith("_json") and c not in objects]


def list_item_cells(extract: DataFrame) -> DataFrame:
    """(cce_id, column_name, pos, item) for every kept item of every multi-select cell."""
    cols = list_columns(extract)
    trimmed = extract.selectExpr("cce_id", *[f"{sql.strip_text(sql.ident(c))} AS {sql.ident(c)}" for c in cols])
    per_col = ", ".join(f"named_struct('column_name', {sql.lit(c)}, 'items', {sql.list_items(sql.ident(c))})"
                        for c in cols)
    cells = trimmed.selectExpr("cce_id", f"inline(array({per_col}))")
    return cells.select("cce_id", "column_name", F.posexplode("items").alias("_p", "item")).select(
        "cce_id", "column_name", (F.col("_p") + 1).cast("int").alias("pos"), "item")


def category_flag_cells(extract: DataFrame, spec: Questionnaire) -> DataFrame:
    """(cce_id, suffix, selected) for every category; ``selected`` is never null."""
    cols = set(extract.columns)
    flags = F.array(*[
        F.struct(F.lit(c.suffix).alias("suffix"),
                 (is_truthy(F.col(c.flag_key), spec.truthy) if c.flag_key in cols else F.lit(False)).alias("selected"))
        for c in spec.categories
    ])
    return extract.select("cce_id", F.inline(flags))


def boolean_cells(extract: DataFrame, column: str = "is_test") -> DataFrame:
    """(cce_id, <column>) with the text read as a boolean: true / false in any case, else null."""
    return extract.select("cce_id", parse_boolean(F.col(column)).alias(column))
