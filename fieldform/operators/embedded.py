"""Objects that an extract holds as text, written as JSON or the way Python prints a dictionary."""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldform.functions.text import strip_text

WORDS = {"true": "true", "false": "false", "null": None, "none": None}


class _Number(str):
    """A number as it is written."""


def _refuse(word: str) -> None:
    raise ValueError(word)


def _python_value(text: str, node: ast.expr) -> str | None:
    if isinstance(node, ast.Constant) and isinstance(node.value, str):
        return node.value
    written = ast.get_source_segment(text, node)
    if written.lower() in WORDS:
        return WORDS[written.lower()]
    ast.literal_eval(node)  # refuses anything but plain values
    return written


def object_members(text: str | None) -> dict[str, str | None] | None:
    """The members of an object as text, a repeated key keeping its last value; None if the text is no object."""
    if not text or text[0] != "{":
        return None
    try:
        found = json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
        spelled = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else v if isinstance(v, str) else json.dumps(v)
        return {key: spelled(value) for key, value in found.items()}
    except (ValueError, RecursionError):
        pass
    try:
        tree = ast.parse(text, mode="eval").body
        if not isinstance(tree, ast.Dict) or not all(isinstance(k, ast.Constant) and isinstance(k.value, str) for k in tree.keys):
            return None
        return {key.value: _python_value(text, value) for key, value in zip(tree.keys, tree.values)}
    except (ValueError, SyntaxError, RecursionError, MemoryError, TypeError):
        return None


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _members(cells: pd.Series) -> pd.Series:
    return pd.Series([object_members(cell) for cell in cells], dtype=object)


def decode_objects(extract: DataFrame, columns: list[str]) -> DataFrame:
    """One row per member of each cell that holds an object: cce_id, column_name, member and value."""
    cells = extract.select("cce_id", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), strip_text(F.col(c)).alias("cell"))
                                                        for c in columns]))).where("startswith(cell, '{')")
    return cells.select("cce_id", "column_name", F.explode(_members("cell")).alias("member", "value"))
