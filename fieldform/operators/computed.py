"""Costly columns worked out once per row, however many later steps read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions.json import let_last_key_win, strict_members


def with_computed(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``rows`` with further ``columns``.

    Spark moves filters below a selection by repeating the expressions they read, so a parsed document could be
    parsed again for every use. It does not look into generated rows: the columns are made as a list of one row.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_members(submissions: DataFrame, members: list[str], column: str = "responses") -> DataFrame:
    """``submissions`` with ``_doc``: the ``members`` of each answer document as typed values, parsed once.

    ``_doc`` is null when the text is not one JSON object. A repeated key keeps its last value at any level.
    """
    let_last_key_win(submissions.sparkSession)
    return with_computed(submissions, {"_doc": strict_members(F.col(column), ",".join(f"`{m}`:variant" for m in members))})
