"""Decoding multi-select cells into lists of answer items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldform.functions.text import clean_text, python_literals_as_json, strip_text


def _string_items(arr: Column) -> Column:
    """Keep trimmed, non-blank string items of an array<variant>, order and repeats kept."""
    as_text = F.transform(
        arr,
        lambda x: F.when(
            x.isNotNull() & ~F.is_variant_null(x) & (F.schema_of_variant(x) == "STRING"),
            clean_text(F.try_variant_get(x, "$", "string")),
        ),
    )
    return F.filter(as_text, lambda s: s.isNotNull())


def list_items(c: Column) -> Column:
    """The answer items of a multi-select cell, as array<string> (never null).

    The cell is trimmed first. A JSON array or a single-quoted (Python-style) list gives its
    string items; a
    JSON or single-quoted string literal gives that string; an object, null or blank gives no
    item; any other text (such as ``[a`` or ``Robusta``) is one item as it stands. Items are
    trimmed, and null, blank and non-string items are dropped; order, case and repeats are kept.
    """
    t = strip_text(c)
    as_array = F.coalesce(F.from_json(t, "array<variant>"),
                          F.from_json(python_literals_as_json(t), "array<variant>"))
    wrapped = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<variant>")
    first = F.substring(t, 1, 1)
    is_object = F.coalesce(F.from_json(t, "map<string,string>"),
                           F.from_json(python_literals_as_json(t), "map<string,string>")).isNotNull()
    empty = F.array().cast("array<string>")
    return (
        F.when(t.isNull() | (t == ""), empty)
        .when(first == "[", F.coalesce(_string_items(as_array), F.array(t)))
        .when(first.isin('"', "'") & wrapped.isNotNull() & (F.size(wrapped) == 1), _string_items(wrapped))
        .when((first == "{") & is_object, empty)
        .otherwise(F.array(t))
    )
