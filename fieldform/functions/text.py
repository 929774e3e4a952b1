"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (what ``\s`` matches in Unicode mode): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space mark, en quad
# through hair space (U+2000-U+200A), line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


# Bare Python literals standing as list items or object values (``['a', None]``,
# ``{'latitude': None}``), and the JSON words that replace them.
PYTHON_LITERALS = (("None", "null"), ("True", "true"), ("False", "false"))


def python_literal_pattern(word: str) -> str:
    """Regex of ``word`` standing alone between ``[ , :`` and ``, ] }``."""
    return rf"(?<=[\[,:])(\s*){word}(\s*)(?=[,\]}}])"


def python_literals_as_json(c: Column) -> Column:
    """The text with bare Python ``None``, ``True`` and ``False`` items written as JSON words,
    so a Python-style list or dict parses as JSON (single quotes are accepted by the parser)."""
    for word, json_word in PYTHON_LITERALS:
        c = F.regexp_replace(c, python_literal_pattern(word), rf"$1{json_word}$2")
    return c


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with the set of white-space characters needs no regular expression and is compiled
    into the generated code."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Trimmed text, or null when the cell is null or blank."""
    return F.nullif(strip_text(c), F.lit(""))


def is_truthy(c: Column, options: Iterable[str]) -> Column:
    """True when the trimmed, lower-cased text is one of ``options`` (compared lower-cased).

    Never null: a null or blank cell is not truthy.
    """
    opts = sorted({o.lower() for o in options})
    return F.coalesce(F.lower(strip_text(c)).isin(opts), F.lit(False))


def parse_boolean(c: Column) -> Column:
    """``true`` / ``false`` in any case (after trimming) to a boolean, anything else to null."""
    t = F.lower(strip_text(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def category_label(category: Column, value: Column) -> Column:
    """Prefix an answer with its category code, ``HS: value``; a null value stays null."""
    return F.concat(F.upper(category), F.lit(": "), value)


def column_key(question_key: Column, category: Column, sep: str = "__") -> Column:
    """Wide-table column key: ``question<sep>category``, or the bare question key when the
    category is null, empty or ``all``."""
    bare = category.isNull() | (category == "") | (category == "all")
    return F.when(bare, question_key).otherwise(F.concat(question_key, F.lit(sep), category))
