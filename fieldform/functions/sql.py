"""The shared cleaning expressions as Spark SQL text.

Plans with hundreds of answer columns build their expressions as SQL text and hand each stage to
Spark in one ``selectExpr`` call; building the same trees from Python ``Column`` objects costs a
round trip to the JVM per node. Each function mirrors the ``Column`` form of the same name in
:mod:`fieldform.functions.text`, :mod:`fieldform.functions.numbers` and
:mod:`fieldform.functions.lists`, and the tests check that both agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from fieldform.functions.numbers import DECIMAL_PATTERN
from fieldform.functions.text import PYTHON_LITERALS, WHITE_SPACE, python_literal_pattern

NULL_STRING = "CAST(NULL AS STRING)"
EMPTY_STRINGS = "CAST(array() AS array<string>)"


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str | None) -> str:
    """A SQL string literal (backslashes and quotes escaped); None gives a typed null."""
    if value is None:
        return NULL_STRING
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(expr: str, options: Iterable[str]) -> str:
    opts = list(options)
    if not opts:
        return "false"
    return f"({expr} IN ({', '.join(lit(o) for o in opts)}))"


# The white-space set as a SQL literal, each character written as a \\uXXXX escape.
_WHITE_SPACE_SQL = "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE) + "'"


def strip_text(x: str) -> str:
    return f"btrim({x}, {_WHITE_SPACE_SQL})"


def clean_text(x: str) -> str:
    return f"nullif({strip_text(x)}, '')"


def is_truthy(x: str, options: Iterable[str]) -> str:
    opts = sorted({o.lower() for o in options})
    return f"coalesce({in_list(f'lower({strip_text(x)})', opts)}, false)"


def _read_decimal(token: str) -> str:
    return f"CASE WHEN {token} RLIKE {lit(DECIMAL_PATTERN)} THEN try_cast(regexp_replace({token}, '_', '') AS DOUBLE) END"


def lenient_number(x: str) -> str:
    first = f"regexp_extract(regexp_replace({x}, ',', ' '), {lit(r'(?U)^\s*(\S+)')}, 1)"
    digits = f"regexp_replace({x}, {lit(r'[^0-9.\-]')}, '')"
    return f"coalesce({_read_decimal(first)}, {_read_decimal(digits)})"


def python_literals_as_json(x: str) -> str:
    for word, json_word in PYTHON_LITERALS:
        x = f"regexp_replace({x}, {lit(python_literal_pattern(word))}, {lit('$1' + json_word + '$2')})"
    return x


def parse_json(x: str, schema: str) -> str:
    """``from_json`` of the text, retried with Python ``None``/``True``/``False`` written as JSON."""
    return f"coalesce(from_json({x}, '{schema}'), from_json({python_literals_as_json(x)}, '{schema}'))"


def json_object_test(x: str) -> str:
    """True when the text parses as a JSON object (single quotes and Python literals allowed)."""
    return f"({parse_json(x, 'map<string,string>')} IS NOT NULL)"


def _string_items(arr: str) -> str:
    as_text = (f"transform({arr}, e -> CASE WHEN e IS NOT NULL AND NOT is_variant_null(e) "
               f"AND schema_of_variant(e) = 'STRING' THEN {clean_text('try_variant_get(e, \'$\', \'string\')')} END)")
    return f"filter({as_text}, s -> s IS NOT NULL)"


def list_items(x: str) -> str:
    """SQL form of :func:`fieldform.functions.lists.list_items` over an already trimmed cell ``x``."""
    as_array = parse_json(x, "array<variant>")
    wrapped = f"from_json(concat('[', {x}, ']'), 'array<variant>')"
    first = f"substring({x}, 1, 1)"
    return (f"CASE WHEN {x} IS NULL OR {x} = '' THEN {EMPTY_STRINGS} "
            f"WHEN {first} = '[' THEN coalesce({_string_items(as_array)}, array({x})) "
            f"WHEN {first} IN ('\"', '\\'') AND {wrapped} IS NOT NULL AND size({wrapped}) = 1 THEN {_string_items(wrapped)} "
            f"WHEN {first} = '{{' AND {json_object_test(x)} THEN {EMPTY_STRINGS} "
            f"ELSE array({x}) END")


def column_key(question_key: str, category: str, sep: str = "__") -> str:
    return (f"CASE WHEN {category} IS NULL OR {category} = '' OR {category} = 'all' THEN {question_key} "
            f"ELSE concat({question_key}, {lit(sep)}, {category}) END")
