"""JSON helpers: object tests, key counts and the text form of typed JSON values."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Whether a key repeated inside an object keeps its last value; without it Spark rejects the object.
LAST_KEY_WINS = "spark.sql.variant.allowDuplicateKeys"


def let_last_key_win(spark: SparkSession) -> None:
    """Makes typed JSON values of this session accept objects that repeat a key."""
    spark.conf.set(LAST_KEY_WINS, "true")


def json_map(c: Column) -> Column:
    """The text parsed as a JSON object of text values; null when it is not an object.

    Malformed text, JSON null, arrays and scalars all give null; ``{}`` gives an empty map.
    Repeated keys appear once per occurrence in the map's key list.
    """
    return F.from_json(c, "map<string,string>")


def is_json_object(c: Column) -> Column:
    """True when the whole text is one JSON object, false otherwise (never null)."""
    return strict_json_map(c).isNotNull()


def _first_of_two(items: Column) -> Column:
    """The first item of a list of exactly two, else null. ``items`` stands here once, so it is worked out once."""
    return F.get(F.get(F.filter(F.array(items), lambda found: F.size(found) == 2), F.lit(0)), F.lit(0))


def strict_json_map(c: Column) -> Column:
    """:func:`json_map` for text that is one JSON object and nothing more.

    Parsing stops at the end of the first object, so text after it would go unseen. As the first of
    two items of an array the object must be followed by the second one. Single quotes are no JSON.
    """
    return _first_of_two(F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), "array<map<string,string>>", {"allowSingleQuotes": "false"}))


def strict_members(c: Column, members: str) -> Column:
    """The ``members`` (fields of a struct type) of text that is one JSON object and nothing more, parsed once."""
    return _first_of_two(F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), f"array<struct<{members}>>", {"allowSingleQuotes": "false"}))


def distinct_key_count(c: Column) -> Column:
    """Number of distinct top-level keys of a JSON object text; 0 when it is not an object."""
    m = strict_json_map(c)
    return F.when(m.isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(F.map_keys(m))))


def variant_present(v: Column) -> Column:
    """True when a variant holds a value that is neither missing nor JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def variant_type(v: Column) -> Column:
    """The JSON type of a variant as Spark names it (STRING, BIGINT, DECIMAL(3,1), BOOLEAN, OBJECT<...>)."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """A JSON value as text: a string as it is (untrimmed), anything else in JSON spelling.

    Missing values and JSON null give null.
    """
    return (
        F.when(~variant_present(v), F.lit(None).cast("string"))
        .when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def variant_is_string(v: Column) -> Column:
    return variant_present(v) & (variant_type(v) == "STRING")


def variant_is_object(v: Column) -> Column:
    return variant_present(v) & variant_type(v).startswith("OBJECT")


def variant_is_number(v: Column) -> Column:
    t = variant_type(v)
    return variant_present(v) & (
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    )


def variant_is_boolean(v: Column) -> Column:
    return variant_present(v) & (variant_type(v) == "BOOLEAN")


def variant_member(v: Column, name: str) -> Column:
    """A member of a JSON object variant (as a variant); null when ``v`` is not an object."""
    return F.when(variant_is_object(v), F.try_variant_get(v, f"$.{name}", "variant"))
