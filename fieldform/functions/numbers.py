"""Lenient number reading, the way the quality rules read quantities typed by enumerators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as a programming language reads it: optional sign, digits with an optional
# point and single underscores between digits, optional exponent; or nan / inf / infinity.
_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_PATTERN = (
    rf"^[+-]?(?:(?:(?:{_DIGITS})(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i:nan|inf|infinity))$"
)


def _read_decimal(token: Column) -> Column:
    """The token as a double when it matches DECIMAL_PATTERN, else null."""
    return F.when(
        token.rlike(DECIMAL_PATTERN),
        F.regexp_replace(token, "_", "").try_cast("double"),
    )


def lenient_number(c: Column) -> Column:
    """Read a quantity such as ``12 kg``, ``1,200`` or ``-5`` as a double.

    Commas become spaces and the first white-space separated token is read when it is a decimal
    number. Failing that, only the digits, points and minus signs of the whole text are kept and
    read the same way. Anything else is null. So ``1,200`` reads as 1, ``HS: 1,200`` as 1200,
    ``10 - 20`` as 10, ``10-20`` and ``unknown`` as null.
    """
    first = F.regexp_extract(F.regexp_replace(c, ",", " "), r"(?U)^\s*(\S+)", 1)
    digits_only = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.coalesce(_read_decimal(first), _read_decimal(digits_only))
