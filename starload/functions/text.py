"""Expressions for string cleaning and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim removes only spaces, but extracts are also padded with control characters like tabs.
_TRIM_CHARS = "".join(chr(code_point) for code_point in range(ord(" ") + 1))

# A plain cast is too permissive: it accepts "NaN", "1d" and "0x1p3" as numbers.
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def blank_to_null(text: Column) -> Column:
    """Trim the text, returning null if it is blank."""
    return F.nullif(trimmed(text), F.lit(""))


def standardized(text: Column) -> Column:
    """Trim and uppercase the text, returning null if it is blank."""
    return F.upper(blank_to_null(text))


def truncated(text: Column, max_length: int) -> Column:
    """Trim and truncate the text to ``max_length`` code points, returning null if it is blank."""
    return F.substring(blank_to_null(text), 1, max_length)


def or_default(value: Column, default: str | int) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; null if invalid."""
    return F.regexp_substr(text, F.lit(_INTEGER)).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double; null if invalid."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def words(text: Column) -> Column:
    """Tokenize into lowercase words of two or more letters in any script; empty for null text."""
    return F.regexp_extract_all(F.lower(or_default(text, "")), F.lit(r"\p{L}{2,}"), 0)
