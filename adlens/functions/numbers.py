"""Lenient number parsing for raw log fields.

Raw fields follow Java's number syntax, and a field that does not parse
becomes zero instead of failing the row.  Spark's own casts are more lenient
(they trim spaces and accept 'inf'), so each parser checks the syntax first
and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is an optionally signed run of ASCII digits; no padding allowed.
_JAVA_INT = r"\A[+-]?[0-9]+\z"
# Java floating literal after trimming: sign, NaN / Infinity, or a decimal with
# optional exponent and an optional float/double suffix letter.
_JAVA_DOUBLE = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
# Plain decimal number, exponent allowed, surrounding whitespace allowed.
_DECIMAL = r"\A\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"


def java_int(c: Column) -> Column:
    """32-bit integer as Java parses it; empty, padded, fractional or overflowing text gives 0."""
    return F.coalesce(F.when(c.rlike(_JAVA_INT), c.try_cast("int")), F.lit(0))


def java_double(c: Column) -> Column:
    """Double as Java parses it (trimmed, exponent and f/d suffix accepted); failures give 0.0."""
    trimmed = F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")
    digits = F.regexp_replace(trimmed, r"[fFdD]\z", "")
    return F.coalesce(
        F.when(trimmed.rlike(_JAVA_DOUBLE), digits.try_cast("double")), F.lit(0.0)
    )


def decimal_or_zero(c: Column) -> Column:
    """A decimal number (exponent allowed, whitespace around it ignored); anything else gives 0.0."""
    return F.coalesce(
        F.regexp_extract(c, _DECIMAL, 1).try_cast("double"), F.lit(0.0)
    )
