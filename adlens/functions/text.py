"""Text helpers: NULL handling, blank tests and UTF-16 length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not whitespace: not an ASCII space or control blank, not a
# Unicode separator (U+3000, no-break spaces, ...) and not a Java whitespace char.
_NON_SPACE = r"[^\s\p{Z}\p{javaWhitespace}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: Column | str) -> Column:
    """The text value with NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def number(c: Column | str, zero: int | float = 0) -> Column:
    """The numeric value with NULL read as zero."""
    return F.coalesce(_col(c), F.lit(zero))


def non_blank(c: Column | str) -> Column:
    """True when the text holds at least one non-whitespace character; never NULL."""
    return F.coalesce(_col(c).rlike(_NON_SPACE), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and text made only of whitespace."""
    return ~non_blank(c)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as Java counts string length."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16LE")), 1)
