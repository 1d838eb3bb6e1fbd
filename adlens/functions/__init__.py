"""Column-level building blocks, all expressed with built-in Spark functions.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from adlens.functions.text import is_blank, non_blank, number, text, utf16_length
from adlens.functions.numbers import decimal_or_zero, java_double, java_int
from adlens.functions.geohash import geohash

__all__ = [
    "decimal_or_zero",
    "geohash",
    "is_blank",
    "java_double",
    "java_int",
    "non_blank",
    "number",
    "text",
    "utf16_length",
]
