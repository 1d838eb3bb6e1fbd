"""Ingest of raw comma-separated log lines into the typed 85-column log.

Every comma splits, empty fields are kept and quotes are ordinary characters.
A line needs at least 85 fields and at least 85 characters (a line of only
84 commas has 85 empty fields but is still rejected); extra fields are ignored.
Text fields are copied as they are; numeric fields follow Java's number syntax
and become 0 when they do not parse, so ingest never produces NULL.

All of this is one projection over ``spark.read.text`` and runs as a single
parallel stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import java_double, java_int
from adlens.schema import LOG_COLUMNS, N_LOG_FIELDS


def _fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def _is_complete(value: Column) -> Column:
    return (F.size(_fields(value)) >= N_LOG_FIELDS) & (F.length(value) >= N_LOG_FIELDS)


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return java_int(field)
    if kind == "double":
        return java_double(field)
    return field


def ingest_ad_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed log rows from a DataFrame of raw lines; incomplete lines are dropped."""
    value = F.col(value_col)
    fields = F.col("_fields")
    return (
        lines.where(_is_complete(value))
        .select(_fields(value).alias("_fields"))
        .select(
            *[
                _typed(fields.getItem(i), kind).alias(name)
                for i, (name, kind) in enumerate(LOG_COLUMNS)
            ]
        )
    )


def ingest_rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that ingest drops, unchanged, with their comma-separated field counts."""
    value = F.col(value_col)
    return lines.where(~_is_complete(value)).select(
        value.alias("value"), F.size(_fields(value)).cast("int").alias("n_fields")
    )


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as a DataFrame of lines."""
    return spark.read.text(path)
