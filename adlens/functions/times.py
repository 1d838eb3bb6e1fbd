"""Times of log rows, which the log holds as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def log_day(c: str = "requestdate") -> Column:
    """The date part of a real date and time written ``YYYY-MM-DD HH:MM:SS``; '' for anything else."""
    day = F.substring(c, 1, 10)
    return F.when(F.col(c).rlike(_TIME) & day.try_cast("date").isNotNull(), day).otherwise("")


def log_seconds(c: str = "requestdate") -> Column:
    """Seconds since 1970 of a time that :func:`log_day` accepts, without any time zone; NULL for anything else."""

    def part(start: int) -> Column:
        return F.substring(c, start, 2).try_cast("long")

    days = F.unix_date(F.nullif(log_day(c), F.lit("")).try_cast("date")).cast("long")
    return ((days * 24 + part(12)) * 60 + part(15)) * 60 + part(18)
