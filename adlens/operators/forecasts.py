"""How many ad requests each province will make in the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import number, text
from adlens.functions.times import log_day

WEEK = 7
# A weekday's share is drawn towards the average day as if it had been seen this many times more.
AVERAGE_WEEKS = 2


def daily_requests(log: DataFrame) -> DataFrame:
    """Requests per province and day (``day`` counts days since 1970); rows without a valid date are left out."""
    return (
        log.where(number("requestmode") == 1)
        .select(text("provincename").alias("provincename"), F.unix_date(F.nullif(log_day(), F.lit("")).try_cast("date")).alias("day"))
        .where("day is not null").groupBy("provincename", "day").agg(F.count("*").alias("requests"))
    )


def _weekday_factors(totals: dict[int, int], first: int, last: int) -> list[float]:
    """How busy each weekday is against the average day, from the requests on each in ``first`` to ``last``."""
    n_days = last - first + 1
    average = sum(totals.values()) / n_days if n_days > 0 else 0
    if not average:
        return [1.0] * WEEK
    seen = [(last - d) // WEEK - (first - 1 - d) // WEEK for d in range(WEEK)]
    return [(totals.get(d, 0) / average + AVERAGE_WEEKS) / (seen[d] + AVERAGE_WEEKS) for d in range(WEEK)]


def forecast_requests(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Requests and their forecast for each province, for the last ``horizon`` days and as many coming ones.

    ``daily`` is the table of :func:`daily_requests`, written out, as it is read several times.
    A forecast is the province's mean requests a day, empty days included, times how busy
    that weekday is in all provinces together.  Forecasts of past days only know the days
    before all of them, so they show how good the method is; with no such days they are 0.
    ``requests`` is NULL for the coming days.  Only a row per weekday reaches the driver.
    """
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = ends["first"] or 0, ends["last"] or 0
    start = last - horizon + 1
    is_known = F.col("day") < start
    known = F.coalesce(F.sum(F.when(is_known, F.col("requests"))), F.lit(0)).alias("known")
    weekdays = daily.groupBy(F.pmod("day", F.lit(WEEK)).alias("weekday")).agg(known, F.sum("requests").alias("total")).collect()
    past = _weekday_factors({r["weekday"]: r["known"] for r in weekdays}, first, start - 1)
    coming = _weekday_factors({r["weekday"]: r["total"] for r in weekdays}, first, last)

    def forecast(requests: str, n_days: int, factors: list[float]):
        weekday = F.pmod("day", F.lit(WEEK))
        return F.col(requests) / F.lit(max(n_days, 1)) * F.get(F.array(*map(F.lit, factors)), weekday)

    days = (
        daily.groupBy("provincename").agg(known, F.sum("requests").alias("total"))
        .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(last + horizon))))
    )
    return days.join(daily, ["provincename", "day"], "left").select(
        "provincename",
        F.date_from_unix_date("day").cast("string").alias("day"),
        F.when(F.col("day") <= last, F.coalesce("requests", F.lit(0))).alias("requests"),
        F.when(F.col("day") <= last, forecast("known", start - first, past))
        .otherwise(forecast("total", last - first + 1, coming)).alias("forecast"),
    )
