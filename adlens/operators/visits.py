"""What happens in which order: clicks after impressions, and the visits of a device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import number, text
from adlens.functions.times import log_seconds
from adlens.operators.identity import primary_user_id_col

HOUR = 3600


def is_impression():
    return (number("requestmode") == 2) & (number("iseffective") == 1)


def is_click():
    return (number("requestmode") == 3) & (number("iseffective") == 1)


def match_clicks_to_impressions(log: DataFrame) -> DataFrame:
    """For every click the last impression of its session that is not after it.

    Returns ``sessionid``, ``uuid``, ``impression_uuid`` and the ``seconds`` between the
    two; both are NULL without such an impression or without a readable time.  Of
    impressions at the same time, the smallest ``uuid`` counts.

    Impressions and clicks form one stream per session and hour, in which the last
    impression is carried forward, so no click is ever paired with several rows.  What
    earlier hours leave behind is one row per hour, found from a small aggregate: a session
    with very many rows is spread over its hours.
    """
    events = log.where(is_impression() | is_click()).select(
        "sessionid", text("uuid").alias("uuid"), log_seconds().alias("time"), is_click().alias("click")
    )
    dated = events.where("time is not null").withColumn("hour", F.floor(F.col("time") / HOUR))
    # The smallest (-time, uuid) is the latest impression, and of those at one time the smallest uuid.
    shown = F.when(~F.col("click"), F.struct((-F.col("time")).alias("before"), F.col("uuid").alias("uuid")))
    per_hour = dated.groupBy("sessionid", "hour").agg(F.min(shown).alias("shown"))
    earlier = Window.partitionBy("sessionid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = (
        per_hour.withColumn("shown", F.last("shown", ignorenulls=True).over(earlier)).where("shown is not null")
        .select(
            "sessionid", "hour", F.lit(False).alias("click"), F.lit("").alias("uuid"),
            (F.col("hour") * HOUR - 1).alias("time"), "shown",
        )
    )
    stream = dated.select("sessionid", "hour", "click", "uuid", "time", shown.alias("shown")).unionByName(left_behind)
    so_far = (
        Window.partitionBy("sessionid", "hour").orderBy("time", "click", F.desc("uuid"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = stream.withColumn("shown", F.last("shown", ignorenulls=True).over(so_far)).where("click").select(
        "sessionid", "uuid", F.col("shown.uuid").alias("impression_uuid"), (F.col("time") + F.col("shown.before")).alias("seconds")
    )
    undated = events.where("click and time is null").select(
        "sessionid", "uuid", F.lit(None).cast("string").alias("impression_uuid"), F.lit(None).cast("long").alias("seconds")
    )
    return matched.unionByName(undated)


def device_sessions(log: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Visits of each device: rows with at most ``idle_seconds`` between one and the next.

    Returns ``user_id``, ``visit_start``, ``visit_end``, ``n_rows`` and ``clicks``.  Rows
    without a device or a readable time belong to no visit.  Rows of a device at the same
    second are summed first, so a device on very many rows has at most one row a second.
    """
    moments = (
        log.select(primary_user_id_col().alias("user_id"), log_seconds().alias("time"), "requestdate", is_click().alias("click"))
        .where("user_id is not null and time is not null")
        .groupBy("user_id", "time", "requestdate")
        .agg(F.count("*").alias("n_rows"), F.count_if("click").alias("clicks"))
    )
    # A visit's window ends half a second after the idle time, so a row exactly then still belongs to it.
    visit = F.session_window(F.timestamp_seconds("time"), f"{idle_seconds * 1000 + 500} milliseconds")
    return (
        moments.groupBy("user_id", visit)
        .agg(
            F.min("requestdate").alias("visit_start"), F.max("requestdate").alias("visit_end"),
            F.sum("n_rows").alias("n_rows"), F.sum("clicks").alias("clicks"),
        )
        .drop("session_window")
    )
