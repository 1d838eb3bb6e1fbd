"""Reports for running campaigns: pacing, reach, audience segments and keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import number, text
from adlens.functions.times import log_day
from adlens.operators.identity import primary_user_id_col
from adlens.operators.measures import measure_input_columns, partial_aggregates
from adlens.operators.tags import tag_rows
from adlens.operators.visits import is_impression


def advertiser_pacing(log: DataFrame) -> DataFrame:
    """Impressions, clicks and payment per advertiser and day, with the payment to date.

    Rows without a readable time have the day '', which comes after every date.  The log is
    reduced to one row per advertiser and day before the running total, so its window only
    ever sees an advertiser's days.
    """
    days = (
        log.select(number("advertisersid").alias("advertisersid"), log_day().alias("day"), *measure_input_columns())
        .groupBy("advertisersid", "day")
        .agg(*partial_aggregates("funnel"))
    )
    to_date = Window.partitionBy("advertisersid").orderBy(F.col("day") == "", "day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "advertisersid", "day", "impressions", "clicks",
        (F.col("ad_payment") / 1000).alias("ad_payment"),
        (F.sum("ad_payment").over(to_date) / 1000).alias("payment_to_date"),
    )


def reach_frequency(log: DataFrame, components: DataFrame) -> DataFrame:
    """Per advertiser, how many persons had each number of its impressions.

    ``components`` names the person (``component``) of every device ID (``id``).  Impressions
    are counted per ID before they meet the persons, so a placeholder ID costs one row.
    """
    seen = (
        log.where(is_impression()).select(number("advertisersid").alias("advertisersid"), primary_user_id_col().alias("id")).where("id is not null")
        .groupBy("advertisersid", "id").agg(F.count("*").alias("n"))
    )
    persons = seen.join(components, "id").groupBy("advertisersid", "component").agg(F.sum("n").alias("frequency"))
    return persons.groupBy("advertisersid", "frequency").agg(F.count("*").alias("persons"))


def select_segment(
    weights: DataFrame, components: DataFrame, required: Sequence[str] = (), excluded: Sequence[str] = ()
) -> DataFrame:
    """Every device ID (``id``, ``user_key``) of the persons with all required tags and no excluded one.

    ``weights`` has a row per primary ID and tag, ``components`` the person of every ID.  Only
    rows of the tags that are asked for are shuffled, and each person keeps one flag per tag;
    no list of tags is built.  Without required tags, persons without any tag match too.
    """
    required, excluded = sorted(set(required)), sorted(set(excluded))
    persons = components.select("id", F.col("component").alias("user_key"))
    if not required and not excluded:
        return persons
    flags = [F.max(F.col("tag") == tag).alias(f"has_{i}") for i, tag in enumerate(required)]
    asked = (
        weights.where(F.col("tag").isin(required + excluded)).select("id", "tag").join(persons, "id")
        .groupBy("user_key").agg(*flags, F.max(F.col("tag").isin(excluded)).alias("is_excluded"))
    )
    if not required:
        return persons.join(asked.where("is_excluded").select("user_key"), "user_key", "left_anti").select("id", "user_key")
    for i in range(len(required)):
        asked = asked.where(f"has_{i}")
    return persons.join(asked.where("not is_excluded").select("user_key"), "user_key", "left_semi").select("id", "user_key")


def top_keywords_by_city(log: DataFrame, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of each province and city; of equally frequent ones, the smaller first.

    Keywords are counted before they are ranked, and Spark keeps each task's best ``k`` per
    city before the ranks are shuffled, so a large city's keywords are not sorted in one task.
    """
    place = [text("provincename").alias("provincename"), text("cityname").alias("cityname")]
    counts = (
        tag_rows(log, place, ["keyword"], stopwords=stopwords)
        .groupBy("provincename", "cityname", "tag").agg(F.sum("weight").alias("n"))
        .withColumn("keyword", F.expr("substr(tag, 2)"))
    )
    rank = F.row_number().over(Window.partitionBy("provincename", "cityname").orderBy(F.desc("n"), "keyword"))
    return counts.withColumn("position", rank).where(F.col("position") <= k).select(
        "provincename", "cityname", "position", "keyword", "n"
    )


# Entries per level of a price sketch: the rank error is about 0.4%, far below the 2% that
# price floors tolerate, and a sketch stays within a few kilobytes.
PRICE_SKETCH_K = 800
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_bid_prices(log: DataFrame) -> DataFrame:
    """One summary of bid prices per province, city and day: the number of bids and a quantile sketch."""
    bid = (number("iseffective") == 1) & (number("isbilling") == 1) & (number("isbid") == 1)
    return (
        log.where(bid)
        .groupBy(text("provincename").alias("provincename"), text("cityname").alias("cityname"), log_day().alias("day"))
        .agg(F.count("*").alias("n_bids"), F.kll_sketch_agg_double(number("bidprice", 0.0), PRICE_SKETCH_K).alias("prices"))
    )


def bid_price_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and high bid prices per city, per province (``cityname`` NULL) and overall (both NULL).

    Merges the daily summaries; no log row is read again.
    """
    merged = summaries.rollup("provincename", "cityname").agg(
        F.sum("n_bids").alias("n_bids"), F.kll_merge_agg_double("prices", PRICE_SKETCH_K).alias("prices")
    )
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in PRICE_QUANTILES.items()]
    return merged.select("provincename", "cityname", "n_bids", *quantiles)
