"""Operators over reverse-geocoder replies (geohash, fetched_at, body).

Bodies are parsed once per row into VARIANT; malformed or truncated text is
simply invalid.  Everything is per-row column work except the category count,
which is one hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.replies import (
    business_area_names,
    parse_reply,
    poi_business_areas,
    poi_objects,
    poi_types,
    reply_valid,
)

_KEYS = ("geohash", "fetched_at")


def parsed(replies: DataFrame) -> DataFrame:
    """Replies with the parsed document in column ``_doc`` (parsed once, read many times)."""
    return replies.select("*", parse_reply(F.col("body")).alias("_doc"))


def with_poi_objects(replies: DataFrame) -> DataFrame:
    """Replies with their point-of-interest objects in column ``_pois``."""
    return parsed(replies).select("*", poi_objects(F.col("_doc")).alias("_pois"))


def filter_valid_responses(replies: DataFrame) -> DataFrame:
    """Replies that parse, report a non-zero status and carry a non-empty ``regeocode``."""
    return parsed(replies).where(reply_valid(F.col("_doc"))).select(*_KEYS, "body")


def extract_business_areas(replies: DataFrame) -> DataFrame:
    return parsed(replies).select(*_KEYS, business_area_names(F.col("_doc")).alias("areas"))


def extract_poi_areas(replies: DataFrame) -> DataFrame:
    """Per reply: each point's business area (NULL when missing or not text) and the point count."""
    return with_poi_objects(replies).select(
        *_KEYS,
        poi_business_areas(F.col("_pois")).alias("areas"),
        F.size("_pois").cast("int").alias("poi_count"),
    )


def extract_poi_types(replies: DataFrame) -> DataFrame:
    return with_poi_objects(replies).select(*_KEYS, poi_types(F.col("_pois")).alias("types"))


def poi_area_summary(replies: DataFrame) -> DataFrame:
    """Per reply: its first point's business area and its point count (not a count per area)."""
    areas = extract_poi_areas(replies)
    return areas.select(*_KEYS, F.get("areas", 0).alias("first_area"), "poi_count")


def poi_type_tokens(replies: DataFrame) -> DataFrame:
    """Every ';'-separated, non-empty category token of every point, one row each."""
    types = with_poi_objects(replies).select(F.explode_outer(poi_types(F.col("_pois"))).alias("t"))
    return types.select(F.explode(F.split("t", ";", -1)).alias("poi_type")).where(
        F.col("poi_type") != ""
    )


def poi_type_counts(replies: DataFrame) -> DataFrame:
    """Occurrences of each category token over all valid replies, repeats included."""
    return poi_type_tokens(replies).groupBy("poi_type").agg(F.count(F.lit(1)).alias("n"))
