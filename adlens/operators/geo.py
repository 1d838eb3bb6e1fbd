"""Coordinates, geohash cells and the business-area cache.

Log coordinates are text.  A row is *located* when its parsed longitude and
latitude fall in the service-area box; only located rows get a geohash cell
and business-area tags.  The cache maps an 8-character cell to a list of
business-area names.  Cells the cache cannot answer are listed once each with
a repeatable sample point; the caller geocodes them and hands the replies
back as a table, so task retries never repeat remote calls.  Refreshing the
cache resolves each cell once from its latest reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash_of_cells, lat_cell_index, lon_cell_index
from adlens.functions.numbers import decimal_or_zero
from adlens.functions.replies import business_area_names, parse_reply
from adlens.operators.identity import row_keys
from adlens.operators.joins import lookup_join
from adlens.schema import LATITUDE_BOUNDS, LONGITUDE_BOUNDS

GEOHASH_PRECISION = 8


def longitude() -> Column:
    return decimal_or_zero(F.col("long"))


def latitude() -> Column:
    return decimal_or_zero(F.col("lat"))


def in_bounds(lon: Column, lat: Column, lon_bounds=LONGITUDE_BOUNDS, lat_bounds=LATITUDE_BOUNDS) -> Column:
    return lon.between(*lon_bounds) & lat.between(*lat_bounds)


def _cell_of(df: DataFrame, lon: str, lat: str, name: str, precision: int,
             located: Column | None = None) -> DataFrame:
    """Add the geohash of numeric columns ``lon`` and ``lat`` as ``name``.

    The grid cells are computed in their own projection, so the per-character
    lookups read plain columns; ``located`` (when given) leaves other rows NULL.
    """
    staged = df.withColumn("_x", lon_cell_index(F.col(lon), precision)).withColumn(
        "_y", lat_cell_index(F.col(lat), precision)
    )
    cell = geohash_of_cells(F.col("_x"), F.col("_y"), precision)
    if located is not None:
        cell = F.when(located, cell)
    return staged.withColumn(name, cell).drop("_x", "_y")


def with_cell(df: DataFrame, name: str = "geohash", precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Add the geohash cell of located rows as column ``name`` (NULL when not located).

    Coordinates are parsed in their own projection first, so the cell
    arithmetic reads plain columns instead of re-parsing the text.
    """
    parsed = df.withColumn("_lon", longitude()).withColumn("_lat", latitude())
    located = in_bounds(F.col("_lon"), F.col("_lat"))
    return _cell_of(parsed, "_lon", "_lat", name, precision, located).drop("_lon", "_lat")


def filter_geo_bounds(log: DataFrame) -> DataFrame:
    """Located rows with numeric coordinates: sessionid, uuid, long, lat."""
    parsed = log.select(*row_keys(), longitude().alias("long"), latitude().alias("lat"))
    return parsed.where(in_bounds(F.col("long"), F.col("lat")))


def assign_geohash(log: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Every row with its geohash cell (NULL when not located)."""
    return with_cell(log.select(*row_keys(), "long", "lat"), "geohash", precision).select(
        "sessionid", "uuid", "geohash"
    )


def located_cells(log: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Located rows as (geohash, long, lat)."""
    located = log.select(longitude().alias("long"), latitude().alias("lat")).where(
        in_bounds(F.col("long"), F.col("lat"))
    )
    return _cell_of(located, "long", "lat", "geohash", precision).select("geohash", "long", "lat")


def lookup_business_areas(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Located rows with their cell and its cached area list (NULL when not cached)."""
    located = log.select(*row_keys(), longitude().alias("_lon"), latitude().alias("_lat")).where(
        in_bounds(F.col("_lon"), F.col("_lat"))
    )
    rows = _cell_of(located, "_lon", "_lat", "geohash", GEOHASH_PRECISION).select(
        "sessionid", "uuid", "geohash"
    )
    return lookup_join(rows, cache.select("geohash", "areas"), "geohash", "left").select(
        "sessionid", "uuid", "geohash", "areas"
    )


def answered_cells(cache: DataFrame) -> DataFrame:
    """Cells the cache answers: those with a non-empty list."""
    return cache.where(F.coalesce(F.size("areas") > 0, F.lit(False))).select("geohash")


def unresolved_geo_cells(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct located cells that are absent from the cache or cached empty/NULL,
    each with its smallest (long, lat) as the point to geocode.  Rows are
    reduced per cell map-side before the shuffle, so a busy cell costs one row."""
    cells = located_cells(log).groupBy("geohash").agg(F.min(F.struct("long", "lat")).alias("p"))
    return (
        cells.join(answered_cells(cache), "geohash", "left_anti")
        .select("geohash", F.col("p.long").alias("long"), F.col("p.lat").alias("lat"))
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest reply per cell (ties: the greatest body), as (geohash, body)."""
    return replies.groupBy("geohash").agg(
        F.max(F.struct("fetched_at", "body")).getField("body").alias("body")
    )


def refresh_geo_cache(log: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """The new cache: unresolved cells that have a reply get the business areas of
    their latest reply (an empty list when it is invalid); all other entries stay.

    Replies are narrowed to the unresolved cells before the latest one per
    cell is picked, and the new cache is one outer join of the old entries
    with the resolved cells, so the log is scanned and each reply parsed once.
    """
    todo = unresolved_geo_cells(log, cache).select("geohash")
    wanted = replies.join(todo, "geohash", "left_semi")
    resolved = latest_replies(wanted).select(
        "geohash", business_area_names(parse_reply(F.col("body"))).alias("_resolved")
    )
    merged = cache.select("geohash", "areas").join(resolved, "geohash", "full_outer")
    return merged.select(
        "geohash",
        F.when(F.col("_resolved").isNotNull(), F.col("_resolved")).otherwise(F.col("areas")).alias("areas"),
    )
