"""Audience tags: each log row gives zero or more (tag, weight 1) entries.

Families and their tags:

- ``adslot``: ``LC`` + slot type zero-padded to two digits (only when > 0),
  and ``LC`` + slot type name when it is non-blank.
- ``app``: ``APP`` + logged app name, or the dictionary name of the app ID
  when the logged name is empty.  No tag when neither exists.
- ``app_store``: like ``app`` but falls back to the published store when the
  logged name is *blank* (whitespace only); a stored '' still tags ``APP``.
- ``keyword``: ``K`` + each pipe-separated keyword of 3 to 8 UTF-16 units
  that is not a stop word (exact, case-sensitive, repeats kept).
- ``os``: a fixed label per ``client`` code.
- ``location``: ``ZP`` + province and ``ZC`` + city, each when non-blank.
- ``area``: every business-area name cached for the row's geohash cell.
- ``channel``: ``CN`` + ad platform provider ID.
- ``network``: network name + ``D0002000`` + network ID.
- ``carrier``: the carrier name itself, even when empty.

All families of a row are built as one array and exploded once, after
lookups of the dictionary and geo cache.  Stop words are removed after that, in an
anti join on the word, whatever the size of the list.  Small lookups are broadcast
(see :mod:`adlens.operators.joins`), so the log is then scanned once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank, number, text, utf16_length
from adlens.operators.geo import with_cell
from adlens.operators.joins import lookup_join

DEFAULT_FAMILIES = ("adslot", "app", "keyword", "os", "location", "area")
ALL_FAMILIES = DEFAULT_FAMILIES + ("app_store", "channel", "network", "carrier")

# Operating-system tag per client code, spacing exactly as published; any other
# code c gives OS_OTHER_PREFIX followed by c.
OS_TAGS = {1: "1 android D00010001", 2: "2 ios D00010002", 3: "3 WinPhoneD00010003"}
OS_OTHER_PREFIX = "_ 其他D0001000"

TAG_STRUCT = "struct<family:string,tag:string,word:string>"


def _tag(family: str, tag: Column, word: Column | None = None) -> Column:
    return F.struct(
        F.lit(family).alias("family"),
        tag.alias("tag"),
        (word if word is not None else F.lit(None).cast("string")).alias("word"),
    )


def _maybe(cond: Column, family: str, tag: Column) -> Column:
    return F.when(cond, _tag(family, tag))


def adslot_tags() -> list[Column]:
    slot = number("adspacetype")
    return [
        _maybe(slot > 0, "adslot", F.format_string("LC%02d", slot)),
        _maybe(non_blank("adspacetypename"), "adslot", F.concat(F.lit("LC"), F.col("adspacetypename"))),
    ]


def app_tags() -> list[Column]:
    """Needs column ``_dict_name``: dictionary name for rows whose logged name is ''."""
    logged = text("appname")
    name = F.when(logged != "", logged).otherwise(F.col("_dict_name"))
    return [_maybe(name.isNotNull(), "app", F.concat(F.lit("APP"), name))]


def app_store_tags() -> list[Column]:
    """Needs columns ``_store_name`` and ``_store_hit`` from the published store."""
    name = F.when(non_blank("appname"), F.col("appname")).when(
        F.col("_store_hit"), F.col("_store_name")
    )
    return [_maybe(name.isNotNull(), "app_store", F.concat(F.lit("APP"), name))]


def os_tags() -> list[Column]:
    client = number("client")
    label = None
    for code, tag in OS_TAGS.items():
        label = F.when(client == code, tag) if label is None else label.when(client == code, tag)
    label = label.otherwise(F.concat(F.lit(OS_OTHER_PREFIX), client.cast("string")))
    return [_tag("os", label)]


def location_tags() -> list[Column]:
    return [
        _maybe(non_blank("provincename"), "location", F.concat(F.lit("ZP"), F.col("provincename"))),
        _maybe(non_blank("cityname"), "location", F.concat(F.lit("ZC"), F.col("cityname"))),
    ]


def channel_tags() -> list[Column]:
    return [_tag("channel", F.concat(F.lit("CN"), number("adplatformproviderid").cast("string")))]


def network_tags() -> list[Column]:
    tag = F.concat(
        text("networkmannername"), F.lit("D0002000"), number("networkmannerid").cast("string")
    )
    return [_tag("network", tag)]


def carrier_tags() -> list[Column]:
    return [_tag("carrier", text("ispname"))]


def keyword_candidates() -> Column:
    """Keyword tags of words of 3 to 8 UTF-16 units, stop words included."""
    words = F.split(text("keywords"), r"\|", -1)
    kept = F.filter(words, lambda w: utf16_length(w).between(3, 8))
    return F.transform(kept, lambda w: _tag("keyword", F.concat(F.lit("K"), w), w))


def area_tags() -> Column:
    """Needs column ``_areas``: the cached list of the row's cell (NULL when none)."""
    areas = F.filter(F.coalesce(F.col("_areas"), F.array().cast("array<string>")), lambda a: a.isNotNull())
    return F.transform(areas, lambda a: _tag("area", a))


_PER_ROW = {
    "adslot": adslot_tags,
    "app": app_tags,
    "app_store": app_store_tags,
    "os": os_tags,
    "location": location_tags,
    "channel": channel_tags,
    "network": network_tags,
    "carrier": carrier_tags,
}


def _check_families(families: Sequence[str]) -> None:
    unknown = set(families) - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")


def _with_lookups(
    log: DataFrame,
    families: Sequence[str],
    dictionary: DataFrame | None,
    cache: DataFrame | None,
    store: DataFrame | None,
) -> DataFrame:
    """The log with the lookup columns the chosen families read (joins, no shuffle
    of the log while the lookups are small enough to broadcast)."""
    df = log
    if "app" in families:
        names = dictionary.select(
            F.col("appid").alias("_dict_id"), F.col("appname").alias("_dict_name")
        )
        df = df.withColumn("_dict_id", F.when(text("appname") == "", F.col("appid")))
        df = lookup_join(df, names, "_dict_id", "left")
    if "app_store" in families:
        stored = store.select(
            F.col("appid").alias("_store_id"),
            F.col("appname").alias("_store_name"),
            F.lit(True).alias("_store_hit"),
        )
        df = df.withColumn("_store_id", F.when(~non_blank("appname"), F.col("appid")))
        df = lookup_join(df, stored, "_store_id", "left")
    if "area" in families:
        cells = cache.select(F.col("geohash").alias("_cell"), F.col("areas").alias("_areas"))
        df = with_cell(df, "_cell")
        df = lookup_join(df, cells, "_cell", "left")
    return df


def _row_tags(families: Sequence[str]) -> Column:
    """Every tag of one row as array<struct<family, tag, word>>, families in order."""
    fixed: list[Column] = []
    for family in families:
        if family in _PER_ROW:
            fixed.extend(_PER_ROW[family]())
    arrays = [F.array_compact(F.array(*fixed)) if fixed else F.array().cast(f"array<{TAG_STRUCT}>")]
    if "area" in families:
        arrays.append(area_tags())
    if "keyword" in families:
        arrays.append(keyword_candidates())
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


def tag_arrays(
    log: DataFrame,
    keys: Sequence[Column],
    families: Sequence[str],
    dictionary: DataFrame | None = None,
    cache: DataFrame | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """One row per log row: the ``keys`` columns and ``tags``, an array of every tag
    string the row emits, repeats kept.  For families other than ``keyword``, whose stop
    words only :func:`tag_rows` removes."""
    _check_families(families)
    if "keyword" in families:
        raise ValueError("keyword tags come from tag_rows")
    df = _with_lookups(log, families, dictionary, cache, store)
    return df.select(*keys, F.transform(_row_tags(families), lambda t: t.getField("tag")).alias("tags"))


def tag_rows(
    log: DataFrame,
    keys: Sequence[Column],
    families: Sequence[str] = DEFAULT_FAMILIES,
    dictionary: DataFrame | None = None,
    stopwords: DataFrame | Sequence[str] | None = None,
    cache: DataFrame | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """One row per emitted tag: the ``keys`` columns, family, tag and weight 1.

    Lookups needed by the chosen families: ``dictionary`` (appid, appname) for
    ``app``, ``stopwords`` (column ``word``) for ``keyword``, ``cache`` (geohash, areas) for ``area`` and
    ``store`` (appid, appname) for ``app_store``.
    """
    return exploded_tags(candidate_tags(log, keys, families, dictionary, cache, store), families, stopwords)


def candidate_tags(
    log: DataFrame,
    keys: Sequence[Column],
    families: Sequence[str] = DEFAULT_FAMILIES,
    dictionary: DataFrame | None = None,
    cache: DataFrame | None = None,
    store: DataFrame | None = None,
) -> DataFrame:
    """One row per log row: the ``keys`` columns and ``_tags``, all its tags in the form that
    :func:`exploded_tags` reads, stop words included.  Shuffling these repeats no key per tag."""
    _check_families(families)
    df = _with_lookups(log, families, dictionary, cache, store)
    return df.select(*keys, _row_tags(families).alias("_tags"))


def exploded_tags(
    rows: DataFrame, families: Sequence[str] = DEFAULT_FAMILIES, stopwords: DataFrame | None = None
) -> DataFrame:
    """The rows of :func:`tag_rows` from those of :func:`candidate_tags`."""
    # The outer form keeps Spark from evaluating the array a second time for a size filter.
    keys = [k for k in rows.columns if k != "_tags"]
    exploded = rows.select(*keys, F.inline_outer("_tags")).where(F.col("tag").isNotNull())
    if "keyword" in families:
        stops = stopwords.select(F.col("word").alias("_stop"))
        exploded = exploded.withColumn("_stop", F.when(F.col("family") == "keyword", F.col("word")))
        exploded = lookup_join(exploded, stops, "_stop", "left_anti")
    key_names = [k for k in exploded.columns if k not in ("family", "tag", "word", "_stop")]
    return exploded.select(*key_names, "family", "tag", F.lit(1).cast("long").alias("weight"))


def tag_custom(log: DataFrame, keys: Sequence[Column], family: str, rule: Column) -> DataFrame:
    """Tags from a user-defined rule: ``rule`` is a Column of array<struct<tag, weight>>
    computed per row (NULL means no tags).  Output: keys, family, tag, weight."""
    entries = F.coalesce(rule, F.array().cast("array<struct<tag:string,weight:bigint>>"))
    exploded = log.select(*keys, F.inline(entries))
    key_names = [k for k in exploded.columns if k not in ("tag", "weight")]
    return exploded.select(
        *key_names, F.lit(family).alias("family"), F.col("tag"), F.col("weight").cast("long")
    )
