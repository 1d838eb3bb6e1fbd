"""Identity resolution and audience profiles.

Two branches meet once.  The ID branch links the device IDs that co-occur in
log rows and finds connected components; the tag branch sums each row's tags
under its primary ID.  Joining the two and summing per component gives one
profile per person: all linked IDs and tag weights.  Tags never travel through
the iterative graph work, which only sees ID pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import text
from adlens.operators.graph import connected_components
from adlens.operators.identity import (
    all_user_ids_col,
    identity_components,
    identity_edges,
    is_identified,
    primary_user_id_col,
)
from adlens.operators.tags import DEFAULT_FAMILIES, candidate_tags, exploded_tags, tag_arrays, tag_rows
from adlens.sources.tables import materialise


def identified_tags(log: DataFrame, dictionary, stopwords, cache, key_cols=None,
                    families=DEFAULT_FAMILIES) -> DataFrame:
    """Tags of identified rows, keyed by the given columns (default: primary ID as ``id``)."""
    keys = key_cols or [primary_user_id_col().alias("id")]
    return tag_rows(
        log.where(is_identified()), keys, families,
        dictionary=dictionary, stopwords=stopwords, cache=cache,
    )


def identity_vertices(log: DataFrame, dictionary, stopwords, cache) -> DataFrame:
    """Tag weights summed per primary ID: (id, tag, weight).  Rows are combined
    map-side before the shuffle, so a hot placeholder ID stays cheap."""
    tags = identified_tags(log, dictionary, stopwords, cache)
    return tags.groupBy("id", "tag").agg(F.sum("weight").alias("weight"))


def merge_tags_by_ids(log: DataFrame, dictionary, stopwords, cache) -> DataFrame:
    """Tag weights summed over rows with exactly the same ID list, without any graph."""
    tags = identified_tags(
        log, dictionary, stopwords, cache, key_cols=[all_user_ids_col().alias("user_ids")]
    )
    return tags.groupBy("user_ids", "tag").agg(F.sum("weight").alias("weight"))


def component_tag_weights(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """(component, tag, weight) from per-ID weights and ID -> component labels."""
    return (
        vertices.join(components, "id")
        .groupBy("component", "tag")
        .agg(F.sum("weight").alias("weight"))
    )


def person_tag_weights(log: DataFrame, components: DataFrame, dictionary, stopwords, cache) -> DataFrame:
    """(component, tag, weight) straight from the log: what :func:`component_tag_weights` gives.

    Each row finds its person with its tags still in one array, so tags are shuffled
    once as rows and once as sums per person, and never as sums per ID.
    """
    rows = candidate_tags(log.where(is_identified()), [primary_user_id_col().alias("id")], dictionary=dictionary, cache=cache)
    tags = exploded_tags(rows.join(components, "id").select("component", "_tags"), stopwords=stopwords)
    return tags.groupBy("component", "tag").agg(F.sum("weight").alias("weight"))


def build_profiles(components: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per component: user_key, sorted distinct IDs and the tag -> weight map."""
    ids = components.groupBy("component").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    tag_maps = weights.groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    return ids.join(tag_maps, "component", "left").select(
        F.col("component").alias("user_key"),
        "ids",
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,bigint>")).alias("tags"),
    )


def user_profiles(log: DataFrame, dictionary, stopwords, cache) -> DataFrame:
    components = identity_components(log)
    weights = component_tag_weights(identity_vertices(log, dictionary, stopwords, cache), components)
    return build_profiles(components, weights)


def person_tables(log: DataFrame, dictionary, stopwords, cache) -> tuple[DataFrame, DataFrame]:
    """Profiles in the form that later deliveries can be added to: the person of every ID
    (``id``, ``user_key``), and each person's tags (``user_key``, ``tag``, ``weight``)."""
    components = materialise(identity_components(log), "persons")
    weights = person_tag_weights(log, components, dictionary, stopwords, cache)
    return components.withColumnRenamed("component", "user_key"), weights.withColumnRenamed("component", "user_key")


def update_persons(persons: DataFrame, weights: DataFrame, rows: DataFrame, dictionary, stopwords, cache
                   ) -> tuple[DataFrame, DataFrame]:
    """The tables of :func:`person_tables` with the new log ``rows`` added; the old log is not read.

    Each ID of the new rows stands for the person that already has it, or for itself.  The
    new rows link these, and components of that small graph say which persons become one:
    a person's key is its smallest ID, so the smallest key of a component is that of the
    whole new person.  Persons that no new row touches keep their rows as they are; only the
    others' weights are summed again.
    """
    edges = materialise(identity_edges(rows), "new-edges")
    # Every ID of the new rows is the destination of an edge.
    known = materialise(
        edges.select(F.col("dst").alias("id")).distinct().join(persons, "id", "left")
        .select("id", F.coalesce("user_key", "id").alias("person"), F.col("user_key").isNull().alias("is_new")),
        "known-ids",
    )
    links = edges
    for side in ("src", "dst"):
        links = links.join(known.select(F.col("id").alias(side), F.col("person").alias(f"{side}_person")), side)
    merged = materialise(
        connected_components(links.select(F.col("src_person").alias("src"), F.col("dst_person").alias("dst")))
        .select(F.col("id").alias("person"), "component"),
        "merged-persons",
    )
    placed = known.join(merged, "person").select("id", "component", "is_new")
    moved = merged.withColumnRenamed("person", "user_key")
    new_persons = (
        persons.join(moved, "user_key", "left").select("id", F.coalesce("component", "user_key").alias("user_key"))
        .unionByName(placed.where("is_new").select("id", F.col("component").alias("user_key")))
    )
    added = person_tag_weights(rows, placed.select("id", "component"), dictionary, stopwords, cache)
    # Every person has a key.  Saying so for both joins below lets them share one shuffle of the weights.
    weights = weights.where("user_key is not null")
    summed = (
        weights.join(moved, "user_key").select("component", "tag", "weight").unionByName(added)
        .groupBy(F.col("component").alias("user_key"), "tag").agg(F.sum("weight").alias("weight"))
    )
    return new_persons, weights.join(moved, "user_key", "left_anti").select("user_key", "tag", "weight").unionByName(summed)


def component_size_distribution(components: DataFrame) -> DataFrame:
    """How many components have each number of IDs: (n_ids, n_components)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    return sizes.groupBy("n_ids").agg(F.count(F.lit(1)).alias("n_components"))


def audience_size_by_tag(weights: DataFrame) -> DataFrame:
    """Per tag: number of profiles carrying it and its total weight."""
    return weights.groupBy("tag").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("weight").alias("weight")
    )


# log2 of the register count of distinct-count sketches.  A group holds an
# exact list of 26-bit hash coupons while it is small (collisions are
# negligible, so small counts come out exact) and switches to 2^16 registers
# once large, with about 0.4% standard error; sketches merge map-side.
SKETCH_LG_K = 16


def approx_distinct(col: Column | str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as a double (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_audience_size_by_tag(vertices: DataFrame, components: DataFrame,
                                lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated profiles per tag from mergeable distinct-count sketches: no
    (component, tag) dedup shuffle, partial sketches are combined per tag."""
    pairs = vertices.select("id", "tag").join(components, "id")
    return pairs.groupBy("tag").agg(approx_distinct("component", lg_k).alias("profiles_est"))


def approx_distinct_devices_by_city(log: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct primary IDs per (provincename, cityname) over identified rows."""
    rows = log.where(is_identified()).select(
        text("provincename").alias("provincename"),
        text("cityname").alias("cityname"),
        primary_user_id_col().alias("user_id"),
    )
    return rows.groupBy("provincename", "cityname").agg(
        approx_distinct("user_id", lg_k).alias("devices_est")
    )


def first_components(components: DataFrame, n: int = 20) -> DataFrame:
    """The (id, component) rows of the ``n`` components with the smallest labels."""
    labels = components.select("component").distinct().orderBy("component").limit(n)
    return components.join(labels, "component", "left_semi").select("id", "component")


def preview_profiles(log: DataFrame, components: DataFrame, dictionary, stopwords, cache, n: int = 20) -> DataFrame:
    """The ``n`` profiles with the smallest user_key, tagging only the rows of those persons."""
    chosen = materialise(first_components(components, n), "previewed-persons")
    rows = log.withColumn("_id", primary_user_id_col()).join(chosen.select(F.col("id").alias("_id")), "_id", "left_semi")
    weights = component_tag_weights(identity_vertices(rows, dictionary, stopwords, cache), chosen)
    return build_profiles(chosen, weights)


def _tag_set(tags: Column) -> Column:
    """Map from each distinct tag string of an array<string> to 1."""
    distinct = F.array_distinct(tags)
    return F.map_from_arrays(distinct, F.transform(distinct, lambda _: F.lit(1).cast("long")))


def row_tags_export(log: DataFrame, dictionary, stopwords, cache,
                    families=DEFAULT_FAMILIES, store: DataFrame | None = None) -> DataFrame:
    """Per identified row: user_id, sessionid, uuid and the set of its tags mapped to 1.

    A row that emits no tag gets an empty map.  Keyword tags lose their stop words in
    an anti join and come back to their row by a row ID; the rows are written out
    with that ID first, so that both branches see the same one.
    """
    keys = [
        primary_user_id_col().alias("user_id"),
        text("sessionid").alias("sessionid"),
        text("uuid").alias("uuid"),
    ]
    lookups = dict(dictionary=dictionary, cache=cache, store=store)
    others = [f for f in families if f != "keyword"]
    rows = log.where(is_identified())
    if "keyword" not in families:
        per_row = tag_arrays(rows, keys, others, **lookups)
        return per_row.select("user_id", "sessionid", "uuid", _tag_set(F.col("tags")).alias("tags"))
    numbered = materialise(
        tag_arrays(rows, [*keys, text("keywords").alias("keywords")], others, **lookups)
        .withColumn("_row", F.monotonically_increasing_id()),
        "numbered-rows",
    )
    keywords = tag_rows(numbered, [F.col("_row")], ["keyword"], stopwords=stopwords)
    keyword_sets = materialise(keywords.groupBy("_row").agg(F.collect_list("tag").alias("_keywords")), "row-keywords")
    tags = F.concat("tags", F.coalesce(F.col("_keywords"), F.array().cast("array<string>")))
    return numbered.join(keyword_sets, "_row", "left").select(
        "user_id", "sessionid", "uuid", _tag_set(tags).alias("tags")
    )
