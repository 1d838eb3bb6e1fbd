"""Shard assignment by descending a weighted tree of regions, racks and shards.

At each level a row goes to the child with the smallest draw
``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name
and the weight is the number of shards below the child.  A child's draws depend
on nothing but itself, so a changed weight moves rows only into or out of the
subtree that changed.  Shards fill racks and racks fill regions in order; a
shard that opens a new region takes rows only into itself.

All of it is DataFrame functions; texts never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.sources.tables import materialise


SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
#: Parts that each shard's rows are numbered in; numbering sorts one part at a time.
PARTS_PER_SHARD = 1024


def shard_tree(n_shards: int) -> dict[int, dict[int, list[int]]]:
    """Regions, their racks and the shards in each, fixed by the shard count alone."""
    tree: dict[int, dict[int, list[int]]] = {}
    for shard in range(n_shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, []).append(shard)
    return tree


def weighted_draw(key: Column, level: str, weights: dict[int, int]) -> Column:
    """The child of ``weights`` (name to weight) that wins the draw for ``key``."""
    draws = []
    for child, weight in weights.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11)
        uniform = (bits.cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child).alias("child")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _descend(node: Column, choices: dict[int, Column]) -> Column:
    picked = F.lit(None).cast("int")
    for child, choice in choices.items():
        picked = F.when(node == child, choice).otherwise(picked)
    return picked


def with_shard(df: DataFrame, key: str, n_shards: int, name: str) -> DataFrame:
    """``df`` with the shard (0 to ``n_shards - 1``) of each row's key as column ``name``.

    Rows with equal keys, nulls included, share a shard.
    """
    tree = shard_tree(n_shards)
    racks = {rack: shards for region in tree.values() for rack, shards in region.items()}
    k = F.col(key)
    region, rack = f"_{name}_region", f"_{name}_rack"
    return (
        df.withColumn(region, weighted_draw(k, "region", {r: sum(map(len, v.values())) for r, v in tree.items()}))
        .withColumn(rack, _descend(F.col(region), {
            r: weighted_draw(k, "rack", {i: len(s) for i, s in v.items()}) for r, v in tree.items()}))
        .withColumn(name, _descend(F.col(rack), {
            i: weighted_draw(k, "shard", dict.fromkeys(s, 1)) for i, s in racks.items()}))
        .drop(region, rack)
    )


def assign_shards(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Shard, gapless slot and next shard of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard`` (the shard
    with one more shard in the tree).  A null text counts as empty.  Slots are
    numbered in parts: the parts' sizes, at most 1,024 rows a shard, give each
    part its first slot, so no task sorts a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    rows = with_shard(with_shard(rows, "doc_id", n_shards, "shard"), "doc_id", n_shards + 1, "grown_shard")
    rows = materialise(
        rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(PARTS_PER_SHARD)).cast("int")),
        "shard-rows",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    )
    # At most n_shards * PARTS_PER_SHARD rows, whatever the data: safe to broadcast.
    place = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(place))
        .join(F.broadcast(first), ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("first_slot") + F.col("place") - 1).alias("slot"), "grown_shard",
        )
    )
