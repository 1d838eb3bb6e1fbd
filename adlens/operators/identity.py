"""Device identifiers: primary user ID, all user IDs, and the ID link graph.

A row's IDs are its non-blank device-ID columns, each written as a kind
prefix plus the unchanged value, in a fixed priority order.  Values are not
trimmed or case-folded, so ``IM:a`` and ``MC:a`` are different IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import non_blank, text
from adlens.operators.graph import connected_components
from adlens.schema import USER_ID_COLUMNS


def _candidates() -> list[Column]:
    return [
        F.when(non_blank(c), F.concat(F.lit(prefix), F.col(c))) for c, prefix in USER_ID_COLUMNS
    ]


def primary_user_id_col() -> Column:
    """First non-blank ID in priority order, prefixed; NULL when every ID is blank."""
    return F.coalesce(*_candidates())


def all_user_ids_col() -> Column:
    """All non-blank IDs, prefixed, in priority order; empty when none."""
    return F.array_compact(F.array(*_candidates()))


def is_identified() -> Column:
    """The row has at least one non-blank device ID."""
    cond = None
    for c, _ in USER_ID_COLUMNS:
        cond = non_blank(c) if cond is None else cond | non_blank(c)
    return cond


def row_keys() -> list[Column]:
    """Row identification carried through per-row outputs: sessionid and uuid (NULL as '')."""
    return [text("sessionid").alias("sessionid"), text("uuid").alias("uuid")]


def filter_identified(log: DataFrame) -> DataFrame:
    return log.where(is_identified())


def primary_user_id(log: DataFrame) -> DataFrame:
    return log.select(*row_keys(), primary_user_id_col().alias("user_id"))


def all_user_ids(log: DataFrame) -> DataFrame:
    return log.select(*row_keys(), all_user_ids_col().alias("user_ids"))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct links (src, dst) from each identified row's first ID to each of its IDs.

    The distinct is a hash aggregate with map-side combine, so the many rows
    sharing one placeholder ID collapse before the shuffle.
    """
    ids = log.select(all_user_ids_col().alias("ids")).where(F.size("ids") > 0)
    return ids.select(
        F.col("ids").getItem(0).alias("src"), F.explode("ids").alias("dst")
    ).distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """Connected components of co-occurring IDs: (id, component = smallest ID, binary order)."""
    # A row's smallest ID links to each of them, itself included: so the edges name every
    # vertex, and the IDs of a device that always logs the same ones are a star from the start.
    ids = log.select(all_user_ids_col().alias("ids")).where(F.size("ids") > 0)
    return connected_components(ids.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")))


def device_id_conflicts(log: DataFrame) -> DataFrame:
    """For each device ID the rows that carry it (``n_rows``), and how many devices it seems to be (``n_values``).

    ``n_values`` counts the different values of each other ID column on those rows and
    takes the largest count; a real device has one value per column.  Rows with the same IDs
    are counted as one first.  Then each ID is counted together with one other ID at a time,
    so even a placeholder on most rows is spread over all tasks, and no values are collected.
    """
    rows = log.select(all_user_ids_col().alias("ids")).where(F.size("ids") > 0).groupBy("ids").agg(F.count("*").alias("n"))
    alone = F.array(F.lit(None).cast("string"))
    seen = rows.select("ids", "n", F.explode("ids").alias("id")).select(
        "id", "n", F.explode(F.concat(alone, F.array_except("ids", F.array("id")))).alias("other")
    )
    together = seen.groupBy("id", "other").agg(F.sum("n").alias("n"))
    per_column = together.groupBy("id", F.substring_index("other", ":", 1).alias("column")).agg(
        F.count("other").alias("n_values"), F.max(F.when(F.col("other").isNull(), F.col("n"))).alias("n_rows")
    )
    return per_column.groupBy("id").agg(F.max("n_rows").alias("n_rows"), F.max("n_values").alias("n_values"))
