"""Connected components with the alternating large-star / small-star method.

Edges are kept canonical as ``(big, small)`` with ``big > small``.  Each round
applies a large-star step (every vertex links its larger neighbours to the
smallest vertex of its neighbourhood) and a small-star step (every vertex
links itself and its smaller neighbours to the smallest of them).  Both only
shrink labels and keep connectivity; they stop when the edges form stars
around each component's smallest vertex (every other vertex has exactly one
link, to its centre, and no centre is itself a leaf).  Rounds grow like
log(n) even on long chains, unlike label propagation, which needs as many
rounds as the graph's diameter.  Components that are such a star already are set
aside before each round, so later rounds only shuffle what is still to be joined.

Neighbour minima are hash aggregates, never collected lists, so a hub vertex
with millions of links is combined map-side.  The minima are written out before
they are joined back to the edges: adaptive execution then splits a hub's skewed
partition, which it does not do next to an aggregate.  Each step's
edges are written out as well: the next step computes nothing twice, reads small
tables in few tasks and does not shuffle where one can be broadcast, and a lost
executor costs one step instead of all rounds.

Works on any orderable vertex type (integers or strings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.tables import ScratchTables, materialise


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges as (big, small), self-loops kept as (v, v) so that
    a vertex whose only edge is a loop is still seen."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(
            F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small")
        )
        .distinct()
    )


def _both_ends(e: DataFrame, *values: tuple[str, Column, Column]) -> DataFrame:
    """A row for each end of each edge, with a value for the larger and one for the smaller end in each column."""
    ends = [F.struct(*[v[side].alias(v[0]) for v in values]) for side in (1, 2)]
    return e.select(F.inline(F.array(*ends)))


def _large_star(e: DataFrame, scratch: ScratchTables) -> DataFrame:
    both = _both_ends(e, ("u", F.col("big"), F.col("small")), ("w", F.col("small"), F.col("big")))
    low = both.groupBy("u").agg(F.min("w").alias("mw")).select(
        "u", F.least("u", "mw").alias("m")
    )
    low = scratch.write(low, "neighbour-minima")
    linked = e.join(low, F.col("small") == F.col("u")).select("big", F.col("m").alias("small")).distinct()
    return scratch.write(linked, "larger-neighbours")


def _small_star(e: DataFrame, scratch: ScratchTables) -> DataFrame:
    low = scratch.write(e.groupBy("big").agg(F.min("small").alias("m")), "neighbour-minima")
    joined = e.join(low, "big")
    pairs = F.array(
        F.struct(F.col("big").alias("big"), F.col("m").alias("small")),
        F.struct(F.col("small").alias("big"), F.col("m").alias("small")),
    )
    return (
        joined.select(F.inline(pairs))
        .where(F.col("big") != F.col("small"))
        .distinct()
    )


def _misplaced(e: DataFrame) -> DataFrame:
    """Vertices (``v``) that are neither a centre nor a leaf with exactly one centre.

    One aggregation counts, per vertex, the edges where it is the larger end
    (its centres) and whether it is ever the smaller end (a centre itself).
    """
    roles = _both_ends(
        e, ("v", F.col("big"), F.col("small")), ("centres", F.lit(1), F.lit(0)), ("is_centre", F.lit(0), F.lit(1))
    )
    return (
        roles.groupBy("v")
        .agg(F.sum("centres").alias("centres"), F.max("is_centre").alias("is_centre"))
        .where((F.col("centres") > 1) | ((F.col("centres") == 1) & (F.col("is_centre") == 1)))
        .select("v")
    )


def _marked(e: DataFrame, misplaced: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The edges, with ``finished`` true where their whole component is a star already.

    That is so when neither the smaller end nor any leaf linked to it is misplaced.
    """
    beside = e.join(misplaced, F.col("big") == F.col("v"), "left_semi").select(F.col("small").alias("v"))
    unfinished = scratch.write(beside.unionByName(misplaced).distinct(), "unfinished-centres")
    return e.join(unfinished, F.col("small") == F.col("v"), "left").select("big", "small", F.col("v").isNull().alias("finished"))


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst`` (undirected; repeats, both
    directions and self-loops are harmless).  ``vertices`` has column ``id`` and
    adds vertices without edges; edge endpoints are always vertices.  Returns ``(id,
    component)``, one row per vertex; an isolated vertex is its own component.
    Rounds go on until the labels are final, however long the chains.
    """
    with ScratchTables(edges.sparkSession, "components") as tables:
        # The input is read once: both the vertex set and the first round come from its distinct edges.
        canonical = tables.write(_canonical(edges), "edges")
        e = canonical.where(F.col("big") != F.col("small"))
        stars = []
        while True:
            with ScratchTables(e.sparkSession, "star-round") as scratch:
                misplaced = scratch.write(_misplaced(e), "misplaced")
                if misplaced.isEmpty():
                    break
                marked = tables.write(_marked(e, misplaced, scratch), "marked-edges")
                stars.append(marked.where("finished").select("big", "small"))
                e = tables.write(_small_star(_large_star(marked.where("not finished").select("big", "small"), scratch), scratch), "edges")
        alone = F.lit(None).cast(canonical.schema["big"].dataType).alias("component")
        labels = canonical.select(F.explode(F.array("big", "small")).alias("id"), alone)
        for links in [*stars, e]:
            labels = labels.unionByName(links.select(F.col("big").alias("id"), F.col("small").alias("component")))
        if vertices is not None:
            labels = labels.unionByName(vertices.where("id is not null").select("id", alone))
        labels = labels.groupBy("id").agg(F.min("component").alias("component"))
        return materialise(labels.select("id", F.coalesce("component", "id").alias("component")), "components")


def component_member_rows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node with its component (labelled by its smallest vertex, edge-only vertices
    included), name and age.  Edge-only vertices have no row."""
    labels = connected_components(edges, nodes.select("id"))
    return nodes.select("id", "name", "age").join(labels, "id").select("component", "id", "name", "age")


def component_members(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component (labelled by its smallest vertex, edge-only vertices included),
    the node records (id, name, age) sorted by id.  Edge-only vertices are not members."""
    return (
        component_member_rows(nodes, edges)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members"))
    )
