"""Connected components against a plain union-find on varied graphs."""

import random

import pytest

from adlens.operators import graph
from adlens.operators.graph import component_members, connected_components


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _run(spark, vertices, edges):
    e = spark.createDataFrame(edges or [], "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    return {r["id"]: r["component"] for r in connected_components(e, v).collect()}


def test_small_example_graph(spark):
    ids = [1, 2, 6, 9, 133, 138, 16, 44, 21, 5, 7, 158]
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138),
             (5, 158), (7, 158)]
    labels = _run(spark, ids, edges)
    assert {v for v, c in labels.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in labels.items() if c == 5} == {5, 7, 158}


@pytest.mark.parametrize("shape", ["chain", "reversed_chain", "star", "random", "dirty"])
def test_matches_union_find(spark, shape):
    rng = random.Random(hash(shape) % 1000)
    n = 400
    vertices = list(range(1, n + 1))
    if shape == "chain":
        edges = [(i, i + 1) for i in range(1, n)]
    elif shape == "reversed_chain":
        edges = [(i + 1, i) for i in range(n - 1, 0, -1)]
    elif shape == "star":
        edges = [(n, i) for i in range(1, n)]
    elif shape == "random":
        edges = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(300)]
    else:
        base = [(rng.randint(1, n), rng.randint(1, n)) for _ in range(200)]
        edges = base + [(b, a) for a, b in base[:50]] + base[:30] + [(5, 5), (n + 7, n + 8)]
    expected = union_find(set(vertices) | {x for e in edges for x in e}, edges)
    assert _run(spark, vertices, edges) == expected


def test_string_vertices(spark):
    e = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "y")], "src string, dst string")
    labels = {r["id"]: r["component"] for r in connected_components(e).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_component_members(spark):
    nodes = spark.createDataFrame([(3, "c", None), (2, None, 20), (9, "i", 90)],
                                  "id bigint, name string, age int")
    edges = spark.createDataFrame([(3, 1), (1, 2)], "src bigint, dst bigint")
    got = {r["component"]: [tuple(m) for m in r["members"]] for r in component_members(nodes, edges).collect()}
    assert got == {1: [(2, None, 20), (3, "c", None)], 9: [(9, "i", 90)]}


def test_vertex_with_two_smaller_neighbours(spark):
    labels = _run(spark, [1, 2, 3], [(3, 1), (3, 2)])
    assert labels == {1: 1, 2: 1, 3: 1}


def test_many_small_random_graphs(spark):
    rng = random.Random(11)
    edges, vertices, offset = [], [], 0
    for _ in range(40):
        n = rng.randint(1, 12)
        local = list(range(offset, offset + n))
        vertices += local
        edges += [(rng.choice(local), rng.choice(local)) for _ in range(rng.randint(0, 2 * n))]
        offset += 100
    assert _run(spark, vertices, edges) == union_find(set(vertices), edges)


def test_long_scrambled_chain_and_large_hub_converge(spark):
    """A 20,000-vertex chain with scrambled labels (the worst case for label
    propagation) joined to a hub with 50,000 leaves: one component, labelled 1,
    well within 30 rounds."""
    from pyspark.sql import functions as F

    n, leaves = 20_000, 50_000
    step = 7919  # coprime with n, so i -> i * step % n + 1 visits every vertex once
    label = lambda c: (c * step) % n + 1  # position in the chain -> vertex id
    chain = spark.range(n - 1).select(
        label(F.col("id")).alias("src"), label(F.col("id") + 1).alias("dst")
    )
    hub = n + 1
    star = spark.range(leaves).select(F.lit(hub).cast("long").alias("src"), (F.col("id") + hub + 1).alias("dst"))
    bridge = spark.createDataFrame([(hub, step % n + 1)], "src long, dst long")
    edges = chain.unionByName(star).unionByName(bridge)
    out = connected_components(edges)
    summary = out.agg(F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi")).first()
    assert (summary["n"], summary["lo"], summary["hi"]) == (n + 1 + leaves, 1, 1)


def test_rounds_leave_out_components_that_are_stars_already(spark, monkeypatch):
    pairs = [(i, i + 1000) for i in range(100, 400)]
    chain = [(i, i + 1) for i in range(5000, 5020)]
    seen, plain = [], graph._large_star

    def counting(edges, scratch):
        seen.append(edges.count())
        return plain(edges, scratch)

    monkeypatch.setattr(graph, "_large_star", counting)
    ids = sorted({v for pair in pairs + chain for v in pair} | {1})
    assert _run(spark, ids, pairs + chain) == union_find(ids, pairs + chain)
    assert seen[0] == 20 and max(seen) < 60
