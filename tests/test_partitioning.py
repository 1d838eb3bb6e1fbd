"""Results do not depend on how the input is split or how many shuffle partitions run."""

import pytest

from adlens.operators import graph, reports
from adlens.operators.identity import identity_components
from adlens.sources.lookups import load_app_dictionary
from adlens.sources.tables import read_log, read_table
from tests.compare import diff
from tests.conftest import data_dir


def _same(a, b):
    only_a, only_b = diff(a.collect(), b.collect(), a.columns)
    assert not only_a and not only_b


@pytest.fixture
def shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_reports_ignore_partitioning(spark, shuffle_partitions):
    base = data_dir("odd")
    log = read_log(spark, base)
    dictionary = load_app_dictionary(read_table(spark, base, "app_dict_lines"))
    expected = reports.multi_dimension_report(log, dictionary).collect()
    shuffle_partitions(3)
    split = log.repartition(11)
    got = reports.multi_dimension_report(split, dictionary)
    only_a, only_b = diff(got.collect(), expected, got.columns)
    assert not only_a and not only_b


def test_components_ignore_partitioning(spark, shuffle_partitions):
    base = data_dir("odd")
    edges = read_table(spark, base, "graph_edges").select("src", "dst")
    nodes = read_table(spark, base, "graph_nodes").select("id")
    expected = graph.connected_components(edges, nodes).collect()
    shuffle_partitions(5)
    got = graph.connected_components(edges.repartition(13), nodes.repartition(2))
    only_a, only_b = diff(got.collect(), expected, got.columns)
    assert not only_a and not only_b
    log = read_log(spark, base)
    _same(identity_components(log.repartition(9)), identity_components(log.coalesce(1)))
