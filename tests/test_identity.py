"""IDs, identity components and profiles on small hand-built rows."""

from pyspark.sql import functions as F

from adlens.operators import identity, profiles
from tests.test_measures import log_rows


def _lookups(spark):
    dictionary = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    return dictionary, stop, cache


def test_priority_and_blank_ids(spark):
    # Made-up device IDs for the test.
    log = log_rows(
        spark,
        [("a", "b", "c", "x"), (" ", "\t", "c2", None), (None, "", "　", None), ("0", None, None, "m5")],
        ["imei", "mac", "idfa", "imeimd5"],
    )
    ids = [r["user_ids"] for r in identity.all_user_ids(log).collect()]
    assert ids == [["IM:a", "MC:b", "ID:c", "IMM:x"], ["ID:c2"], [], ["IM:0", "IMM:m5"]]
    primary = [r["user_id"] for r in identity.primary_user_id(log).collect()]
    assert primary == ["IM:a", "ID:c2", None, "IM:0"]
    assert identity.filter_identified(log).count() == 3


def test_profiles(spark):
    # Made-up device IDs for the test.
    rows = [
        ("a", "b", None, "P1"),
        (None, "b", "c", "P1"),
        (None, None, "c", "P1"),
        ("x", None, None, "P2"),
        (None, "x", None, "P2"),
        ("Aa", None, None, "P3"),
        ("BB", None, None, "P3"),
        (None, None, None, "P4"),
        (" ", None, None, "P5"),
    ]
    log = log_rows(spark, rows, ["imei", "mac", "idfa", "provincename"], {"client": 1})
    got = profiles.user_profiles(log, *_lookups(spark)).collect()
    by_key = {r["user_key"]: r for r in got}
    assert set(by_key) == {"ID:c", "IM:x", "MC:x", "IM:Aa", "IM:BB"}
    first = by_key["ID:c"]
    assert first["ids"] == ["ID:c", "IM:a", "MC:b"]
    assert first["tags"]["ZPP1"] == 3
    assert first["tags"]["1 android D00010001"] == 3
    total = sum(sum(r["tags"].values()) for r in got)
    assert total == 7 * 2


def test_identity_edges_link_first_id(spark):
    log = log_rows(spark, [("a", "b", "c"), ("a", "b", "c"), (None, None, None)], ["imei", "mac", "idfa"])
    edges = {(r["src"], r["dst"]) for r in identity.identity_edges(log).collect()}
    assert edges == {("IM:a", "IM:a"), ("IM:a", "MC:b"), ("IM:a", "ID:c")}


def test_placeholder_id_joins_devices(spark):
    # Made-up device IDs; one placeholder IMEI shared by many devices.
    rows = [("000000000000000", f"m{i}") for i in range(50)] + [(None, "lonely")]
    log = log_rows(spark, rows, ["imei", "mac"])
    comps = identity.identity_components(log).collect()
    labels = {r["id"]: r["component"] for r in comps}
    assert len(labels) == 52
    assert {labels[f"MC:m{i}"] for i in range(50)} == {"IM:000000000000000"}
    assert labels["MC:lonely"] == "MC:lonely"
    sizes = {r["n_ids"]: r["n_components"]
             for r in profiles.component_size_distribution(identity.identity_components(log)).collect()}
    assert sizes == {51: 1, 1: 1}


def test_row_tags_export_keeps_repeats_and_sets(spark):
    stop = spark.createDataFrame([], "word string")
    dictionary = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    rows = [("a", "abc|abc", "s1"), ("a", "abc|abc", "s1"), (None, "abc", "s2")]
    log = log_rows(spark, rows, ["imei", "keywords", "sessionid"], {"client": 2})
    out = profiles.row_tags_export(log, dictionary, stop, cache).collect()
    assert len(out) == 2
    for r in out:
        assert r["user_id"] == "IM:a" and r["sessionid"] == "s1"
        assert r["tags"] == {"Kabc": 1, "2 ios D00010002": 1}


def test_approx_counts_close_to_exact(spark):
    rows = [(f"d{i % 300}", "P", "C") for i in range(1200)]
    log = log_rows(spark, rows, ["imei", "provincename", "cityname"])
    est = profiles.approx_distinct_devices_by_city(log).first()["devices_est"]
    assert abs(est - 300) / 300 < 0.05
    assert F is not None
