"""Geocoder replies: validity, extraction and category counts on irregular JSON."""

from datetime import datetime

from adlens.operators import replies

# Made-up geocoder replies for the test, including a truncated one.
BODIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},[],{"name":"Dock"}]},'
    '"pois":[{"businessarea":"North","type":"food;cafe"},[],{"businessarea":"Dock","type":"food;bar"}]}}',
    '{"status":1,"regeocode":{"pois":[{"businessarea":[],"type":"shop"},{"businessarea":"Dock"}]}}',
    '{"status":"0","regeocode":{"pois":[{"businessarea":"X","type":"food"}]}}',
    '{"status":"1","regeocode":{}}',
    "{broken",
    '{"regeocode":{"pois":[{"type":"food"}]}}',
    '{"status":"2","regeocode":{"addressComponent":{"businessAreas":[{"name":5},{"name":"A"}]},"pois":[]}}',
]


def _replies(spark):
    ts = datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(f"g{i}", ts, b) for i, b in enumerate(BODIES)], "geohash string, fetched_at timestamp, body string"
    )


def test_valid_responses(spark):
    got = [r["geohash"] for r in replies.filter_valid_responses(_replies(spark)).collect()]
    assert sorted(got) == ["g0", "g1", "g6"]


def test_business_areas(spark):
    got = {r["geohash"]: r["areas"] for r in replies.extract_business_areas(_replies(spark)).collect()}
    assert got["g0"] == ["North", "Dock"]
    assert got["g6"] == ["A"]
    assert all(got[f"g{i}"] == [] for i in (1, 2, 3, 4, 5))


def test_poi_summary(spark):
    got = {r["geohash"]: (r["first_area"], r["poi_count"])
           for r in replies.poi_area_summary(_replies(spark)).collect()}
    assert got["g0"] == ("North", 2)
    assert got["g1"] == (None, 2)
    assert all(got[f"g{i}"] == (None, 0) for i in (2, 3, 4, 5, 6))
    areas = {r["geohash"]: r["areas"] for r in replies.extract_poi_areas(_replies(spark)).collect()}
    assert areas["g1"] == [None, "Dock"]


def test_type_counts(spark):
    got = {r["poi_type"]: r["n"] for r in replies.poi_type_counts(_replies(spark)).collect()}
    assert got == {"food": 2, "cafe": 1, "bar": 1, "shop": 1}
    types = {r["geohash"]: r["types"] for r in replies.extract_poi_types(_replies(spark)).collect()}
    assert types["g1"] == ["shop"]


def test_status_counts_as_its_integer_value(spark):
    from adlens.operators.replies import filter_valid_responses

    status = {"true": False, "4294967296": True, '"4294967296"': True, "0": False, '"0"': False, '"x"': False, "1": True, "null": False}
    rows = [(s, None, '{"status": %s, "regeocode": {"a": 1}}' % s) for s in status]
    replies = spark.createDataFrame(rows, "geohash string, fetched_at timestamp, body string")
    kept = {r["geohash"] for r in filter_valid_responses(replies).collect()}
    assert kept == {s for s, valid in status.items() if valid}
