"""Column functions on small hand-built values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from adlens.functions import decimal_or_zero, geohash, is_blank, java_double, java_int, utf16_length


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("", 0), ("x", 0), ("1.5", 0), ("2147483648", 0), (" 12", 0), ("12 ", 0),
     ("+5", 5), ("007", 7), ("-3", -3), ("2147483647", 2147483647), (None, 0)],
)
def test_java_int(spark, text, expected):
    assert _one(spark, java_int, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("", 0.0), ("x", 0.0), ("nan", 0.0), ("inf", 0.0), ("infinity", 0.0), ("1e3", 1000.0),
     ("1d", 1.0), ("2F", 2.0), (" 1.5 ", 1.5), ("\t12.5\n", 12.5), ("+1", 1.0), (".5", 0.5),
     ("Infinity", float("inf")), (None, 0.0)],
)
def test_java_double(spark, text, expected):
    assert _one(spark, java_double, text) == expected


def test_java_double_nan_spelled_exactly(spark):
    value = _one(spark, java_double, "NaN")
    assert value != value


@pytest.mark.parametrize(
    "text,expected",
    [("116.310003", 116.310003), (" 73 ", 73.0), ("1e2", 100.0), ("n/a", 0.0), ("", 0.0),
     (None, 0.0), ("12.5.1", 0.0), ("1d", 0.0), ("-.5", -0.5)],
)
def test_decimal_or_zero(spark, text, expected):
    assert _one(spark, decimal_or_zero, text) == expected


@pytest.mark.parametrize(
    "text,blank",
    # U+3000 is the ideographic space; U+00A0 a no-break space.
    [(None, True), ("", True), (" ", True), ("\t", True), ("　", True), ("  ", True),
     (" a ", False), ("0", False), ("　x", False)],
)
def test_is_blank(spark, text, blank):
    assert _one(spark, is_blank, text) is blank


@pytest.mark.parametrize("text,units", [("abc", 3), ("漪湾", 2), ("a😀", 3), ("", 0)])
def test_utf16_length(spark, text, units):
    assert _one(spark, utf16_length, text) == units


@pytest.mark.parametrize(
    "lon,lat,cell",
    [(116.310003, 39.991957, "wx4ew8q6"), (73.0, 3.0, "t8ecj4hu"), (135.0, 54.0, "z1850n2h"),
     (90.0, 45.0, "y0000000"), (180.0, 90.0, "zzzzzzzz"), (-180.0, -90.0, "00000000")],
)
def test_geohash_examples(spark, lon, lat, cell):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert df.select(geohash(F.col("lon"), F.col("lat")).alias("g")).first()["g"] == cell


def _bisect_geohash(lon, lat, precision):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        i = 0 if even else 1
        value = lon if even else lat
        mid = (lo[i] + hi[i]) / 2
        if value >= mid:
            bits.append(1)
            lo[i] = mid
        else:
            bits.append(0)
            hi[i] = mid
        even = not even
        if len(bits) == 5:
            out.append(alphabet[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_matches_bisection(spark):
    import random

    rng = random.Random(7)
    points = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(2000)]
    df = spark.createDataFrame(points, "lon double, lat double")
    for precision in (1, 5, 8, 11, 12):
        got = df.select(geohash(F.col("lon"), F.col("lat"), precision).alias("g")).collect()
        for (lon, lat), row in zip(points, got):
            assert row["g"] == _bisect_geohash(lon, lat, precision)
