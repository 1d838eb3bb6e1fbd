"""Tag strings of each family on small hand-built rows."""

from pyspark.sql import functions as F

from adlens.operators.tags import tag_custom, tag_rows
from tests.test_measures import log_rows


def _tags(spark, columns, rows, family, **lookups):
    extra = {"sessionid": None}
    log = log_rows(spark, [(i,) + tuple(r) for i, r in enumerate(rows)], ["uuid"] + columns, extra)
    log = log.withColumn("uuid", F.col("uuid").cast("string"))
    out = tag_rows(log, [F.col("uuid")], [family], **lookups).collect()
    by_row = {}
    for r in out:
        by_row.setdefault(r["uuid"], []).append(r["tag"])
        assert r["weight"] == 1 and r["family"] == family
    return [sorted(by_row.get(str(i), [])) for i in range(len(rows))]


def test_ad_slot(spark):
    got = _tags(spark, ["adspacetype", "adspacetypename"],
                [(3, "banner"), (123, "　"), (0, "banner"), (None, None), (12, "")], "adslot")
    assert got == [["LC03", "LCbanner"], ["LC123"], ["LCbanner"], [], ["LC12"]]


def test_app_uses_dictionary_only_for_empty_names(spark):
    dictionary = spark.createDataFrame([("A1", "Reader")], "appid string, appname string")
    got = _tags(spark, ["appid", "appname"],
                [("A1", ""), ("A9", ""), ("A1", " "), ("A1", "Mine"), ("A1", None)], "app",
                dictionary=dictionary)
    assert got == [["APPReader"], [], ["APP "], ["APPMine"], ["APPReader"]]


def test_app_from_store_uses_store_for_blank_names(spark):
    store = spark.createDataFrame([("A1", "Reader"), ("A2", "")], "appid string, appname string")
    got = _tags(spark, ["appid", "appname"],
                [("A1", " "), ("A2", ""), ("A9", "\t"), ("A1", "Mine")], "app_store", store=store)
    assert got == [["APPReader"], ["APP"], [], ["APPMine"]]


def test_channel_os_network_carrier(spark):
    assert _tags(spark, ["adplatformproviderid"], [(0,), (-4,), (None,)], "channel") == [
        ["CN0"], ["CN-4"], ["CN0"]]
    assert _tags(spark, ["client"], [(1,), (2,), (3,), (9,), (None,)], "os") == [
        ["1 android D00010001"], ["2 ios D00010002"], ["3 WinPhoneD00010003"],
        ["_ 其他D00010009"], ["_ 其他D00010000"]]
    assert _tags(spark, ["networkmannername", "networkmannerid"], [("4G", 2), (None, None)], "network") == [
        ["4GD00020002"], ["D00020000"]]
    assert _tags(spark, ["ispname"], [("", ), (None,), ("X ",)], "carrier") == [[""], [""], ["X "]]


def test_keywords(spark):
    stop = spark.createDataFrame([("the",)], "word string")
    words = "ab|abc|abc|abcdefgh|abcdefghi|the|The| news |漪湾省|a😀b|"
    got = _tags(spark, ["keywords"], [(words,), (None,)], "keyword", stopwords=stop)
    assert got == [sorted(["Kabc", "Kabc", "Kabcdefgh", "KThe", "K news ", "K漪湾省", "Ka😀b"]), []]


def test_location(spark):
    got = _tags(spark, ["provincename", "cityname"],
                [("P1", " "), ("P\t", "C "), (None, "　")], "location")
    assert got == [["ZPP1"], ["ZCC ", "ZPP\t"], []]


def test_business_areas(spark):
    cache = spark.createDataFrame(
        [("wx4ew8q6", ["North", None, "North"]), ("t8ecj4hu", []), ("z1850n2h", None)],
        "geohash string, areas array<string>",
    )
    rows = [("116.310003", "39.991957"), ("73", "3"), ("135", "54"), ("n/a", "39.99"),
            (" 116.310003 ", "39.991957"), ("200", "39.9")]
    got = _tags(spark, ["long", "lat"], rows, "area", cache=cache)
    assert got == [["North", "North"], [], [], [], ["North", "North"], []]


def test_custom_rule(spark):
    log = log_rows(spark, [("a", 2), ("b", 0)], ["uuid", "adspacetype"])
    rule = F.when(F.col("adspacetype") > 0, F.array(
        F.struct(F.lit("big").alias("tag"), F.lit(3).cast("long").alias("weight"))))
    out = tag_custom(log, [F.col("uuid")], "size", rule).collect()
    assert [(r["uuid"], r["family"], r["tag"], r["weight"]) for r in out] == [("a", "size", "big", 3)]


def test_stop_words_are_removed_exactly(spark):
    stops = spark.createDataFrame([("the",), ("news",), ("The ",)], "word string")
    rows = [("the|The|news|abc|abc| news |xy|新闻新闻新",), ("",), (None,), ("news|sport",)]
    got = _tags(spark, ["keywords"], rows, "keyword", stopwords=stops)
    assert got == [["K news ", "KThe", "Kabc", "Kabc", "K新闻新闻新"], [], [], ["Ksport"]]


def test_row_export_keeps_every_tag_with_its_row(spark):
    """Also on a shuffled log, and for rows that emit no tag."""
    from adlens.operators import profiles

    stops = spark.createDataFrame([("news",)], "word string")
    log = log_rows(spark, [(f"IM{i}", f"news|word{i}") for i in range(300)] + [("IMa", "news"), ("IMb", None)],
                   ["imei", "keywords"], {"sessionid": None, "uuid": None})
    out = profiles.row_tags_export(log.repartition(7), None, stops, None, families=("keyword",))
    expected = {f"IM:IM{i}": {f"Kword{i}": 1} for i in range(300)} | {"IM:IMa": {}, "IM:IMb": {}}
    assert {r["user_id"]: r["tags"] for r in out.collect()} == expected


def test_custom_rule_job_matches_brute_force(spark):
    import math
    from collections import Counter

    from adlens.plans import jobs
    from adlens.sources.tables import read_log
    from tests.conftest import data_dir

    base = data_dir("odd")
    got = Counter(
        (r["sessionid"], r["uuid"], r["family"], r["tag"], r["weight"])
        for r in jobs.tag_custom_job(spark, base).collect()
    )
    expected = Counter()
    for r in read_log(spark, base).select("sessionid", "uuid", "bidprice", "keywords").collect():
        price = r["bidprice"] or 0.0
        if price > 0:
            words = [w for w in (r["keywords"] or "").split("|") if w != ""]
            tag = "PB" + str(math.floor(price / 1000))
            expected[(r["sessionid"] or "", r["uuid"] or "", "price_band", tag, len(words) + 1)] += 1
    assert got == expected
