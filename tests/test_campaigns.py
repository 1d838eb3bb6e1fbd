"""Visits, campaigns, profile updates and the click model: laws and cases that the reference SQL does not cover."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from adlens.operators import campaigns, click_model, identity, profiles, visits
from adlens.plans import jobs
from adlens.schema import LOG_SCHEMA
from adlens.sources.tables import materialise, read_log, read_table
from adlens.sources.ingest import ingest_ad_log
from tests.conftest import data_dir


def log_of(spark, rows):
    """Log rows with the given columns; all others are NULL."""
    names = [f.name for f in LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


def event(session, uuid, time, mode, **more):
    return dict(sessionid=session, uuid=uuid, requestdate=time, requestmode=mode, iseffective=1, **more)


def test_clicks_take_the_last_impression_also_across_hours(spark):
    rows = [
        event("a", "i2", "2026-03-01 10:00:00", 2), event("a", "i1", "2026-03-01 10:00:00", 2),
        event("a", "c1", "2026-03-01 10:00:00", 3), event("a", "c2", "2026-03-02 00:00:00", 3),
        event("a", "c3", "2026-03-01 09:59:59", 3), event("a", "i3", "2026-03-02 00:00:01", 2),
        event("a", None, "2026-02-30 10:00:00", 3), event("b", "c4", "2026-03-01 11:00:00", 3),
        event("a", "i0", "soon", 2), event("a", "c1", "2026-03-01 10:00:00", 3),
    ]
    got = sorted(tuple(r) for r in visits.match_clicks_to_impressions(log_of(spark, rows)).fillna("-").fillna(-1).collect())
    assert got == sorted([
        ("a", "c1", "i1", 0), ("a", "c1", "i1", 0), ("a", "c2", "i1", 50_400), ("a", "c3", "-", -1),
        ("a", "", "-", -1), ("b", "c4", "-", -1),
    ])


def test_a_visit_goes_on_after_exactly_the_idle_time(spark):
    times = ["2026-03-01 23:45:00", "2026-03-02 00:15:00", "2026-03-02 00:45:01", "2026-03-02 00:45:01", "never"]
    rows = [event("s", str(i), t, 3 if i == 1 else 1, imei="7") for i, t in enumerate(times)]
    got = sorted(tuple(r) for r in visits.device_sessions(log_of(spark, rows)).collect())
    assert got == [("IM:7", times[0], times[1], 2, 1), ("IM:7", times[2], times[2], 2, 0)]


def test_last_payments_add_up_to_the_total(spark):
    log = read_log(spark, data_dir("sf0.01"))
    rows = campaigns.advertiser_pacing(log).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r["day"] == "", r["day"])):
        last[r["advertisersid"]] = r["payment_to_date"]
    total = jobs.report_totals_job(spark, data_dir("sf0.01")).where("rules = 'funnel'").first()["ad_payment"]
    assert math.isclose(sum(last.values()), total, rel_tol=1e-9)


def test_segments_with_empty_and_repeated_lists(spark):
    components = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")], "id string, component string")
    weights = spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", "x", 5)], "id string, tag string, weight long")

    def ids(**lists):
        return sorted(r["id"] for r in campaigns.select_segment(weights, components, **lists).collect())

    assert ids() == ["a", "b", "c", "d"]
    assert ids(required=["x", "x"]) == ["a", "b", "c"]
    assert ids(required=["y", "x"]) == ["a", "b"]
    assert ids(excluded=["y", "y"]) == ["c", "d"]
    assert ids(required=["x"], excluded=["y"]) == ["c"]
    assert ids(required=["X"]) == ids(required=["x"], excluded=["x"]) == []


def test_a_placeholder_id_shows_many_values(spark):
    rows = [dict(imei="0", mac=f"m{i % 40}", idfa=" " if i % 2 else "f") for i in range(200)] + [dict(imei="9")]
    got = {r["id"]: (r["n_rows"], r["n_values"]) for r in identity.device_id_conflicts(log_of(spark, rows)).collect()}
    assert got["IM:0"] == (200, 40) and got["ID:f"] == (100, 20) and got["MC:m1"] == (5, 1) and got["IM:9"] == (1, 0)


def test_profile_updates_equal_a_rebuild_in_any_order(spark):
    base = data_dir("odd")
    log = read_log(spark, base)
    dictionary, stopwords, cache = jobs._lookups(spark, base)
    dictionary, stopwords = materialise(dictionary, "dictionary"), materialise(stopwords, "stopwords")
    delivery = materialise(ingest_ad_log(read_table(spark, base, "adlog_lines")), "delivery")
    # A made-up row that joins a device of the log with one of the delivery.
    first, last = ({r["imei"] for r in t.where("imei rlike '[1-9]'").select("imei").collect()} for t in (log, delivery))
    bridge = log_of(spark, [dict(imei=min(first), imeimd5="bridge"), dict(imei=max(last - first), imeimd5="bridge")])
    batches = [delivery.where("crc32(cast(sessionid as binary)) % 2 = 0"), bridge, delivery.where("crc32(cast(sessionid as binary)) % 2 = 1")]

    def rows(table):
        return sorted(map(tuple, table.collect()))

    rebuilt = [rows(t.select(sorted(t.columns))) for t in profiles.person_tables(
        log.unionByName(delivery).unionByName(bridge), dictionary, stopwords, cache)]
    stored = [materialise(t, "stored") for t in profiles.person_tables(log, dictionary, stopwords, cache)]
    for order in ([0, 1, 2], [2, 1, 0]):
        tables = stored
        for i in order:
            tables = [materialise(t, "updated") for t in profiles.update_persons(*tables, batches[i], dictionary, stopwords, cache)]
        assert [rows(t.select(sorted(t.columns))) for t in tables] == rebuilt


def test_tags_of_persons_are_the_sums_over_their_ids(spark):
    base = data_dir("odd")
    log, lookups = read_log(spark, base), jobs._lookups(spark, base)
    components = identity.identity_components(log)
    summed = profiles.component_tag_weights(profiles.identity_vertices(log, *lookups), components)
    direct = profiles.person_tag_weights(log, components, *lookups)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, summed.collect())) != []


def test_price_quantiles_stay_within_the_rank_error(spark):
    log = read_log(spark, data_dir("sf0.1"))
    bids = log.where("iseffective = 1 and isbilling = 1 and isbid = 1").select(
        F.coalesce("provincename", F.lit("")), F.coalesce("cityname", F.lit("")), F.coalesce("bidprice", F.lit(0.0)))
    prices = defaultdict(list)
    for province, city, price in bids.collect():
        for key in ((province, city), (province, None), (None, None)):
            prices[key].append(price)
    got = campaigns.bid_price_quantiles(materialise(campaigns.daily_bid_prices(log), "prices")).collect()
    assert {(r["provincename"], r["cityname"]): r["n_bids"] for r in got} == {k: len(v) for k, v in prices.items()}
    for r in got:
        group = prices[r["provincename"], r["cityname"]]
        for name, q in campaigns.PRICE_QUANTILES.items():
            below, upto = (sum(p < r[name] for p in group), sum(p <= r[name] for p in group))
            assert below / len(group) <= q + 0.02 and upto / len(group) >= q - 0.02


def test_click_model_is_as_good_as_single_columns(spark, tmp_folder):
    impressions = materialise(click_model.labelled_impressions(read_log(spark, data_dir("sf0.1"))), "impressions")
    path = os.path.join(tmp_folder, "model")
    click_model.train_click_model(impressions).write().save(path)
    scored = click_model.score_impressions(PipelineModel.load(path), impressions).where("holdout").collect()

    def loss(pairs):
        return -sum(math.log(p if clicked else 1 - p) for clicked, p in pairs) / len(pairs)

    assert len(scored) >= 2000 and all(0 < r["click_prob"] < 1 for r in scored)
    rows = impressions.collect()
    for column in click_model.FEATURES:
        seen = defaultdict(lambda: [1, 2])
        for r in rows:
            if not r["holdout"]:
                seen[r[column]][0] += r["clicked"]
                seen[r[column]][1] += 1
        rule = [(r["clicked"], seen[r[column]][0] / seen[r[column]][1]) for r in rows if r["holdout"]]
        assert loss([(r["clicked"], r["click_prob"]) for r in scored]) <= 1.02 * loss(rule)


@pytest.mark.parametrize("clicks", [False, True])
def test_click_model_with_one_outcome(spark, clicks):
    rows = [event(f"s{i}", "u", "x", 2) for i in range(30)] + [event(f"s{i}", "u", "x", 3) for i in range(30) if clicks]
    impressions = click_model.labelled_impressions(log_of(spark, rows))
    scored = click_model.score_impressions(click_model.train_click_model(impressions), impressions).collect()
    assert len(scored) == 30 and all(0 < r["click_prob"] < 1 and (r["click_prob"] > 0.5) == clicks for r in scored)
