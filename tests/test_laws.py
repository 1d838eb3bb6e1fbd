"""Whole-table identities that tie the jobs to each other."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import measures as M
from adlens.operators.identity import is_identified
from adlens.plans import jobs
from adlens.sources.ingest import ingest_ad_log
from adlens.sources.tables import read_log, read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _sums(df):
    row = df.agg(*[F.sum(m).alias(m) for m in M.MEASURES]).first()
    return tuple(round(row[m], 6) for m in M.MEASURES)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_totals_reconcile(spark, folder):
    base = data_dir(folder)
    totals = {r["rules"]: tuple(round(r[m], 6) for m in M.MEASURES)
              for r in jobs.report_totals_job(spark, base).collect()}
    assert totals["funnel"] == _sums(jobs.location_report_job(spark, base))
    assert totals["exclusive"] == _sums(jobs.location_report_exclusive_job(spark, base))
    assert totals["counts"] == _sums(jobs.location_report_counts_job(spark, base))
    multi = jobs.multi_dimension_report_job(spark, base)
    dimensions = [r[0] for r in multi.select("dimension").distinct().collect()]
    assert sorted(dimensions) == ["carrier", "device_type", "location", "media", "network", "os"]
    for dim in dimensions:
        assert _sums(multi.where(F.col("dimension") == dim)) == totals["funnel"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_and_ingest_cover_their_input(spark, folder):
    base = data_dir(folder)
    n_log = read_log(spark, base).count()
    assert jobs.location_counts_job(spark, base).agg(F.sum("ct")).first()[0] == n_log
    lines = read_table(spark, base, "adlog_lines")
    kept = ingest_ad_log(lines).count()
    assert kept + jobs.ingest_rejected_lines_job(spark, base).count() == lines.count()
    assert jobs.ingest_ad_log_job(spark, base).count() == kept


@pytest.mark.parametrize("folder", FOLDERS)
def test_tag_all_is_the_union_of_its_families(spark, folder):
    base = data_dir(folder)
    parts = [jobs.tag_ad_slot_job, jobs.tag_app_job, jobs.tag_keywords_job, jobs.tag_os_job,
             jobs.tag_location_job, jobs.tag_business_areas_job]
    assert jobs.tag_all_job(spark, base).count() == sum(p(spark, base).count() for p in parts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_profiles_conserve_ids_and_weight(spark, folder):
    base = data_dir(folder)
    components = jobs.identity_components_job(spark, base)
    n_ids = components.count()
    sizes = jobs.component_size_distribution_job(spark, base)
    assert sizes.agg(F.sum(F.col("n_ids") * F.col("n_components"))).first()[0] == n_ids

    profiles = jobs.user_profiles_job(spark, base)
    assert profiles.agg(F.sum(F.size("ids"))).first()[0] == n_ids
    weight = profiles.select(F.explode("tags")).agg(F.sum("value")).first()[0]
    cache = jobs._refreshed_cache(spark, base)
    from adlens.operators.profiles import identified_tags

    dictionary, stopwords, _ = jobs._lookups(spark, base)
    emitted = identified_tags(read_log(spark, base), dictionary, stopwords, cache).count()
    assert weight == emitted
    identified = read_log(spark, base).where(is_identified()).count()
    assert jobs.row_tags_export_job(spark, base).count() == identified


def test_cache_refresh_is_idempotent(spark):
    from adlens.operators import geo

    base = data_dir("odd")
    log, cache, replies = jobs._log(spark, base), jobs._cache(spark, base), jobs._replies(spark, base)
    once = geo.refresh_geo_cache(log, cache, replies).checkpoint()
    twice = geo.refresh_geo_cache(log, once, replies)
    key = lambda r: (r["geohash"], tuple(r["areas"]) if r["areas"] is not None else None)
    assert sorted(map(key, twice.collect()), key=str) == sorted(map(key, once.collect()), key=str)
    assert once.count() == once.select("geohash").distinct().count()
