"""Estimated counts stay within 5% of brute-force exact counts, over the same keys."""

import pytest
from pyspark.sql import functions as F

from adlens.functions.text import text
from adlens.operators.identity import is_identified, primary_user_id_col
from adlens.plans import jobs
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _within(estimates: dict, exact: dict, tolerance: float = 0.05) -> None:
    assert set(estimates) == set(exact)
    worst = max(abs(estimates[k] - exact[k]) / exact[k] for k in exact)
    assert worst <= tolerance, worst


@pytest.mark.parametrize("folder", FOLDERS)
def test_devices_by_city(spark, folder):
    base = data_dir(folder)
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_devices_by_city_job(spark, base).collect()}
    log = jobs._log(spark, base)
    exact = (
        log.where(is_identified())
        .select(text("provincename").alias("p"), text("cityname").alias("c"), primary_user_id_col().alias("u"))
        .distinct()
        .groupBy("p", "c")
        .count()
    )
    _within(est, {(r[0], r[1]): r[2] for r in exact.collect()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_audience_by_tag(spark, folder):
    base = data_dir(folder)
    est = {r["tag"]: r["profiles_est"] for r in jobs.approx_audience_size_by_tag_job(spark, base).collect()}
    profiles = jobs.user_profiles_job(spark, base)
    exact = profiles.select(F.explode(F.map_keys("tags")).alias("tag")).groupBy("tag").count()
    _within(est, {r[0]: r[1] for r in exact.collect()})
