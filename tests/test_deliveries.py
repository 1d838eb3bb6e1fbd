"""Deliveries added to the log by day, and forecasts of requests."""

import os
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from adlens.operators import forecasts
from adlens.plans import jobs
from adlens.schema import LOG_SCHEMA
from adlens.sources import deliveries
from adlens.sources.ingest import ingest_ad_log, ingest_rejected_lines
from adlens.sources.tables import materialise, read_log, read_table
from tests.conftest import data_dir


def day_of(value):
    try:
        return str(date.fromisoformat(value[:10])) if len(value) == 19 else ""
    except (TypeError, ValueError):
        return ""


def folders(path):
    return {os.path.relpath(os.path.join(at, f), path) for at, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_rows_of_a_delivery_are_counted_by_day(spark):
    base = data_dir("sf0.001")
    got = {r["day"]: (r["stored_rows"], r["new_rows"]) for r in jobs.load_log_delivery_job(spark, base).collect()}
    stored, new = (
        Counter(day_of(r[0]) for r in log.select("requestdate").collect())
        for log in (read_log(spark, base), ingest_ad_log(read_table(spark, base, "adlog_lines")))
    )
    assert got == {day: (stored[day], new[day]) for day in stored | new}


def test_deliveries_load_once_in_any_order_and_after_a_broken_load(spark, tmp_folder):
    lines = read_table(spark, data_dir("sf0.001"), "adlog_lines")
    halves = {"a": lines.where("length(value) % 2 = 0"), "b": lines.where("length(value) % 2 = 1")}
    empty = spark.createDataFrame([], LOG_SCHEMA)
    contents = []
    for i, order in enumerate(("ab", "ba")):
        folder = f"{tmp_folder}/{i}"
        deliveries.create_daily_log(empty, folder)
        # What a load leaves behind that broke off before it was entered.
        deliveries._write_days(ingest_ad_log(halves["a"]), folder, "broken")
        assert all(deliveries.load_delivery(halves[name], folder, name) for name in order)
        before = folders(folder)
        assert not deliveries.load_delivery(halves["a"], folder, "a")
        assert folders(folder) == before
        contents.append(Counter(map(tuple, deliveries.read_daily_log(spark, folder).collect())))
        rejected = deliveries.read_rejected(spark, folder).select("value", "n_fields").collect()
        assert Counter(map(tuple, rejected)) == Counter(map(tuple, ingest_rejected_lines(lines).collect()))
    assert contents[0] == contents[1]
    assert contents[0].total() == ingest_ad_log(lines).count()


def test_forecasts_follow_the_mean_and_the_weekday(spark):
    # Invented requests: 70 on Mondays and 7 on other days in one province, a late start in another.
    monday = date(2026, 1, 5)
    rows = [("x", (monday + timedelta(d) - date(1970, 1, 1)).days, 70 if d % 7 == 0 else 7) for d in range(70)]
    rows.append(("y", rows[-1][1], 7))
    daily = spark.createDataFrame(rows, "provincename string, day int, requests long")
    got = {(r["provincename"], r["day"]): (r["requests"], r["forecast"]) for r in forecasts.forecast_requests(daily).collect()}
    assert len(got) == 28
    weeks = 9
    average = (70 + 6 * 7) / 7
    for place, n in (("x", weeks), ("y", 0)):
        day = str(monday + timedelta(63))
        busy = (weeks * 70 / average + forecasts.AVERAGE_WEEKS) / (weeks + forecasts.AVERAGE_WEEKS)
        assert got[place, day] == (70 if n else 0, pytest.approx(average * busy if n else 0))
    assert got["y", str(monday + timedelta(69))] == (7, 0)
    assert got["x", str(monday + timedelta(70))][0] is None and got["y", str(monday + timedelta(70))][1] > 0
    assert forecasts.forecast_requests(daily.limit(0)).count() == 0


def test_forecasts_are_as_good_as_the_mean(spark):
    daily = materialise(forecasts.daily_requests(read_log(spark, data_dir("sf0.1"))), "requests")
    rows = daily.toPandas()
    last, first = rows["day"].max(), rows["day"].min()
    before = rows[rows["day"] <= last - 7].groupby("provincename")["requests"].sum()
    past = forecasts.forecast_requests(daily).where(F.col("requests").isNotNull()).toPandas()
    assert past["requests"].sum() == rows[rows["day"] > last - 7]["requests"].sum()
    mean = past["provincename"].map(before).fillna(0) / max(last - 7 - first + 1, 1)
    assert (past["forecast"] - past["requests"]).abs().sum() <= 1.05 * (mean - past["requests"]).abs().sum()
