"""Sinks read back exactly what they wrote, including awkward text."""

import os

from adlens.operators.reports import location_counts
from adlens.sources import sinks
from adlens.sources.lookups import load_app_dictionary, publish_app_dictionary
from tests.test_measures import log_rows

AWKWARD = ["", " ", "P\t", "C ", "漪湾省", "01", "a,b", 'q"uote', "x=y", "50%"]


def _counts(spark):
    rows = [(p, c) for p in AWKWARD for c in AWKWARD[:4]]
    return location_counts(log_rows(spark, rows + rows[:5], ["provincename", "cityname"]))


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_csv_round_trip(spark, tmp_folder):
    counts = _counts(spark)
    path = os.path.join(tmp_folder, "csv")
    sinks.write_report_csv(counts, path)
    assert _as_set(sinks.read_report_csv(spark, path, counts.schema)) == _as_set(counts)
    header = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "ct,provincename,cityname"


def test_partitioned_json_round_trip(spark, tmp_folder):
    counts = _counts(spark)
    path = os.path.join(tmp_folder, "parts")
    sinks.write_report_partitioned(counts, path, ["provincename", "cityname"])
    back = sinks.read_report_partitioned(spark, path, counts.schema)
    assert _as_set(back.select("ct", "provincename", "cityname")) == _as_set(counts)
    assert any(d.startswith("provincename=") for d in os.listdir(path))


def test_json_lines_round_trip(spark, tmp_folder):
    counts = _counts(spark)
    path = os.path.join(tmp_folder, "json")
    sinks.write_json_lines(counts, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert _as_set(sinks.read_json_lines(spark, path, counts.schema)) == _as_set(counts)


def test_dictionary_rules_and_idempotent_upsert(spark, tmp_folder):
    lines = spark.createDataFrame(
        [(1, "1\tReader\tnews\thost\tA1\tv1\t"), (2, "2\tOld\tx\th\tA2"), (3, "short\tline"),
         (4, ""), (5, "5\tNoId\tx\th\t\t\t"), (6, "6\tReader 2 \tx\th\tA1\t"), (7, "seq\tname\tcat\thost\tid")],
        "line_no bigint, value string",
    )
    d = {r["appid"]: r["appname"] for r in load_app_dictionary(lines).collect()}
    assert d == {"A1": "Reader 2 ", "A2": "Old", "id": "name"}
    store = spark.createDataFrame([("A2", "Older"), ("A9", "")], "appid string, appname string")
    once = publish_app_dictionary(store, load_app_dictionary(lines))
    path = os.path.join(tmp_folder, "store1")
    sinks.write_snapshot(once, path)
    first = sinks.read_snapshot(spark, path)
    twice = publish_app_dictionary(first, load_app_dictionary(lines))
    assert _as_set(twice) == _as_set(first)
    assert dict((r[0], r[1]) for r in _as_set(first)) == {"A1": "Reader 2 ", "A2": "Old", "A9": "", "id": "name"}


def test_json_sql_query_counts_every_non_blank_reply(spark):
    from pyspark.sql import functions as F

    from adlens.functions.replies import parse_reply
    from adlens.plans import jobs
    from adlens.sources.tables import read_table
    from tests.conftest import data_dir

    base = data_dir("odd")
    replies = read_table(spark, base, "geo_replies")
    non_blank = replies.where(F.trim("body") != "")
    unparsed = non_blank.where(parse_reply(F.col("body")).isNull()).count()
    rows = jobs.json_sql_query_job(spark, base).collect()
    assert sum(r["replies"] for r in rows) == non_blank.count()
    assert sum(r["unparsed"] for r in rows) == unparsed


def test_csv_report_keeps_line_breaks_in_keys(spark, tmp_folder):
    import os

    from adlens.sources import sinks

    rows = [("a\nb", 1), ("c\r\nd", 2), ("e\rf", 3), ('q"\\', 4), ("", 5)]
    report = spark.createDataFrame(rows, "name string, n long")
    path = os.path.join(tmp_folder, "report")
    sinks.write_report_csv(report, path)
    assert sorted(map(tuple, sinks.read_report_csv(spark, path, report.schema).collect())) == sorted(rows)


def test_current_snapshot_is_the_one_recorded_last(spark, tmp_folder):
    import os

    from adlens.sources import sinks

    for n in (3, 5):
        sinks.write_snapshot(spark.range(n), os.path.join(tmp_folder, f"s{n}"))
        sinks.record_current(spark, os.path.join(tmp_folder, "current"), os.path.join(tmp_folder, f"s{n}"))
    assert sinks.current_snapshot(spark, os.path.join(tmp_folder, "current")).count() == 5
