"""The nine measures under the three rule sets on a seven-row group."""

import pytest

from adlens.operators import reports
from adlens.schema import LOG_SCHEMA

COLUMNS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
           "winprice", "adpayment"]
ROWS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 3, 1, 1, 1, 1, 7, 2000.0, 3000.0),
    (2, 0, 1, 1, 0, 1, 1, 4000.0, 5000.0),
    (3, 0, 1, 1, 0, 1, 0, 500.0, 250.0),
    (2, 3, 0, 1, 1, 1, 7, 9000.0, 9000.0),
    (1, 4, 1, 1, 0, 1, 0, 1000.0, 1000.0),
]
EXPECTED = {
    "exclusive": (4, 0, 0, 1, 1, 1, 1, 1.5, 1.25),
    "counts": (4, 3, 1, 1, 1, 1, 3, 4.0, 4.0),
    "funnel": (4, 3, 1, 1, 1, 1, 2, 7.5, 9.25),
}


def log_rows(spark, rows, columns, extra=None):
    """A log DataFrame with the given columns filled and every other column NULL."""
    names = [f.name for f in LOG_SCHEMA.fields]
    full = []
    for r in rows:
        values = dict(zip(columns, r))
        values.update(extra or {})
        full.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(full, LOG_SCHEMA)


@pytest.mark.parametrize("rules", sorted(EXPECTED))
def test_rule_sets(spark, rules):
    log = log_rows(spark, ROWS, COLUMNS, {"provincename": "P", "cityname": "C"})
    row = reports.location_report(log, rules).collect()
    assert len(row) == 1
    assert tuple(row[0])[2:] == EXPECTED[rules]


def test_totals_match_reports_and_nulls_count_as_zero(spark):
    rows = ROWS + [(None, None, None, None, None, None, None, None, None)]
    log = log_rows(spark, rows, COLUMNS)
    totals = {r["rules"]: tuple(r)[1:] for r in reports.report_totals(log).collect()}
    assert totals == EXPECTED
    grouped = reports.location_report(log).collect()
    assert [(r["provincename"], r["cityname"]) for r in grouped] == [("", "")]


def test_labels_and_groups(spark):
    log = log_rows(spark, [(1, 1, 1), (2, 2, 2), (3, 3, 5), (9, None, 0), (1, 0, None)],
                   ["requestmode", "client", "devicetype"])
    os_groups = {r["os"]: r["raw_requests"] for r in reports.os_report(log).collect()}
    assert set(os_groups) == {"android", "ios", "wp", "其他"}
    dev = {r["device_type"] for r in reports.device_type_report(log).collect()}
    assert dev == {"手机", "平板", "其他"}


def test_media_names_resolve_and_merge(spark):
    dictionary = spark.createDataFrame([("A1", "Reader"), ("A2", "Other")], "appid string, appname string")
    log = log_rows(
        spark,
        [("A1", ""), ("A1", "Reader"), ("A2", " "), ("A3", ""), ("A3", None)],
        ["appid", "appname"],
        {"requestmode": 1, "processnode": 1},
    )
    got = {r["appname"]: r["raw_requests"] for r in reports.media_report(log, dictionary).collect()}
    assert got == {"Reader": 2, " ": 1, "unknown": 2}
    multi = reports.multi_dimension_report(log, dictionary).where("dimension = 'media'").collect()
    assert {r["key1"]: r["raw_requests"] for r in multi} == got
