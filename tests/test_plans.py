"""Plan shape: pruned scans, one shuffle per report, no Python in the plans."""

import contextlib
import io
import re

import pytest

from adlens.operators import reports
from adlens.plans import jobs
from adlens.sources.tables import read_log
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_reads_only_needed_columns_and_shuffles_once(spark):
    plan = plan_text(reports.location_report(read_log(spark, data_dir("sf0.01"))))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for col in ("provincename", "cityname", "requestmode", "winprice"):
        assert col in schema_line
    for col in ("sessionid", "keywords", "imei", "title"):
        assert col not in schema_line
    assert len(re.findall(r"[+-] Exchange \(\d+\)", plan)) == 1
    assert "HashAggregate" in plan


def test_multi_dimension_report_scans_log_once(spark):
    log = read_log(spark, data_dir("sf0.01"))
    dictionary = spark.createDataFrame([("A1", "x")], "appid string, appname string")
    plan = plan_text(reports.multi_dimension_report(log, dictionary))
    assert len(re.findall(r"Scan parquet\s+\(\d+\)", plan)) == 1
    assert "Expand" in plan


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["location_report", "media_report", "tag_all", "identity_vertices", "extract_poi_areas",
     "poi_type_counts", "unresolved_geo_cells", "resolve_app_name", "merge_tags_by_ids"],
)
def test_no_python_in_plans(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert not any(node in plan for node in PY_NODES)


def test_tagging_broadcasts_small_lookups(spark):
    df = jobs.tag_all_job(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
