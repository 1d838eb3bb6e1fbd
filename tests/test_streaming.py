"""Streams: results equal the batch jobs, and restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import replies, reports
from adlens.operators.profiles import row_tags_export
from adlens.plans import jobs
from adlens.sources.lookups import load_app_dictionary, load_stopwords
from adlens.sources.tables import read_log, read_table
from adlens.streaming import jobs as streams
from tests.compare import diff
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _parts(df, n=3):
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % n)
    return [keyed.where(F.col("_part") == i).drop("_part") for i in range(n)]


def _same(a, b):
    only_a, only_b = diff(a.collect(), b.collect(), a.columns)
    assert not only_a and not only_b, (list(only_a.items())[:2], list(only_b.items())[:2])


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_report_survives_restart(spark, tmp_folder, folder):
    log = read_log(spark, data_dir(folder))
    src, ckpt, out = (os.path.join(tmp_folder, x) for x in ("src", "ckpt", "out"))
    first, second, third = _parts(log)
    first.write.parquet(src)
    streams.start_location_report(spark, src, ckpt, out, max_files_per_trigger=2)
    second.write.mode("append").parquet(src)
    third.write.mode("append").parquet(src)
    streams.start_location_report(spark, src, ckpt, out)
    streams.start_location_report(spark, src, ckpt, out)
    _same(streams.read_location_report(spark, out), reports.location_report(log))


@pytest.mark.parametrize("folder", FOLDERS)
def test_poi_type_counts_survive_restart(spark, tmp_folder, folder):
    rep = read_table(spark, data_dir(folder), "geo_replies")
    src, ckpt, out = (os.path.join(tmp_folder, x) for x in ("src", "ckpt", "out"))
    first, second, third = _parts(rep)
    first.write.parquet(src)
    streams.start_poi_type_counts(spark, src, ckpt, out)
    second.union(third).write.mode("append").parquet(src)
    streams.start_poi_type_counts(spark, src, ckpt, out)
    _same(streams.read_poi_type_counts(spark, out), replies.poi_type_counts(rep))


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_tags_export_writes_each_row_once(spark, tmp_folder, folder):
    base = data_dir(folder)
    log = read_log(spark, base)
    lookups = (
        load_app_dictionary(read_table(spark, base, "app_dict_lines")),
        load_stopwords(read_table(spark, base, "stop_words")),
        read_table(spark, base, "geo_cache"),
    )
    src, ckpt, out = (os.path.join(tmp_folder, x) for x in ("src", "ckpt", "out"))
    first, second, third = _parts(log)
    first.union(second).write.parquet(src)
    streams.start_row_tags_export(spark, src, ckpt, out, *lookups)
    third.write.mode("append").parquet(src)
    streams.start_row_tags_export(spark, src, ckpt, out, *lookups)
    streams.start_row_tags_export(spark, src, ckpt, out, *lookups)
    _same(streams.read_row_tags_export(spark, out), row_tags_export(log, *lookups))


def test_output_without_a_finished_batch_is_an_error(spark, tmp_folder):
    with pytest.raises(FileNotFoundError):
        streams.read_location_report(spark, os.path.join(tmp_folder, "none"))


def test_half_written_newest_batch_is_passed_over(spark, tmp_folder):
    log = read_log(spark, data_dir("sf0.001"))
    src, ckpt, out = (os.path.join(tmp_folder, x) for x in ("src", "ckpt", "out"))
    log.write.parquet(src)
    streams.start_location_report(spark, src, ckpt, out)
    os.makedirs(os.path.join(out, f"batch={99:020d}"))
    _same(streams.read_location_report(spark, out), reports.location_report(log))


def test_stream_jobs_read_tables_stored_as_folders(spark, tmp_folder):
    log = read_log(spark, data_dir("sf0.001"))
    log.repartition(3).write.parquet(os.path.join(tmp_folder, "adlog.parquet"))
    _same(jobs.stream_location_report_job(spark, tmp_folder), reports.location_report(log))
    _same(jobs.stream_location_report_job(spark, data_dir("sf0.001")), reports.location_report(log))


def test_hours_close_once_and_late_rows_are_kept_apart(spark, tmp_folder):
    log = read_log(spark, data_dir("odd"))
    src, ckpt, out = (os.path.join(tmp_folder, x) for x in ("src", "ckpt", "out"))
    first, second, third = _parts(log.where("requestdate < '2026-03-09' or requestdate > '2026-04'"))
    for part in (first, second, log.where("requestdate >= '2026-03-09' and requestdate <= '2026-04'"), third):
        part.coalesce(1).write.mode("append").parquet(src)
        streams.start_hourly_delivery(spark, src, ckpt, out)
    # Without new files, a restart changes nothing.
    streams.start_hourly_delivery(spark, src, ckpt, out)
    with_base = os.path.join(tmp_folder, "whole")
    log.write.parquet(os.path.join(with_base, "adlog.parquet"))
    _same(streams.read_hourly_delivery(spark, out), jobs.stream_hourly_delivery_job(spark, with_base))
    closed, late = (spark.read.parquet(os.path.join(out, name)) for name in ("closed", "late"))
    assert closed.count() == closed.select("hour").distinct().count() > 0
    assert late.count() > 0 and late.where("hour = ''").isEmpty()
