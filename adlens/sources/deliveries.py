"""A log stored by day, to which deliveries of raw lines are added exactly once.

Every load writes its rows into folders of its own, ``day=.../load=...``, so days without
new rows aren't touched and nothing is ever replaced.  The load counts once it is entered
in the table of loads, after all its rows are written.  What a load that broke off has left
behind is never read, and its delivery can simply be loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.times import log_day
from adlens.schema import LOG_SCHEMA
from adlens.sources.ingest import ingest_ad_log, ingest_rejected_lines

DAILY_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField(name, T.StringType()) for name in ("day", "load")])
REJECTED_SCHEMA = "value string, n_fields int, load string"


def _write_days(log: DataFrame, folder: str, load: str) -> None:
    """Few files a day: rows are brought together by day, and Spark splits a day that is large."""
    rows = log.withColumn("day", log_day()).withColumn("load", F.lit(load))
    rows.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day", "load").parquet(f"{folder}/log")


def _enter(spark: SparkSession, folder: str, delivery: str, load: str) -> None:
    entry = spark.range(1).select(F.lit(delivery).alias("delivery"), F.lit(load).alias("load"))
    entry.write.mode("append").parquet(f"{folder}/loads")


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    """The load that counts for each delivery, also if two ran at the same time."""
    return spark.read.parquet(f"{folder}/loads").groupBy("delivery").agg(F.min("load").alias("load"))


def create_daily_log(log: DataFrame, folder: str, delivery: str = "") -> None:
    """Start a log in the new ``folder`` with the rows of ``log``, known as ``delivery``."""
    load = uuid.uuid4().hex
    _write_days(log, folder, load)
    _enter(log.sparkSession, folder, delivery, load)


def load_delivery(lines: DataFrame, folder: str, delivery: str) -> bool:
    """Add a delivery of raw ``lines`` to the log in ``folder``; False if it is there already.

    Lines that can't be read as log rows are kept apart, see :func:`read_rejected`.
    """
    spark = lines.sparkSession
    if not _loads(spark, folder).where(F.col("delivery") == delivery).isEmpty():
        return False
    load = uuid.uuid4().hex
    _write_days(ingest_ad_log(lines), folder, load)
    rejected = ingest_rejected_lines(lines).withColumn("load", F.lit(load))
    rejected.write.mode("append").partitionBy("load").parquet(f"{folder}/rejected")
    _enter(spark, folder, delivery, load)
    return True


def read_daily_log(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the log with their ``day`` ('' without a valid date) and ``delivery``."""
    rows = spark.read.schema(DAILY_SCHEMA).parquet(f"{folder}/log")
    return rows.withColumn("day", F.coalesce("day", F.lit(""))).join(_loads(spark, folder), "load").drop("load")


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that were kept apart, with their number of fields and their ``delivery``."""
    rows = spark.read.schema(REJECTED_SCHEMA).parquet(f"{folder}/rejected")
    return rows.join(_loads(spark, folder), "load").drop("load")


def rows_by_day(daily: DataFrame, delivery: str) -> DataFrame:
    """Per day, how many rows came with ``delivery`` (``new_rows``) and how many with all others (``stored_rows``)."""
    is_new = F.col("delivery") == delivery
    return daily.groupBy("day").agg(F.count_if(~is_new).alias("stored_rows"), F.count_if(is_new).alias("new_rows"))
