"""Scans of the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_SCHEMA
from adlens.session import scratch_folder

TABLE_NAMES = (
    "adlog",
    "adlog_lines",
    "app_dict_lines",
    "app_store",
    "stop_words",
    "geo_replies",
    "geo_cache",
    "graph_nodes",
    "graph_edges",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_log_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a typed ad log, forcing the fixed log schema so columns line up by name."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_log_parquet(spark, table_path(base_dir, "adlog"))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder on shared storage and scan it.

    Cuts the lineage (a lost executor costs no recomputation), computes the
    rows once however often they are read, and gives the planner the table's
    real size: small tables are broadcast, and adaptive execution can split a
    skewed key of the other side of a join, which it does not do when this side
    is still an aggregate.
    """
    return _written(df, scratch_folder(df.sparkSession, name))


def materialise_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`materialise`, but dealt out by ``key``: joins on it do not shuffle these rows again.

    Spark keeps that layout only for tables with a name, so the folder has one while it is opened.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}-{uuid.uuid4().hex}".replace("-", "_")
    with _spent_shuffles_deleted(spark):
        df.repartition(parts, key).write.bucketBy(parts, key).option("path", scratch_folder(spark, name)).saveAsTable(table, format="parquet")
    rows = spark.table(table).select("*")
    spark.sql(f"DROP TABLE {table}")
    return rows


CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_before: list[str] = []  # the setting before the first of the writes that run now, once per write


@contextmanager
def _spent_shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete a query's shuffle files when it ends, not when the driver next collects garbage."""
    with _lock:
        _before.append(_before[0] if _before else spark.conf.get(CLEANUP_CONF, "false"))
        spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            before = _before.pop()
            if not _before:
                spark.conf.set(CLEANUP_CONF, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _spent_shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one operation, like those of :func:`materialise`, deleted when it ends.

    Whatever leaves the ``with`` block must have been written out before.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = scratch_folder(spark, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return _written(df, f"{self.folder}/{name}-{uuid.uuid4().hex}")

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
