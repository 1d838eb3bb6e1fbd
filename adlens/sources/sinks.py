"""Writers for reports, tag exports and table snapshots, with exact read-back.

Outputs are written in parallel by default.  Tables that are later read by
other jobs (the app-name store, the geo cache, profiles) are written as new
snapshots into fresh folders: a job never overwrites the folder it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep leading and trailing whitespace of text exactly.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _restore_empty_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text formats cannot tell '' from NULL; the written reports never hold NULL."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_report_csv(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV with a header: key columns, then the measures in order."""
    out = report.coalesce(1) if single_file else report
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written report back; keys may hold line breaks, so each file is read by one task."""
    raw = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").csv(path)
    return _restore_empty_text(raw, schema)


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines (one object per row)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_report_partitioned(report: DataFrame, path: str, by: list[str]) -> None:
    """Write JSON in one folder per value of each column in ``by``, nested in that order.

    Rows are first clustered by the partition columns so each folder is
    written by one task instead of one small file per task.
    """
    report.repartition(*by).write.mode("errorifexists").partitionBy(*by).json(path)


def read_report_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read partitioned JSON back with the given types.

    Folder names are not type-inferred (digit-only names stay text), and the
    folder Spark uses for '' reads back as NULL, which is turned into '' again.
    """
    raw = spark.read.schema(schema).option("basePath", path).json(path)
    return _restore_empty_text(raw, schema)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a Parquet snapshot (Snappy) into a new folder; fails if it exists."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def record_current(spark: SparkSession, register: str, path: str) -> None:
    """Record ``path`` as the current snapshot in the table at ``register``, once it is whole."""
    entry = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(path).alias("path"))
    entry.write.mode("append").parquet(register)


def current_snapshot(spark: SparkSession, register: str) -> DataFrame:
    """The snapshot recorded last in the table at ``register``."""
    return read_snapshot(spark, spark.read.parquet(register).orderBy(F.desc("published_at")).first()["path"])


def write_log_parquet(log: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the typed log as Snappy Parquet; one file only on request."""
    write_snapshot(log.coalesce(1) if single_file else log, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a report to a relational table through Spark's JDBC writer."""
    report.write.mode("append").jdbc(url, table, properties=properties or {})


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole relational table in ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def query_json_inferred(spark: SparkSession, path: str, sql: str, view: str = "replies",
                        sampling_ratio: float = 1.0,
                        columns: dict[str, str] | None = None) -> DataFrame:
    """Read JSON with an inferred schema, expose it as view ``view`` and run ``sql`` on it.

    Lines that do not parse are kept, with their text in ``_corrupt_record``.
    ``sampling_ratio`` below 1 infers the schema from a sample of the lines,
    which saves one full pass over large inputs.  ``columns`` (name -> type)
    adds columns the inferred schema may lack as NULL, so the SQL can name
    them whatever the data holds.
    """
    df = (
        spark.read.option("samplingRatio", str(sampling_ratio))
        .option("mode", "PERMISSIVE")
        .json(path)
    )
    for name, kind in (columns or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    df.createOrReplaceTempView(view)
    return spark.sql(sql)
