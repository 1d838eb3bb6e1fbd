"""Continuous jobs over arriving log rows and geocoder replies.

Sources are folders of Parquet files read with ``readStream``; each new file
is picked up once.  Running totals live in Spark's checkpointed state store,
and outputs are written per micro-batch into a folder named after the batch
ID, overwritten if the batch is retried, so a restart from the same
checkpoint neither loses nor double-counts rows.

Rows count whenever they arrive, however late their own timestamps are.  Only
the hourly delivery closes its hours; it keeps later rows in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import text
from adlens.functions.times import log_day, log_seconds
from adlens.operators import measures as M
from adlens.operators.profiles import row_tags_export
from adlens.operators.replies import poi_type_tokens
from adlens.schema import LOG_SCHEMA

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_BATCH_COL = "batch"


def _batch_folder(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/{_BATCH_COL}={batch_id:020d}"


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, which may be one that only Spark reaches."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def _snapshot_writer(output_dir: str):
    """Writes each micro-batch's whole report and removes the one this run wrote before it."""
    previous: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(output_dir, batch_id)
        batch.write.mode("overwrite").parquet(folder)
        while previous:
            old = previous.pop()
            if old != folder:
                where, files = _file_system(batch.sparkSession, old)
                files.delete(where, True)
        previous.append(folder)

    return write


def _run(query, wait: bool):
    if wait:
        query.awaitTermination()
    return query


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_location_report(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          rules: str = "funnel",
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          wait: bool = True):
    """Keep running per-(province, city) partial measures; after each micro-batch
    the complete current report is written under ``output_dir``."""
    rows = read_stream(spark, source_dir, LOG_SCHEMA, max_files_per_trigger)
    partial = rows.select(
        text("provincename").alias("provincename"),
        text("cityname").alias("cityname"),
        *M.measure_input_columns(),
    ).groupBy("provincename", "cityname").agg(*M.partial_aggregates(rules))
    writer = (
        partial.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def _complete_batches(spark: SparkSession, output_dir: str) -> list[str]:
    """Folders of the finished micro-batches, oldest first, found by listing names only."""
    where, files = _file_system(spark, output_dir)
    folders = [f.getPath().toString() for f in files.listStatus(where)] if files.exists(where) else []
    done = [
        f for f in sorted(folders)
        if f"/{_BATCH_COL}=" in f and files.exists(_file_system(spark, f"{f}/_SUCCESS")[0])
    ]
    if not done:
        raise FileNotFoundError(f"no finished micro-batch in {output_dir}")
    return done


def _latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(_complete_batches(spark, output_dir)[-1])


def read_location_report(spark: SparkSession, output_dir: str, rules: str = "funnel") -> DataFrame:
    """The report as of the latest finished micro-batch; an error if there is none."""
    return _latest_snapshot(spark, output_dir).select("provincename", "cityname", *M.finalize(rules))


def start_poi_type_counts(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, wait: bool = True):
    """Keep running counts per category token of arriving replies."""
    replies = read_stream(spark, source_dir, REPLY_SCHEMA, max_files_per_trigger)
    counts = poi_type_tokens(replies).groupBy("poi_type").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def read_poi_type_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return _latest_snapshot(spark, output_dir).select("poi_type", "n")


def start_row_tags_export(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          dictionary: DataFrame, stopwords: DataFrame, cache: DataFrame,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, wait: bool = True):
    """Export each arriving identified row once, as JSON Lines per micro-batch.

    The lookups are static tables joined to every micro-batch.  A batch that
    is retried overwrites its own folder, so each row is written exactly once.
    """
    rows = read_stream(spark, source_dir, LOG_SCHEMA, max_files_per_trigger)

    def export(batch: DataFrame, batch_id: int) -> None:
        out = row_tags_export(batch, dictionary, stopwords, cache)
        out.write.mode("overwrite").json(_batch_folder(output_dir, batch_id))

    writer = rows.writeStream.foreachBatch(export).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


ROW_TAGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("sessionid", T.StringType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.LongType())),
    ]
)


def read_row_tags_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows exported so far, by every finished micro-batch; an error if there is none."""
    return spark.read.schema(ROW_TAGS_SCHEMA).json(_complete_batches(spark, output_dir))


# ---------------------------------------------------------------- hourly delivery

_HOURLY = ("impressions", "clicks", "ad_payment")
_HOUR_ROWS = "hour string, ends long, latest long, n_rows long, impressions long, clicks long, ad_payment double"


def _hourly_rows(log: DataFrame) -> DataFrame:
    """Log rows with their ``hour`` ('' without a readable time), when it ``ends`` and their own time."""
    return log.select(
        F.when(log_day() != "", F.substring("requestdate", 1, 13)).otherwise("").alias("hour"),
        ((F.floor(log_seconds() / 3600) + 1) * 3600).alias("ends"),
        log_seconds().alias("latest"), text("sessionid").alias("sessionid"), text("uuid").alias("uuid"), "requestdate",
        *M.measure_input_columns(),
    )


def _hourly_totals(rows: DataFrame) -> DataFrame:
    wanted = dict(zip([m.name for m in M.measures()], M.partial_aggregates()))
    return rows.groupBy("hour", "ends").agg(
        F.max("latest").alias("latest"), F.count("*").alias("n_rows"), *[wanted[name] for name in _HOURLY]
    )


def _hourly_writer(output_dir: str, lateness_hours: int):
    """Writes three tables per micro-batch: late rows, hours in progress, and hours that closed with it.

    Each batch starts from the hours that the batch before it left open, so its work and what
    it reads do not grow with the stream.  The row without an hour always stays open and
    carries the latest time seen.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows, opened, clock = _hourly_rows(batch), spark.createDataFrame([], _HOUR_ROWS), None
        if batch_id:
            totals = spark.read.schema(_HOUR_ROWS).parquet(_batch_folder(f"{output_dir}/totals", batch_id - 1))
            clock = totals.agg(F.max("latest")).first()[0]
            opened = totals.where(~_closed(clock, lateness_hours))
        late = _closed(clock, lateness_hours)
        rows.where(late).write.mode("overwrite").parquet(_batch_folder(f"{output_dir}/late", batch_id))
        seen = spark.createDataFrame([("", None, clock, 0, 0, 0, 0.0)], _HOUR_ROWS)
        merged = _hourly_totals(rows.where(~late)).unionByName(opened).unionByName(seen).groupBy("hour", "ends").agg(
            F.max("latest").alias("latest"), *[F.sum(name).alias(name) for name in ("n_rows", *_HOURLY)]
        )
        folder = _batch_folder(f"{output_dir}/totals", batch_id)
        merged.write.mode("overwrite").parquet(folder)
        totals = spark.read.schema(_HOUR_ROWS).parquet(folder)
        done = totals.where(_closed(totals.agg(F.max("latest")).first()[0], lateness_hours))
        done.write.mode("overwrite").parquet(_batch_folder(f"{output_dir}/closed", batch_id))

    return write


def _closed(clock: int | None, lateness_hours: int):
    """Whether an hour ended more than the allowed lateness before the latest time seen; never NULL."""
    return F.coalesce(F.col("ends") + lateness_hours * 3600 < F.lit(clock).cast("long"), F.lit(False))


def start_hourly_delivery(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                          lateness_hours: int = 6, max_files_per_trigger: int | None = None,
                          available_now: bool = True, wait: bool = True):
    """Publish each hour's delivery under ``<output_dir>/closed`` once rows arrive that are dated more
    than ``lateness_hours`` after its end.  Later rows of that hour go to ``<output_dir>/late``."""
    writer = (
        read_stream(spark, source_dir, LOG_SCHEMA, max_files_per_trigger).writeStream
        .foreachBatch(_hourly_writer(output_dir.rstrip("/"), lateness_hours))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def read_hourly_delivery(spark: SparkSession, output_dir: str, lateness_hours: int = 6) -> DataFrame:
    """Delivery per hour over everything that arrived: closed and open hours, late and undated rows."""
    finished = _complete_batches(spark, f"{output_dir.rstrip('/')}/closed")

    def table(name: str) -> list[str]:
        return [folder.replace("/closed/", f"/{name}/") for folder in finished]

    totals = spark.read.schema(_HOUR_ROWS).parquet(table("totals")[-1])
    still_open = totals.where(~_closed(totals.agg(F.max("latest")).first()[0], lateness_hours))
    late = _hourly_totals(spark.read.parquet(*table("late")))
    every = spark.read.schema(_HOUR_ROWS).parquet(*finished).unionByName(still_open).unionByName(late)
    return (
        every.groupBy("hour").agg(*[F.sum(name).alias(name) for name in ("n_rows", *_HOURLY)]).where("n_rows > 0")
        .select("hour", "impressions", "clicks", (F.col("ad_payment") / 1000).alias("ad_payment"))
    )
