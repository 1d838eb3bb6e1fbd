"""Session settings and the shared folders that jobs write to.

Jobs never invent storage locations of their own.  Intermediate tables and
checkpoints go under the folder named by ``spark.checkpoint.dir`` (shared
storage on a cluster); job outputs go under ``spark.adlens.outputDir`` when it
is set, otherwise next to the checkpoints.  Every run writes into a fresh,
uniquely named folder, so re-running a job never overwrites what another run
is still reading.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.adlens.outputDir"


def build_session(master: str | None = None, app_name: str = "adlens", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off; extra settings via keyword."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Lookups below this size are broadcast; larger ones use a shuffle join.
        # A lookup that passed through a shuffle is measured by adaptive
        # execution; one read straight from Parquet is estimated from its file
        # size, which is compressed, so that estimate is taken four times over.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.sources.fileCompressionFactor": "4.0",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    On a local master with no setting at all, a private temporary folder is
    used; on a cluster the setting is required, because task output must land
    on storage that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their results."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/outputs"


def fresh_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder path for one run of ``name``."""
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for intermediate tables."""
    return fresh_folder(spark, name, checkpoint_root(spark).rstrip("/") + "/scratch")
