"""Session helpers: the UTC clock every job assumes, and the shared work folder.

All instants in the energy tables are UTC. Calendar functions (year, month,
date_trunc) follow the session time zone, so every job pins it to UTC.

Jobs that must persist something (a store, a fitted model, a report) write
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors; a machine-local temporary folder is only used when
the setting is missing on a local-mode session (unit tests, a laptop).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC so calendar functions read UTC fields.

    Landed JSON may repeat a key in one object; its last value counts then, instead of the
    whole body being invalid.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set(REPEATED_KEYS, "true")


def build_session(app_name: str = "gridlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle
    partitions at run time; skew-join splitting guards hot countries.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config(REPEATED_KEYS, "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (and registers it as the
    context's checkpoint folder when that is not done yet). When the setting
    is missing and the session runs in local mode, a fresh private folder is
    registered as the context's checkpoint folder; on a cluster the setting
    is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stable_work_dir(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the work root that is the same for the same key.

    Used for artefacts that later jobs must find again, such as a fitted
    model trained on one input folder.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(key)
    full = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    return f"{checkpoint_root(spark)}/{purpose}-{hashlib.sha1(full.encode()).hexdigest()[:16]}"
