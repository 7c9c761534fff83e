"""Spark session settings and the shared work folder used by the jobs.

Every job works in UTC: times in the tables are UTC instants, and venue-local
clocks are derived explicitly with ``from_utc_timestamp``. Jobs that write
tables or streaming checkpoints put them under the folder named by the
cluster's ``spark.checkpoint.dir`` (a shared file system on a cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in this package. Adaptive execution re-plans
# joins at run time (broadcast when a side turns out small, split skewed
# partitions); the session clock is pinned to UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marketframe",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, which every date derivation assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's checkpoint folder, or the ``spark.checkpoint.dir``
    setting. Only a local session with neither gets a private temporary
    folder; a cluster session must name a shared folder, since a folder on one
    machine's disk is invisible to the executors and lost with it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables and checkpoints")
            current = tempfile.mkdtemp(prefix="marketframe-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work folder for one job run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reuse(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize an intermediate that a job reads several times, once.

    The rows are written to the shared checkpoint folder and the returned
    frame reads them back with no lineage, so every later use is a scan of
    the stored rows instead of a recomputation, and a lost executor costs a
    re-read rather than a rerun of the whole chain. Meant for small,
    bounded intermediates such as the per-snapshot universe.
    """
    work_dir(spark)
    return df.checkpoint(eager=True)
