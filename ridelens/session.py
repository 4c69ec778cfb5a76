"""Spark session settings suited to the ride analyses, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every analysis benefits from: adaptive execution re-plans joins and
# partition counts from run-time sizes and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # State of streaming aggregates and joins lives in RocksDB on local disk
    # with incremental checkpoints, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "ridelens", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with ``DEFAULT_CONF`` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class CheckpointDirUnset(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    The cluster sets this to storage every executor can reach. It is read from
    the session, never invented here, so that no job falls back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise CheckpointDirUnset("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")
