"""Folder bookkeeping on the cluster file system (HDFS, object stores, local).

Jobs that must survive a stop write each result to a fresh attempt folder and
then *commit* it by a rename into place. Readers only trust committed output, so a half-written attempt is
never read and nothing needs deleting. All calls go through Hadoop's
FileSystem API on the Spark driver and touch metadata only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (atomic on HDFS); the parent of ``dst`` is created first."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_id() -> str:
    return uuid.uuid4().hex[:12]


def write_once(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as ``out_dir/name`` unless that table is complete already, and read it from there.

    The table appears by a rename after the whole write, so a stopped run
    leaves none or all of it.
    """
    spark, final = df.sparkSession, f"{out_dir}/{name}"
    if not exists(spark, final):
        staging = f"{out_dir}/_staging/{name.replace('/', '-')}-{new_id()}"
        df.write.parquet(staging)
        if not rename(spark, staging, final):
            raise RuntimeError(f"could not commit {staging} as {final}")
    return spark.read.schema(df.schema).parquet(final)


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ridelens/{job}/{new_id()}"
