"""Load job: read the ten raw tables, drop identical repeats, write clean tables.

Each file is checked against its declared schema before anything is read
(``read_checked`` raises ``SchemaMismatch``). Values are kept exactly as
stored; only rows identical in every column collapse to one. ``request`` is
written partitioned by request year so that year-bounded analyses read only
the years they need; it is range-partitioned on ``datetime`` before the write,
which balances the write tasks even though later years hold more rides, and
leaves every file with a narrow time range for min/max pruning.

The clean folder has the same layout as the input (``<name>.parquet``) and can
be opened with ``RideTables`` directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources import storage
from ridelens.sources.schemas import TABLE_NAMES
from ridelens.sources.tables import PARTITION_COLUMNS, read_checked, table_path


def clean_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as declared, with identical repeated rows kept once."""
    return read_checked(spark, table_path(tables_dir, name), name).distinct()


def write_clean_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the clean tables that ``out_dir`` doesn't have yet.

    All ten files are checked before anything is written. A table is written
    beside its place and renamed when complete, so a stopped load goes on with
    the tables it lacks, and a repeated one leaves the folder as it is.
    """
    tables = {name: clean_table(spark, tables_dir, name) for name in TABLE_NAMES}
    for name, df in tables.items():
        target = table_path(out_dir, name)
        if storage.exists(spark, target):
            continue
        attempt = f"{out_dir.rstrip('/')}/_attempts/{name}-{storage.new_id()}"
        if name in PARTITION_COLUMNS:
            part = PARTITION_COLUMNS[name]
            (
                df.repartitionByRange("datetime")
                .withColumn(part, F.year("datetime"))
                .write.partitionBy(part)
                .parquet(attempt)
            )
        else:
            df.write.parquet(attempt)
        storage.rename(spark, attempt, target)


def load_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """``(table_name, rows_read, rows_written)`` comparing the raw files with the clean tables."""
    parts = []
    for name in TABLE_NAMES:
        read = read_checked(spark, table_path(tables_dir, name), name).agg(
            F.count(F.lit(1)).alias("rows_read")
        )
        written = spark.read.parquet(table_path(out_dir, name)).agg(
            F.count(F.lit(1)).alias("rows_written")
        )
        parts.append(read.crossJoin(written).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def ride_tables_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, clean and write the ten ride tables; return the per-table row counts.

    ``out_dir`` defaults to a new folder below ``spark.checkpoint.dir``.
    """
    out = out_dir or storage.job_dir(spark, "clean_tables")
    write_clean_tables(spark, tables_dir, out)
    return load_report(spark, tables_dir, out)
