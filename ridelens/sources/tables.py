"""Reading the ride tables with their declared schemas.

``RideTables`` is the entry to every analysis. It checks each file against the
declared schema before any data is read (a footer read, no scan), then exposes
two views of every table:

* ``raw(name)``: rows as stored, repeats included;
* ``table(name)`` or the attribute of the same name: identical repeated rows
  removed. Only ``request``, ``dropoff`` and ``billed`` may repeat, and their
  repeats share ``request_id`` with an identical row, so a repeat is removed
  by keeping one row per ``request_id``. That is an aggregate by key: each
  task first collapses the copies it holds (so even a row copied a huge
  number of times reaches the shuffle at most once per task), and the output
  is hash-partitioned by ``request_id``, the key every later stage join uses,
  so those joins need no further shuffle of this side.
* ``select(name, *cols)``: the same, after projecting to the key and ``cols``,
  so the scan reads only those columns.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.schemas import KEYS, REPEATING, SCHEMAS, TABLE_NAMES


# Columns added by a partitioned layout of the clean tables; they come from
# folder names, not from the data, and are not part of the declared schema.
PARTITION_COLUMNS = {"request": "request_year"}


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table below a tables folder: ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table file, rejecting it if its schema is not the declared one.

    Types are compared exactly (no coercion); nullability is not compared
    because Parquet writers mark every column nullable.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(path).schema
    layout = [f for f in found.fields if f.name != PARTITION_COLUMNS.get(name)]
    if _shape(T.StructType(layout)) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: file {path} has columns {_shape(found)}, expected {_shape(declared)}"
        )
    if len(layout) != len(found.fields):
        return spark.read.parquet(path)
    return spark.read.schema(declared).parquet(path)


class RideTables:
    """The ten ride tables of one folder, read lazily and checked on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._raw: dict[str, DataFrame] = {}
        # Frames derived once per table set (for example a size-checked broadcast).
        self.derived: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RideTables":
        """Tables given as DataFrames (for example rows gathered by a stream) instead of files."""
        t = cls(spark, "")
        for name, df in frames.items():
            t._raw[name] = df.select(*SCHEMAS[name].fieldNames())
        return t

    def _stored(self, name: str) -> DataFrame:
        """The table as stored, partition columns included."""
        if name not in self._raw:
            self._raw[name] = read_checked(self.spark, table_path(self.tables_dir, name), name)
        return self._raw[name]

    def raw(self, name: str) -> DataFrame:
        return self._stored(name).select(*SCHEMAS[name].fieldNames())

    def table(self, name: str) -> DataFrame:
        return self._dedup(name, self.raw(name))

    def select(self, name: str, *cols: str | Column) -> DataFrame:
        """The key of ``name`` plus ``cols``, with identical repeated rows removed.

        Repeated rows of a key are identical copies, so projecting first and
        removing repeats afterwards gives the same rows as the other way
        round, while the scan reads only the columns asked for.
        """
        if name not in REPEATING:
            return self.raw(name).select(*cols)
        key = KEYS[name]
        rest = [c for c in cols if not (isinstance(c, str) and c == key)]
        return self._dedup(name, self.raw(name).select(key, *rest))

    @staticmethod
    def _dedup(name: str, df: DataFrame) -> DataFrame:
        if name in REPEATING:
            return df.dropDuplicates([KEYS[name]])
        return df

    def register_views(self, prefix: str = "") -> list[str]:
        """Name the de-duplicated tables as temporary views for Spark SQL.

        ``spark.sql("SELECT ... FROM request JOIN dropoff USING (request_id)")``
        then plans against the same checked, de-duplicated tables. Returns the
        view names; ``spark.catalog.dropTempView`` releases them.
        """
        names = []
        for name in TABLE_NAMES:
            view = f"{prefix}{name}"
            self.table(name).createOrReplaceTempView(view)
            names.append(view)
        return names

    def requests_in_years(self, first: int | None, last: int, *cols: str) -> DataFrame:
        """De-duplicated requests with a request datetime in years ``first``..``last``.

        The bound is a range on ``datetime`` that Parquet min/max statistics
        can skip row groups with; on the clean layout, partitioned by request
        year, it also prunes whole year folders.
        """
        stored = self._stored("request")
        cond = F.col("datetime") < F.lit(dt.datetime(last + 1, 1, 1))
        if first is not None:
            cond = cond & (F.col("datetime") >= F.lit(dt.datetime(first, 1, 1)))
        part = PARTITION_COLUMNS["request"]
        if part in stored.columns:
            years = F.col(part) <= last
            if first is not None:
                years = years & (F.col(part) >= first)
            stored = stored.where(years)
        rows = stored.where(cond).select(*(["request_id", *cols] if cols else SCHEMAS["request"].fieldNames()))
        return self._dedup("request", rows)

    @cached_property
    def place(self) -> DataFrame:
        return self.table("place")

    @cached_property
    def client(self) -> DataFrame:
        return self.table("client")

    @cached_property
    def driver(self) -> DataFrame:
        return self.table("driver")

    @cached_property
    def request(self) -> DataFrame:
        return self.table("request")

    @cached_property
    def dispatch(self) -> DataFrame:
        return self.table("dispatch")

    @cached_property
    def pickup(self) -> DataFrame:
        return self.table("pickup")

    @cached_property
    def dropoff(self) -> DataFrame:
        return self.table("dropoff")

    @cached_property
    def billed(self) -> DataFrame:
        return self.table("billed")

    @cached_property
    def driverrating(self) -> DataFrame:
        return self.table("driverrating")

    @cached_property
    def clientrating(self) -> DataFrame:
        return self.table("clientrating")


def load_tables(spark: SparkSession, tables: str | RideTables) -> RideTables:
    """Accept a tables folder or an already opened ``RideTables``."""
    if isinstance(tables, RideTables):
        return tables
    return RideTables(spark, tables)
