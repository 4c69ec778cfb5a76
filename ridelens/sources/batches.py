"""Tables that grow batch by batch, each batch being one partition of a Parquet table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources import storage


class BatchTable:
    """A table whose rows are the fold of all batches written to it.

    A batch goes to the partition ``batch=<name>`` and replaces what that
    partition held, so a stream that repeats its last micro-batch after a stop
    counts nothing twice. A batch writes only its own rows, folded once; the
    batches are folded together when the table is read. ``fold`` must give the
    same rows however they are split into batches. Without one, the table is
    the union of its batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold or (lambda rows: rows)

    def write(self, rows: DataFrame, batch: str) -> None:
        named = self.fold(rows).select(*self.schema.fieldNames(), F.lit(batch).alias("batch"))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.path)

    def batches(self) -> DataFrame:
        """The rows as written, with the name of their ``batch``."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        if not storage.exists(self.spark, self.path):
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).limit(0)
        return self.spark.read.schema(schema).parquet(self.path)

    def rows(self) -> DataFrame:
        """The batches folded together; a single one was folded when it was written."""
        written = [name for name in storage.list_names(self.spark, self.path) if name.startswith("batch=")]
        rows = self.batches().drop("batch")
        return rows if len(written) == 1 else self.fold(rows)
