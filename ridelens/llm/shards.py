"""Contiguous shards of nearly equal size, from global prefix sums of text bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, stored

SHARDS = 16


def contiguous_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Cut ``docs`` in ``doc_id`` order into ``shards`` runs of nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus one; a NULL text counts as
    empty. Every range partition adds up its own sizes, the totals of the
    partitions before it are its offset, and a row belongs to the shard in
    which its first byte falls. No shard differs from the target by more than
    the longest text. ``slot`` numbers the rows of a shard from 0. Rows with
    equal or missing ids are ordered by their text, and equal rows take
    neighbouring slots.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = ["doc_id", "text_crc32", "size"]
    parts = stored(
        sizes.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard_sizes"
    )
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        parts.withColumn("run", F.sum("size").over(within))
        .withColumn("nth", F.count("*").over(within))
        .join(offsets, "part")
        .select(
            "doc_id", "size", "text_crc32",
            F.expr(f"(bytes_before + run - size) * {shards} div all_bytes").cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("place"),
        )
    )
    placed = stored(placed, "shard_places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen contiguous shards over the whole ``documents`` table."""
    return contiguous_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
