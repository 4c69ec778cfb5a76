"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

Two permutations of the 32-bit numbers are enough for a whole signature: the
first scatters a document's shingles, the second is applied once per
coordinate after shifting them one place further around the ring, and the
coordinate is the smallest result. Documents that agree on a band of
coordinates are candidates; a link counts only if the full shingle sets are
similar enough.

No step emits the pairs of a group. Documents with equal sets are one class, and
only its first document takes part. Each band bucket ties its classes to its
smallest id, and what is tied together is a family. The exact comparison runs
inside a family, block against block, and returns one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import mix, read_table, shingle_set, stored
from ridelens.operators.components import connected_components
from ridelens.operators.joins import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 32
ROWS = 4  # at 75 % similarity a pair shares no band with probability 5e-6
BLOCK = 4096  # shingles handled at a time, so that memory doesn't grow with the text
BLOCK_WEIGHT = 1_500_000  # shingles in a block of a family, counting LEAST_WEIGHT for a document at least
LEAST_WEIGHT = 1_000


def _scatter(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) ^ np.uint32(0x297A2D39)


def _permute(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest permuted shingle for each shift of the ring."""
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    ring = _scatter((shingles >> np.uint64(32)).astype(np.uint32))
    out = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(ring), BLOCK):
        block = _permute(ring[None, start : start + BLOCK] + shifts)
        np.minimum(out, block.min(axis=1), out=out)
    return out


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates."""
    coordinates = signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    key = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        key = mix(key + coordinates[:, i] + np.uint64(1))
    return key.view(np.int64)


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "bands": [band_keys(s, bands, rows) if len(s) else None for s in sets],
                }
            )

    return docs.mapInPandas(
        run, "doc_id long, n_shingles long, set_hash binary, bands array<long>"
    )


def linked(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set, the first one it can reach over links of ``min_percent`` similarity or more.

    Shared shingles are counted as a product of 0-1 matrices, some columns at
    a time; shingles of one set only can't be shared and have no column.
    """
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    rows, columns = rows[often[columns]], (np.cumsum(often) - 1)[columns[often[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(columns, np.arange(0, int(often.sum()) + BLOCK, BLOCK))
    for start, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        part = np.zeros((len(sets), min(BLOCK, int(often.sum()) - start * BLOCK)), np.float32)
        part[rows[low:high], columns[low:high] - start * BLOCK] = 1
        shared += part @ part.T
    near = 100 * shared >= min_percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(near, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(near, first, len(sets)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _confirmed(docs: DataFrame, members: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what exact similarity connects within each family.

    ``members`` has ``id``, ``family`` and ``size``. A family is dealt out to
    blocks of bounded size and every pair of blocks meets in one task, which
    returns one link per document at most, not its pairs. Small families share
    a task.
    """
    weight = F.greatest("size", F.lit(LEAST_WEIGHT))
    families = members.groupBy("family").agg(F.sum(weight).alias("weight"))
    total = families.agg(F.sum("weight")).first()[0] or 0
    blocks = F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int")
    placed = members.join(families, "family").select(
        F.col("id").alias("doc_id"), "family", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("own")
    )

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t, size).tobytes() for t in batch["text"]]
            yield batch[["doc_id", "family", "blocks", "own"]].assign(shingles=found)

    rows = docs.join(placed, "doc_id").mapInPandas(
        sets, "doc_id long, family long, blocks int, own long, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = F.when(F.col("blocks") > 1, F.col("family")).otherwise(
        -1 - F.pmod(F.xxhash64("family"), F.lit(total // BLOCK_WEIGHT + 1))
    )
    dealt = rows.withColumn("other", other).select(
        "doc_id", "family", "shingles", tasks.alias("task"),
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
    )

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, family in task.sort_values("doc_id").groupby("family", sort=False):
            ids = family["doc_id"].to_numpy()
            first = linked([np.frombuffer(x, np.uint64) for x in family["shingles"]], min_percent)
            far = np.flatnonzero(ids[first] != ids)
            out.append(pd.DataFrame({"a": ids[first][far], "b": ids[far]}))
        return pd.concat(out)

    return dealt.groupBy("task", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (it is its own
    component). Texts without words, NULL ones included, are linked with
    nothing. Rows that share a ``doc_id`` count as one document. A row without
    ``doc_id`` is kept with a NULL component. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signatures(docs, shingle_words, bands, rows), "near_duplicate_signatures")
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = materialize(
        named.groupBy("set_hash").agg(
            F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"),
            F.first("n_shingles").alias("size"),
        )
    )
    entries = classes.select("id", F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n"))
    stars = entries.join(hubs.where("n > 1"), "band").where("hub < id")
    # A document's hubs are tied to the smallest of them, so that large groups share most ties.
    tied = stars.groupBy("id").agg(F.min("hub").alias("a"), F.collect_set("hub").alias("hubs"))
    tied = tied.select("a", F.explode(F.array_append("hubs", F.col("id"))).alias("b"))
    families = connected_components(tied)
    members = classes.join(families, "id").select("id", "size", F.col("component").alias("family"))
    links = materialize(_confirmed(docs, materialize(members), shingle_words, min_percent))
    found = connected_components(links)
    members = classes.join(found, "id", "left").select(
        F.col("set_hash").alias("key"), F.coalesce("component", "id").alias("component")
    )
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    keyed = signed.select("doc_id", "n_shingles", F.when(linked, F.col("set_hash")).alias("key"))
    component = F.coalesce("component", "doc_id")
    return keyed.join(members, "key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest id.

    Rows that share a ``doc_id`` stay or go together.
    """
    copies = near_duplicates(docs, **options).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
