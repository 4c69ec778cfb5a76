"""Groups of documents with similar word-shingle sets, found by an exact similarity join.

Put the shingles of all documents in one order. Two sets that are similar enough
then share a shingle among the first few of each: the prefix. That holds for any
order, so a pair must pass under several different ones before its full sets are
compared. The first order puts rare shingles in front, so few documents meet;
the others are arbitrary, and unlike texts seldom pass them all.

The result is groups, so a pair that is connected already needs no comparison.
Among the documents that share a prefix shingle, the one with most company is
compared with all others first. That ties large families together at a cost in
proportion to their size. Pairs still apart after that meet directly, in
blocks, and most of these are told apart by small sketches of their sets.

Prefixes and sketches are written once and read where they are needed. Only
numbers are shuffled, and a text only to a document it may be similar to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelens.llm.text import mix, read_table, shingle_hashes, shingle_set, stored, word_hashes, words_of
from ridelens.operators.components import connected_components
from ridelens.operators.joins import broadcast_if_small, materialize

SHINGLE_WORDS = 4
MIN_PERCENT = 85
ORDERS = 3
CELLS = 1 << 16  # frequencies are counted by hash cell, so that their table has a fixed size
SKETCH = 16  # 64-bit words in a set's sketch
BLOCK_ROWS = 1000  # documents of one shingle that meet in a block
BROADCAST_KEYS = 2_000_000  # keys sent to every executor to pick rows; more are joined by a shuffle
BROADCAST_ROWS = 500_000  # the same for rows with several columns
PARTNERS = 200  # texts that one task compares with the same text in a row
DIRECT_PAIRS = 1000  # pairs per document that are worth comparing without another round


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all documents fall into each hash cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            found = [_cell(shingle_hashes(word_hashes(words_of(t.as_py())), size)) for t in batch.column("text")]
            counts += np.bincount(np.concatenate([*found, np.empty(0, np.int64)]), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": used, "n": counts[used]})

    counts = np.zeros(CELLS, np.int64)
    for cell, n in docs.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts


def prefixes(shingles: np.ndarray, frequencies: np.ndarray, min_percent: int, orders: int) -> list[np.ndarray]:
    """The first shingles of a set under each order, enough that similar sets share one."""
    length = len(shingles) - math.ceil(min_percent * len(shingles) / 100) + 1
    rank = np.lexsort((shingles, frequencies[_cell(shingles)]))
    found = [shingles[rank[:length]]]
    for order in range(1, orders):
        # Mixing is one to one, so the smallest mixed values name the first shingles.
        mixed = mix(shingles + np.uint64(order))
        found.append(np.partition(mixed, length - 1)[:length])
    return found


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash that stands for the whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def sketch(shingles: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """One bit per hash cell, telling whether the set has an odd number of shingles there.

    Two sketches differ in no more bits than the sets have shingles apart.
    """
    odd = np.bincount((shingles & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with at least two cells per shingle, so that it tells large sets apart too."""
    return sketch(shingles, max(SKETCH, 1 << (len(shingles) // 32).bit_length()))


@F.pandas_udf(LongType())
def _bits_apart(first: pd.Series, second: pd.Series) -> pd.Series:
    """In how many bits two wide sketches differ; the longer one is folded to the other's length."""
    found = []
    for a, b in zip(first, second):
        words = min(len(a), len(b))
        a, b = (np.bitwise_xor.reduce(np.asarray(x, np.int64).reshape(-1, words), axis=0) for x in (a, b))
        found.append(int(np.bitwise_count((a ^ b).view(np.uint64)).sum()))
    return pd.Series(found, dtype="int64")


def _described(docs: DataFrame, size: int, min_percent: int, orders: int) -> DataFrame:
    """Each document with a number of its own and its set's hash, size, prefixes and sketch.

    Of the first prefix's shingles 48 bits are kept: rarely do two shingles become
    one, which costs a comparison and loses no pair.
    """
    frequencies = _frequencies(docs, size)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, size)
                marks = (None, None, None, None)
                if len(shingles):
                    first, *others = prefixes(shingles, frequencies, min_percent, orders)
                    others = [(x >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in others]
                    marks = ((first >> np.uint64(16)).view(np.int64), others, sketch(shingles), wide_sketch(shingles))
                rows.append((doc_id, len(shingles), set_key(shingles), *marks))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "key", "prefix", "others", "sketch", "wide"])

    schema = "doc_id long, size long, key long, prefix array<long>, others array<array<int>>"
    schema += ", sketch array<long>, wide array<long>"
    described = docs.mapInPandas(run, schema).withColumn("id", F.monotonically_increasing_id())
    return stored(described, "similar_sets_described")


def _sizes_fit(size: Column, size2: Column, min_percent: int) -> Column:
    """Whether sets of these sizes can be similar."""
    return 100 * F.least(size, size2) >= min_percent * F.greatest(size, size2)


def _close(min_percent: int) -> Column:
    """Whether two sets can be similar, judged by their sizes and sketches."""
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch2")[i])) for i in range(SKETCH)), F.lit(0))
    return _sizes_fit(F.col("size"), F.col("size2"), min_percent) & _few(apart, min_percent)


def _few(apart: Column, min_percent: int) -> Column:
    """Whether similar sets of these sizes can have so many shingles apart."""
    return (100 + min_percent) * apart <= (100 - min_percent) * (F.col("size") + F.col("size2"))


def _picked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose value in the column of ``keys`` is among these."""
    return rows.join(broadcast_if_small(keys.distinct(), BROADCAST_KEYS), keys.columns, "left_semi")


def _paired(pairs: DataFrame, described: DataFrame, *names: str) -> DataFrame:
    """``pairs (a, b)`` with the named facts of both documents, those of ``b`` marked by a 2."""
    facts = _picked(described.select("id", *names), pairs.select(F.explode(F.array("a", "b")).alias("id")))
    for side, mark in (("b", "2"), ("a", "")):
        pairs = pairs.join(facts.select(F.col("id").alias(side), *[F.col(x).alias(x + mark) for x in names]), side)
    return pairs


def _links(docs: DataFrame, described: DataFrame, pairs: DataFrame, size: int, min_percent: int, orders: int) -> DataFrame:
    """Those of ``pairs (a, b)`` that pass every filter and whose full sets are similar enough."""
    share = F.lit(True)
    for order in range(orders - 1):
        share &= F.arrays_overlap(F.col("others")[order], F.col("others2")[order])
    pairs = materialize(pairs.select("a", "b").distinct())
    pairs = materialize(_paired(pairs, described, "size", "sketch").where(_close(min_percent)).select("a", "b"))
    wide = _few(_bits_apart("wide", "wide2"), min_percent)
    pairs = materialize(_paired(pairs, described, "size", "wide").where(wide).select("a", "b"))
    passed = materialize(_paired(pairs, described, "doc_id", "key", "others").where(share).drop("others", "others2"))
    return materialize(_compared(docs, passed, size, min_percent))


def _compared(docs: DataFrame, pairs: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full sets are similar enough.

    The text of each ``b`` is sent to its ``a``, whose own text comes first and only
    once. If ``a`` has many partners, several tasks share them.
    """
    parts = F.ceil(F.count("*").over(Window.partitionBy("a")) / PARTNERS)
    dealt = materialize(pairs.withColumn("part", F.pmod(F.xxhash64("b"), parts)))
    wanted = dealt.select("a", "part", F.col("a").alias("b"), "doc_id", "key").distinct().union(
        dealt.select("a", "part", "b", "doc_id2", "key2")
    )
    texts = _picked(docs, wanted.select("doc_id")).join(broadcast_if_small(wanted, BROADCAST_ROWS), "doc_id")
    texts = texts.select("a", "part", "b", "key", "text").repartition("a", "part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, first = None, None
        for batch in batches:
            similar = []
            for a, b, key, text in zip(batch["a"], batch["b"], batch["key"], batch["text"]):
                shingles = shingle_set(text, size)
                known = set_key(shingles) == key  # another text of the same doc_id doesn't count
                if known and a == b:
                    current, first = a, shingles
                if not known or a == b or a != current:
                    similar.append(False)
                    continue
                common = len(np.intersect1d(first, shingles, assume_unique=True))
                similar.append(100 * common >= min_percent * (len(first) + len(shingles) - common))
            yield batch.loc[similar, ["a", "b"]]

    return texts.sortWithinPartitions("a", "part", F.col("a") != F.col("b")).mapInPandas(compare, "a long, b long")


def _pairs_apart(entries: DataFrame, described: DataFrame, min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents that share a prefix shingle, could be similar and aren't connected.

    The documents of a frequent shingle are dealt out to blocks, and every pair of
    blocks is a join key of its own, so no task gets all of them.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = (
        entries.join(described.select("id", "sketch"), "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    names = ["id", "component", "size", "sketch"]
    left = dealt.where("own <= other").select("token", F.col("own").alias("low"), F.col("other").alias("high"), *names)
    right = dealt.where("other <= own").select(
        "token", F.col("other").alias("low"), F.col("own").alias("high"), *[F.col(name).alias(name + "2") for name in names]
    )
    apart = (F.col("component") != F.col("component2")) & ((F.col("low") < F.col("high")) | (F.col("id") < F.col("id2")))
    met = left.join(right, ["token", "low", "high"]).where(apart & _close(min_percent))
    return met.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"))


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, orders: int = ORDERS
) -> DataFrame:
    """Connect documents whose word-shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links. No link is missed. A text with fewer words than
    a shingle is one shingle; one without words, NULL included, is linked with
    nothing. Rows that share a ``doc_id`` are each judged by their own text. A row
    without ``doc_id`` connects others but names no group. Very long texts are one
    set like others. An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = _described(docs, shingle_words, min_percent, orders)
    # A class is all documents with the same set. The one with the smallest doc_id stands for it.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))
    classes = described.where("size > 0").groupBy("key").agg(first.alias("first"), F.first("size").alias("size"))
    classes = materialize(classes.select("key", "first.doc_id", "first.id", "size"))
    copies = described.where("size > 0").select("id").join(classes.select("id"), "id", "left_anti")
    single = described.select("id", "prefix").join(broadcast_if_small(copies, BROADCAST_KEYS), "id", "left_anti")
    entries = single.select("id", F.explode("prefix").alias("token"))
    met = Window.partitionBy("token")
    entries = stored(entries.withColumn("n", F.count("*").over(met)).where("n > 1"), "similar_sets_entries")
    company = entries.groupBy("id").agg(F.sum("n").alias("company"))
    company = materialize(company.join(classes.select("id", "size"), "id"))
    components = classes.select("id", F.col("id").alias("component"))
    documents, links, growing = classes.count(), None, True
    while True:
        placed = entries.select("token", "id").join(company.join(components, "id"), "id")
        placed = placed.select(
            "token", "id", "size", "component", F.count("*").over(met).alias("n"),
            F.max(F.struct("company", "id", "size", "component")).over(met).alias("centre"),
            F.min("component").over(met).alias("low"), F.max("component").over(met).alias("high"),
        )
        entries = stored(placed.where("low < high").drop("low", "high"), "similar_sets_entries")
        pairs = (entries.agg(F.sum("n")).first()[0] or 0) / 2
        if links is not None and (not growing or pairs <= DIRECT_PAIRS * documents):
            break
        fit = _sizes_fit(F.col("size"), F.col("centre.size"), min_percent)
        near = entries.where(fit & (F.col("component") != F.col("centre.component")))
        near = near.select(F.col("centre.id").alias("a"), F.col("id").alias("b"))
        found = _links(docs, described, near, shingle_words, min_percent, orders)
        entries, growing = entries.where("id <> centre.id"), not found.isEmpty()
        links = found if links is None else links.union(found)
        components = _components(classes, links)
    rest = _pairs_apart(entries, described, min_percent)
    components = _components(classes, links.union(_links(docs, described, rest, shingle_words, min_percent, orders)))
    named = classes.join(components, "id")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    return described.select("doc_id", F.col("size").alias("n_shingles"), "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)`` for every class of equal sets."""
    found = connected_components(links)
    return materialize(
        classes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups over the whole ``documents`` table."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
