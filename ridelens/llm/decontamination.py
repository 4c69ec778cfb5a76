"""Benchmark passages in documents, also reordered ones, by greedy string tiling.

A document and a test item that share a run of ``min_match`` words are
compared: the longest run of words that neither has used yet becomes a tile,
then the next longest, until none is long enough. The part of the item under
tiles is its coverage. Runs are found by Karp-Rabin hashes, one number per run
of ``min_match`` words, and extended word by word.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, shingle_hashes, stored, words_of

MIN_MATCH = 5
MIN_PERCENT = 50
BLOCK_WORDS = 1_000_000  # of test items sent to the executors at a time


def tile(doc: np.ndarray, item: np.ndarray, starts: list[tuple[int, int]], min_match: int) -> int:
    """Words of ``item`` covered by greedy tiles; ``starts`` are places of equal runs of ``min_match`` words."""
    free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
    heap, seen = [], set()
    for i, j in sorted(starts):
        if (i - 1, j - 1) not in seen:  # else it lies in the run that began before
            n = min(len(doc) - i, len(item) - j)
            unequal = np.flatnonzero(doc[i : i + n] != item[j : j + n])
            heap.append((-int(unequal[0] if len(unequal) else n), i, j))
        seen.add((i, j))
    heapq.heapify(heap)
    while heap:
        n, i, j = heapq.heappop(heap)
        free = np.concatenate(([False], free_doc[i : i - n] & free_item[j : j - n], [False]))
        if free[1:-1].all():
            free_doc[i : i - n] = free_item[j : j - n] = False
            continue
        edges = np.flatnonzero(free[1:] != free[:-1])
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= min_match:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return int((~free_item).sum())


class TestItems:
    """Test items as word numbers, with the places of every run of ``min_match`` words."""

    def __init__(self, items: list[tuple[int, list[bytes]]], min_match: int):
        self.min_match, self.numbers, self.items = min_match, {}, []
        self.places = defaultdict(list)
        for item_id, words in items:
            item = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint64)
            for j, run in enumerate(shingle_hashes(item, min_match).tolist()):
                self.places[run].append((len(self.items), j))
            self.items.append((item_id, item))
        self.runs = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))

    def covered(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item_id, covered words, words)`` for every item that shares a run with ``text``."""
        words = words_of(text)
        doc = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        runs = shingle_hashes(doc, self.min_match)
        if not len(runs) or not len(self.runs):
            return []
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        starts = defaultdict(list)
        for i in np.flatnonzero(self.runs[at] == runs).tolist():
            for k, j in self.places[int(runs[i])]:
                starts[k].append((i, j))
        return [
            (self.items[k][0], tile(doc, self.items[k][1], s, self.min_match), len(self.items[k][1]))
            for k, s in sorted(starts.items())
        ]


def _blocks(benchmark: DataFrame, min_match: int, block_words: int) -> Iterator[TestItems]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = words_of(row["text"])
        if len(words) < min_match:
            continue
        if block and size + len(words) > block_words:
            yield TestItems(block, min_match)
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield TestItems(block, min_match)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
    min_percent: int = MIN_PERCENT, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Test items whose words lie to ``min_percent`` or more in a document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Returns one row per row of ``docs``: ``doc_id``, ``items`` (an
    array of ``item_id``, ``covered`` and ``words``, empty if clean) and
    ``contaminated``. Words are compared with A-Z lower-cased. NULL texts and
    items under ``min_match`` words match nothing. Items go to the executors
    in blocks of bounded size, one after another, so a large benchmark takes more
    passes over the documents, not more memory.
    """
    schema = "{} long, items array<struct<item_id: long, covered: long, words: long>>"

    def search(rows: DataFrame, key: str, shared: Broadcast) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    [x for x in shared.value.covered(t) if 100 * x[1] >= min_percent * x[2]] for t in batch["text"]
                ]
                yield pd.DataFrame({key: batch[key], "items": found})

        return rows.select(key, "text").mapInPandas(run, schema.format(key))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    share = docs.sparkSession.sparkContext.broadcast
    blocks = _blocks(benchmark, min_match, block_words)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        found = search(docs, "doc_id", share(block))
    else:
        # Documents may share an id or have none, so each row gets a number that all passes see.
        docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "benchmark_documents")
        passes = []
        while block is not None:
            shared = share(block)
            matches = search(docs, "row", shared).where(F.size("items") > 0)
            passes.append(stored(matches.withColumn("pass", F.lit(len(passes))), "benchmark_pass"))
            shared.destroy()
            block, following = following, next(blocks, None)
        in_turn = F.array_sort(F.collect_list(F.struct("pass", "items")))["items"]
        matches = reduce(DataFrame.union, passes).groupBy("row").agg(F.flatten(in_turn).alias("items"))
        found = docs.select("row", "doc_id").join(matches, "row", "left")
        found = found.select("doc_id", F.coalesce("items", F.array().cast(matches.schema["items"].dataType)).alias("items"))
    return found.withColumn("contaminated", F.size("items") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits: int) -> DataFrame:
    """``docs`` without the documents in which ``benchmark_matches`` finds a test item."""
    found = benchmark_matches(docs, benchmark, **limits).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in the whole ``documents`` table."""
    return benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
