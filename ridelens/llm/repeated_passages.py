"""Passages that stood in an earlier document, found with suffix automata.

A suffix automaton reads a text word by word and knows at every word the
longest passage ending there that its reference holds, and the first document
with it. One automaton of the whole corpus fits nowhere, and reading every
document against every shard of it is quadratic. So the reference is dealt out:

1. Every window of ``size`` words picks its smallest run of ``SEED`` words, its
   anchor. Equal windows pick equal anchors. Only anchors that two documents
   share can belong to a repeated window.
2. The stretch of windows with one anchor is a span. The spans of shared
   anchors, each once, are the reference, split into shards by anchor.
3. Each shard becomes an automaton, which reads the shard's spans and names the
   first document of every window. A document drops the words of all windows
   that an earlier document has.

A frequent phrase can be the anchor of more spans than an automaton may hold.
Such spans are cut into their windows instead, which are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, shingle_hashes, stored, word_hashes, words_of
from ridelens.operators.joins import broadcast_if_small

WINDOW = 13
SEED = 5
SHARD_SPANS = 8_000  # spans in one automaton on average, and of one anchor at most; about 50 MB
MAX_BROADCAST_IDS = 2_000_000


class SuffixAutomaton:
    """All passages of the added texts, each with the smallest document number that holds it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [2**63 - 1]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.first.append(2**63 - 1)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the shorter passages that reach it over ``state``."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], document: int) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                exact = self.length[target] == self.length[last] + 1
                last = target if exact else self._split(last, word, target)
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    exact = self.length[target] == self.length[state] + 1
                    self.link[new] = target if exact else self._split(state, word, target)
                last = new
            self.first[last] = min(self.first[last], document)

    def finish(self) -> SuffixAutomaton:
        """Pass the first documents on to the shorter passages; call once, after the last text."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.first[link] = min(self.first[link], self.first[state])
        return self

    def first_documents(self, words: list[int], size: int) -> list[int]:
        """For each window of ``size`` words, the first document that has it; -1 if none has."""
        out, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                    matched = self.length[state]
            if i >= size - 1:
                out.append(self.first[state] if matched >= size else -1)
        return out


def anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor of every stretch of windows that share one, with the first window and the one after the last."""
    if len(hashes) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    lowest, width, reach = shingle_hashes(hashes, SEED), size - SEED + 1, 1
    while reach < width:  # minimum over ``reach`` seeds from each place
        step = min(reach, width - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    first = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    return lowest[first], first, np.append(first[1:], len(lowest))


def _anchor_rows(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(word_hashes(words_of(t, lower=False)), size)[0]) for t in batch["text"]]
            sizes = [len(x) for x in found]
            yield pd.DataFrame(
                {"anchor": np.concatenate(found).view(np.int64), "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes)}
            )

    return docs.mapInPandas(run, "anchor long, doc_id long")


def _spans(docs: DataFrame, size: int) -> DataFrame:
    """Spans of ``docs (doc_id, text, shared)`` whose anchor is in ``shared``; words are 32-bit hashes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, shared in batch[["doc_id", "text", "shared"]].itertuples(index=False, name=None):
                hashes = word_hashes(words_of(text, lower=False))
                found, first, last = anchors(hashes, size)
                copy, short = xxhash.xxh3_64_intdigest(text) >> 1, (hashes >> np.uint64(32)).astype("<u4")
                for i in np.flatnonzero(np.isin(found.view(np.int64), shared)).tolist():
                    words = short[first[i] : last[i] + size - 1].tobytes()
                    rows.append((int(found[i].view(np.int64)), xxhash.xxh3_64_intdigest(words) >> 1, words, doc_id, copy, first[i]))
            yield pd.DataFrame(rows, columns=["anchor", "span", "words", "doc_id", "copy", "start"])

    return docs.mapInPandas(run, "anchor long, span long, words binary, doc_id long, copy long, start int")


def by_anchor_size(reference: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The spans whose anchor has few enough for one automaton, and the others."""
    large = reference.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_SPANS).select("anchor")
    large = F.broadcast(stored(large, "frequent_anchors"))  # at most one per SHARD_SPANS spans
    return reference.join(large, "anchor", "left_anti"), reference.join(large, "anchor", "left_semi")


def first_documents_by_hash(spans: DataFrame, size: int) -> DataFrame:
    """``(anchor, span, first)``: for each window of a span, in turn, the first document that has it."""
    window = lambda i: F.xxhash64(F.substring("words", 4 * i + 1, F.lit(4 * size)))
    last = (F.length("words") / 4 - size).cast("int")
    windows = spans.select(
        "anchor", "span", "doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), last), window)).alias("i", "window")
    )
    first = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"))
    found = windows.drop("doc_id").join(first, ["anchor", "window"]).groupBy("anchor", "span")
    return found.agg(F.array_sort(F.collect_list(F.struct("i", "first")))["first"].alias("first"))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, copy, starts)``: the windows of ``docs`` that also start in a document with a smaller id.

    ``copy`` is a hash of the text and ``starts`` has word numbers from 0.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    rows = _anchor_rows(docs, size)
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    lists = stored(
        rows.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")), "shared_anchors"
    )
    ids = broadcast_if_small(lists.select("doc_id"), MAX_BROADCAST_IDS)
    spans = stored(_spans(docs.join(ids, "doc_id", "left_semi").join(lists, "doc_id"), size), "repeated_spans")

    reference = spans.groupBy("anchor", "span").agg(F.min("doc_id").alias("doc_id"), F.first("words").alias("words"))
    reference = stored(reference, "reference_spans")
    few, many = by_anchor_size(reference)
    shards = reference.count() // SHARD_SPANS + 1

    def read(shard: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(w, "<u4").tolist() for w in shard["words"]]
        automaton = SuffixAutomaton()
        for text, document in zip(texts, shard["doc_id"].tolist()):
            automaton.add(text, document)
        automaton.finish()
        first = [automaton.first_documents(t, size) for t in texts]
        return shard[["anchor", "span"]].assign(first=first)

    firsts = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInPandas(
        read, "anchor long, span long, first array<long>"
    )
    firsts = firsts.unionByName(first_documents_by_hash(many, size))
    earlier = F.filter(
        F.transform("first", lambda d, i: F.when(d < F.col("doc_id"), F.col("start") + i)), lambda x: x.isNotNull()
    )
    return (
        spans.select("anchor", "span", "doc_id", "copy", "start")
        .join(firsts, ["anchor", "span"])
        .select("doc_id", "copy", earlier.alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("doc_id", "copy")
        .agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
    )


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` without passages of earlier documents.

    A word goes if a window of ``size`` words around it also stands in a
    document with a smaller ``doc_id``. All windows are judged on the texts as
    given. Kept words are joined by single spaces. A NULL or short text loses
    nothing; rows without ``doc_id`` neither lose words nor count as earlier.
    Rows that share a ``doc_id`` don't repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(repeated_windows(docs, size), "repeated_windows")
    ids = broadcast_if_small(found.select("doc_id").distinct(), MAX_BROADCAST_IDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, copies in batch[["doc_id", "text", "copies"]].itertuples(index=False, name=None):
                words = words_of(text, lower=False)
                change = np.zeros(len(words) + 1, np.int64)
                for copy in copies if copies is not None else []:
                    if copy["copy"] == xxhash.xxh3_64_intdigest(text or "") >> 1:
                        starts = np.array(copy["starts"])
                        change[starts] += 1
                        np.subtract.at(change, starts + size, 1)
                keep = np.cumsum(change)[:-1] == 0
                kept = [w for w, k in zip(words, keep.tolist()) if k]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"]).astype({"doc_id": "Int64"})

    copies = found.groupBy("doc_id").agg(F.collect_list(F.struct("copy", "starts")).alias("copies"))
    touched = docs.join(ids, "doc_id", "left_semi").join(copies, "doc_id")
    others = docs.join(ids, "doc_id", "left_anti").withColumn("copies", F.lit(None).cast(copies.schema["copies"].dataType))
    return touched.union(others.select(*touched.columns)).mapInPandas(
        run, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a checksum of what is left of every text of the whole ``documents`` table."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
