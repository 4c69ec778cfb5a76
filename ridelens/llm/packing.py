"""Token sequences of one length, filled from the sources in chosen proportions.

Each source is a queue of documents. In every round a queue earns its share of
one window as tokens; it gives its next document once it has earned all of it,
and carries what is left over to the next round. So most documents stay whole,
and every run of windows holds the sources in their proportions, but for about
one document each.

A queue has earned a document in the round in which its earnings pass the
document's end, which follows from the document's place in the queue. No task
has to replay the rounds before. The documents, in order of their rounds, are
laid end to end and cut at every window, so only the last window has padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, stored

WINDOW = 4096
END = 2
SLICE_CHARS = 1 << 24  # text that a task encodes at a time
PLAIN_LETTERS = "^[a-zß-öø-ÿ]+$"  # no vocabulary's folding changes them
BIN_TOKENS = 1 << 22  # tokens whose documents one task puts in order


def picked(ids: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items ``picks`` of the list whose items lie in ``ids`` in turn, laid out the same way."""
    starts, chosen = np.cumsum(sizes) - sizes, sizes[picks]
    shift = starts[picks] - (np.cumsum(chosen) - chosen)
    return ids[np.arange(chosen.sum()) + np.repeat(shift, chosen)], chosen


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers.

    For vocabularies that fold case, never join text across white space and
    keep runs of letters apart from signs. Each distinct word is encoded once,
    and a word with a full stop or comma is that word and the sign.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.any_word = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.any_word.model)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, texts: list[str]) -> list[bytes]:
        texts = pa.array(texts, pa.large_string())
        # A special token counts only in its own case.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, sizes = picked(*self._encode_words(words.dictionary), words.indices.to_numpy())
        bounds = np.concatenate([[0], np.cumsum(sizes)])[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in pairwise(bounds)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each word has."""
        sign = pc.if_else(pc.ends_with(words, "."), ".", pc.if_else(pc.ends_with(words, ","), ",", ""))
        sign = sign.cast(words.type)
        stem = pc.if_else(pc.equal(sign, ""), words, pc.utf8_slice_codeunits(words, 0, -1))
        apart = pc.match_substring_regex(stem, PLAIN_LETTERS)
        parts = pa.concat_arrays([pc.if_else(apart, stem, words), pc.if_else(apart, sign, "").cast(words.type)])
        parts = parts.dictionary_encode()
        letters = pc.match_substring_regex(parts.dictionary, PLAIN_LETTERS).to_numpy(zero_copy_only=False)
        ids, owner = [], []
        for tokenizer, chosen in ((self.letters, letters), (self.any_word, ~letters)):
            some = parts.dictionary.filter(pa.array(chosen)).to_pylist()
            found = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, "<u4"))
            owner.append(np.flatnonzero(chosen)[np.array(found.word_ids, int)])
        owner = np.concatenate(owner)
        ids = np.concatenate(ids)[np.argsort(owner, kind="stable")]
        sizes = np.bincount(owner, minlength=len(letters))
        ids, sizes = picked(ids, sizes, parts.indices.to_numpy().reshape(2, -1).T.ravel())
        return ids, sizes.reshape(-1, 2).sum(axis=1)


def tokenized(docs: DataFrame, source: str, tokenizer_path: str, end: int) -> DataFrame:
    """``ids`` of every text with ``end`` after it, and its place in this partition's part of its queue."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, last = WordTokenizer(tokenizer_path), np.array([end], "<u4").tobytes()
        part, given = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for _, rows in batch.groupby(batch["text"].str.len().cumsum() // SLICE_CHARS):
                ids = [x + last for x in tokenizer.encode(rows["text"].tolist())]
                before = []
                for queue, x in zip(rows["source"], ids):
                    before.append(given[queue])
                    given[queue] += len(x) // 4
                yield rows[["doc_id", "source"]].assign(
                    part=part, before=before, n=[len(x) // 4 for x in ids], ids=ids
                )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
    )
    return rows.mapInPandas(run, "doc_id long, source string, part int, before long, n long, ids binary")


def rounds_of_sources(parts: DataFrame, shares: Mapping[str, float], window: int) -> tuple[Column, Column]:
    """The first round of each ``source`` and the number of rounds in which it gives all its tokens.

    ``parts (source, n)`` has the tokens of every source. Sources without a share
    of their own divide what the others leave by their size.
    """
    if any(share <= 0 for share in shares.values()) or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must be above 0 and add up to 1 at most")
    named = F.col("source").isin(list(shares))
    total = lambda rows: rows.agg(F.sum("n")).first()[0] or 0
    if not shares:
        return F.lit(0.0), F.lit(total(parts) / window)
    sizes = parts.where(named).groupBy("source").agg(F.sum("n").alias("n")).collect()
    rounds = {r["source"]: r["n"] / (shares[r["source"]] * window) for r in sizes}
    rest, left = total(parts.where(~named)), 1 - sum(shares.values())
    first, others = (0.0, rest / (left * window)) if left > 1e-9 else (max(rounds.values(), default=0.0), rest / window)
    length = F.lit(others)
    for source, n in rounds.items():
        length = F.when(F.col("source") == source, n).otherwise(length)
    return F.when(named, 0.0).otherwise(first), length


def places(documents: DataFrame, window: int) -> DataFrame:
    """``(part, source, before, first)``: tokens that come before each document in the order of rounds.

    ``documents (part, source, before, n, end, size, first_round, rounds)`` has
    each document's ``end`` among the ``size`` tokens of its source. A source
    starts at a document drawn for it and comes back to its beginning, so that
    sources of one document don't all come last.
    """
    start = F.pmod(F.xxhash64("source"), F.lit(1 << 30)) / (1 << 30)
    turn = F.pmod(F.col("end") / F.col("size") + start, F.lit(1.0))
    turns = documents.withColumn("turn", F.col("first_round") + turn * F.col("rounds"))
    turns = stored(
        turns.select(
            "part", "source", "before", "n", "turn", F.floor(F.col("turn") * window / BIN_TOKENS).alias("bin")
        ),
        "packing_turns",
    )
    past = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    bins = turns.groupBy("bin").agg(F.sum("n").alias("n"))
    bins = bins.select("bin", F.coalesce(F.sum("n").over(past(Window.orderBy("bin"))), F.lit(0)).alias("first"))
    inside = past(Window.partitionBy("bin").orderBy(F.floor("turn"), "source", "turn", "part", "before"))
    return (
        turns.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
        .join(bins, "bin")
        .select("part", "source", "before", (F.col("first") + F.col("inside")).alias("first"))
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    source: str = "source",
    end: int = END,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Pack all ``docs (doc_id, text, source)`` into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` in its ids, ``ids`` (little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. Every id lies in one
    piece, and a document is cut only where a sequence ends.

    ``shares`` gives sources their part of every window; the others divide the
    rest by their size, or follow at the end if nothing is left. Once a source
    runs out, the remaining ones go on in their proportions. Without ``shares``
    the mixture is the corpus's own and all sources last to the end.

    A NULL or empty text is the end id alone, NULL and empty sources are one
    source, repeated rows are packed each, very long texts fill sequences of
    their own, and an empty table gives no rows.
    """
    tokens = stored(tokenized(docs, source, tokenizer_path, end), "packing_tokens")
    parts = stored(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")), "packing_parts")
    first_round, rounds = rounds_of_sources(parts, shares or {}, window)
    own = Window.partitionBy("source")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = parts.select(
        "part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(own).alias("size"), first_round.alias("first_round"), rounds.alias("rounds"),
    )
    documents = tokens.drop("doc_id", "ids").join(queues, ["part", "source"])
    order = places(documents.withColumn("end", F.col("offset") + F.col("before") + F.col("n")), window)
    # Both sides grow with the corpus, so neither is worth a broadcast.
    placed = tokens.join(order.hint("merge"), ["part", "source", "before"])

    def piece(sequence: Column) -> Column:
        at = F.greatest(sequence * window, F.col("first"))
        start, stop = at - F.col("first"), F.least((sequence + 1) * window - F.col("first"), F.col("n"))
        return F.struct(
            start.alias("start"),
            (stop - start).alias("length"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (stop - start)).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (at - sequence * window).alias("offset"),
        )

    sequences = F.sequence(F.expr(f"first div {window}"), F.expr(f"(first + n - 1) div {window}"))
    return placed.select("doc_id", F.col("n").alias("doc_tokens"), F.inline(F.transform(sequences, piece))).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 4096 tokens, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
