"""Probability of texts under a subword lattice model.

A word can be cut into vocabulary pieces in many ways. The model gives every
piece a probability and a word the sum over all its cuts, found by a forward
recursion in log space; a text is its words and one end. The vocabulary and its
first scores come from an existing tokenizer, and expectation maximisation fits
the scores to the word counts of the training documents. A word seen in
training is one more piece, with its own frequency; the share of words seen
once is what is left for the cuts into smaller pieces.

Words repeat, so each distinct word is scored once, in numpy batches of words
of one length, and the documents look their words up: the most frequent ones
in a table of bounded size that every task has, all others by a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, stored, words_of

FOLDS, HELD_OUT = 7, 2
FREQUENT_WORDS = 200_000
ROUNDS = 2
BASE = 0x100000001B3
SPACE = "▁"


def vocabulary(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model as bytes, with a first log probability from their rank.

    A space stands for the word start. All single bytes are added, so that
    every word has at least one cut.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace(SPACE, " ").encode()
            if b" " not in piece[1:]:
                scores[piece] = -np.log(10.0 + max(0.0, -model.get_score(i)))
    lowest = min(scores.values())
    for byte in range(256):
        scores.setdefault(bytes([byte]), lowest)
    pieces = sorted(scores)
    logs = np.array([scores[p] for p in pieces])
    return pieces, logs - np.log(np.exp(logs).sum())


class Lattice:
    """All cuts of words into pieces."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers, self.logs = hashes[order], order, logs

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * BASE + b + 1) % 2**64
        return h

    def edges(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(from, to, rows, piece numbers)`` for the pieces in ``words``, a row of bytes each, by end."""
        size = words.shape[1]
        for end in range(1, size + 1):
            tail, power = np.zeros(len(words), np.uint64), 1
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                tail = tail + (words[:, start].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
                power = power * BASE % 2**64
                at = np.minimum(np.searchsorted(self.hashes, tail), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == tail)
                if len(rows):
                    yield start, end, rows, self.numbers[at[rows]]

    def forward(self, words: np.ndarray, edges) -> np.ndarray:
        """Log probability of every prefix of every word."""
        ahead = np.full((len(words), words.shape[1] + 1), -np.inf)
        ahead[:, 0] = 0
        for start, end, rows, numbers in edges:
            ahead[rows, end] = np.logaddexp(ahead[rows, end], ahead[rows, start] + self.logs[numbers])
        return ahead

    def expected(self, words: np.ndarray, counts: np.ndarray, out: np.ndarray) -> None:
        """Add to ``out`` how often each piece is expected in the cuts of ``words``."""
        edges = list(self.edges(words))
        ahead = self.forward(words, edges)
        behind = np.full_like(ahead, -np.inf)
        behind[:, -1] = 0
        for start, end, rows, numbers in reversed(edges):
            after = behind[rows, end] + self.logs[numbers]
            share = np.exp(ahead[rows, start] + after - ahead[rows, -1]) * counts[rows]
            out += np.bincount(numbers, share, len(out))
            behind[rows, start] = np.logaddexp(behind[rows, start], after)


def _by_length(words: list[bytes], most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(indices, bytes)`` of words of one length with their word start, in bounded blocks."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == size)
        step = max(1, most // (size + 1))
        for i in range(0, len(same), step):
            part = same[i : i + step]
            raw = b"".join(b" " + words[k] for k in part.tolist())
            yield part, np.frombuffer(raw, np.uint8).reshape(len(part), size + 1)


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n, trained)``: occurrences in all documents and in the training ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, trained = Counter(), Counter()
            for text, held_out in zip(batch["text"], batch["held_out"]):
                words = words_of(text)
                every.update(words)
                if not held_out:
                    trained.update(words)
            yield pd.DataFrame({"word": every.keys(), "n": every.values(), "trained": [trained[w] for w in every]})

    counted = docs.select("text", "held_out").mapInPandas(run, "word binary, n long, trained long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


def fit_pieces(counts: DataFrame, pieces: list[bytes], logs: np.ndarray, ends: int, rounds: int) -> tuple[np.ndarray, float]:
    """Log probabilities of the pieces and of the end, from ``counts (word, trained)``."""
    for _ in range(rounds):
        lattice = Lattice(pieces, logs)

        def run(batches: Iterator[pd.DataFrame], lattice: Lattice = lattice) -> Iterator[pd.DataFrame]:
            out = np.zeros(len(lattice.numbers))
            for batch in batches:
                n = batch["trained"].to_numpy(float)
                for rows, words in _by_length(batch["word"].tolist()):
                    lattice.expected(words, n[rows], out)
            used = np.flatnonzero(out)
            yield pd.DataFrame({"piece": used, "n": out[used]})

        found = counts.where("trained > 0").select("word", "trained").mapInPandas(run, "piece int, n double")
        expected = np.full(len(pieces), 0.1)  # no piece is impossible
        for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row per piece at most
            expected[row["piece"]] += row["n"]
        total = expected.sum() + ends + 0.1
        logs, end = np.log(expected / total), float(np.log((ends + 0.1) / total))
    return logs, end


def score_documents(
    docs: DataFrame, vocabulary_path: str, frequent_words: int = FREQUENT_WORDS, rounds: int = ROUNDS
) -> DataFrame:
    """Log10 probabilities of all ``docs (doc_id, text)``, learned from those not held out.

    A document is held out if the CRC-32 of its ``doc_id`` as text leaves 2 when
    divided by 7; a missing id counts as empty text. Words are compared with
    A-Z lower-cased, and a NULL or empty text has the end only. Returns per
    row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (single words with add-one smoothing) and ``score`` (the lattice model).
    """
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = docs.select(F.col("doc_id").cast("long"), "text", (key % FOLDS == HELD_OUT).alias("held_out"))
    counts = stored(_word_counts(docs), "word_counts")
    ends = docs.where("NOT held_out").count()
    once = F.count(F.when(F.col("trained") == 1, 1))
    seen = counts.agg(F.sum("trained"), F.count(F.when(F.col("trained") > 0, 1)), once).first()
    train_tokens, distinct = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    pieces, logs = vocabulary(vocabulary_path)
    logs, end = fit_pieces(counts, pieces, logs, ends, rounds)
    lattice = Lattice(pieces, logs)
    cut = (seen[2] + 1) / (train_tokens + 2)  # share of the cuts, by Good and Turing's estimate
    whole = (1 - cut) / max(train_tokens, 1)
    end = np.log10(cut * np.exp(end) + whole * ends)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros(len(batch))
            for rows, words in _by_length(batch["word"].tolist()):
                out[rows] = lattice.forward(words, lattice.edges(words))[:, -1]
            with np.errstate(divide="ignore"):
                seen_whole = np.log(whole * batch["trained"].to_numpy(float))
            yield batch.assign(score=np.logaddexp(np.log(cut) + out, seen_whole) / np.log(10))

    scored = stored(counts.mapInPandas(score, "word binary, n long, trained long, score double"), "word_scores")
    top = scored.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "trained", "score")
    frequent = docs.sparkSession.sparkContext.broadcast(
        {bytes(r[0]): (r[1] > 0, float(np.log10(r[1] + 1)), r[2]) for r in top.toLocalIterator()}
    )

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per document with what its frequent words give, and one per other word."""
        table, row = frequent.value, TaskContext.get().partitionId() << 40
        columns = ["row", "doc_id", "held_out", "word", "n", "known", "base", "score"]
        for batch in batches:
            out = []
            for doc_id, text, held_out in batch[["doc_id", "text", "held_out"]].itertuples(index=False, name=None):
                row, tokens, known, base, total = row + 1, 1, int(ends > 0), float(np.log10(ends + 1)), end
                for word, n in Counter(words_of(text)).items():
                    tokens += n
                    if found := table.get(word):
                        known += n * found[0]
                        base += n * found[1]
                        total += n * found[2]
                    else:
                        out.append((row, None, None, word, n, 0, 0.0, 0.0))
                out.append((row, doc_id, held_out, None, tokens, known, base, total))
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64", "held_out": "boolean"})

    schema = "row long, doc_id long, held_out boolean, word binary, n long, known long, base double, score double"
    looked = stored(docs.mapInPandas(look_up, schema), "document_words")
    n = F.col("r.n")
    rare = (
        looked.where("word IS NOT NULL").select("row", "word", "n").alias("r")
        .join(scored.alias("w"), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("w.trained") > 0, n).otherwise(0)).alias("more_known"),
            F.sum(n * F.log10(F.col("w.trained") + 1)).alias("more_base"),
            F.sum(n * F.col("w.score")).alias("more_score"),
        )
    )
    zero = F.lit(0)
    each = float(np.log10(train_tokens + distinct + 1))
    return (
        looked.where("word IS NULL")
        .join(rare, "row", "left")
        .select(
            "doc_id", "held_out", F.col("n").alias("n_tokens"),
            (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", zero) - F.col("n") * each).alias("base_score"),
            (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
        )
    )


def document_probabilities(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of the whole ``documents`` table.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(read_table(spark, tables_dir, "documents"), path)
