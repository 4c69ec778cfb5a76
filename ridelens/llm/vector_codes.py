"""Short codes for vectors: each part is named by its nearest entry in a learned codebook.

The nearest entry is found by Orchard's search. Every entry has a list of the
others, nearest first. A search stands at some entry and reads its list; a
nearer entry found there takes its place, and the search goes on in that one's
list. By the triangle inequality nothing beyond twice the present distance can
be nearer, so there the list ends, and the entry is the answer. Entries met
before are marked and not looked at again.

Many vectors search at once, a page of their lists at a time. Vectors that stand
at the same page are handled in teams, which read it as one product of matrices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import read_table, stored
from ridelens.llm.vectors import cell_sums, digest_text, matrix, means, no_vectors, whole_vectors
from ridelens.operators.joins import broadcast_if_small

DIMENSIONS = 64
SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
PAGE = 64  # list entries read at a time
TEAM = 8  # vectors that read a page together


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, all entries by distance from it, in pages, and how far off each page begins.

    ``pages[entry, page]`` is in index order. The last page is filled up with
    the entry itself; the distance after it is infinite.
    """
    size = len(entries)
    apart = ((entries[:, None] - entries) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    begins = np.take_along_axis(apart, lists[:, ::PAGE], axis=1).astype(float)
    filled = np.concatenate([lists, np.repeat(np.arange(size)[:, None], -size % PAGE, axis=1)], axis=1)
    return np.sort(filled.reshape(size, -1, PAGE), axis=2), np.pad(begins, ((0, 0), (0, 1)), constant_values=np.inf)


def _teams(spots: np.ndarray) -> np.ndarray:
    """Rows of ``TEAM`` positions with equal spots; the last position of a spot fills its last team."""
    order = np.argsort(spots, kind="stable")
    _, starts, sizes = np.unique(spots[order], return_index=True, return_counts=True)
    places = -(-sizes // TEAM) * TEAM
    spot = np.repeat(np.arange(len(sizes)), places)
    nth = np.arange(len(spot)) - np.repeat(np.cumsum(places) - places, places)
    return order[starts[spot] + np.minimum(nth, sizes[spot] - 1)].reshape(-1, TEAM)


def nearest_entries(
    points: np.ndarray, entries: np.ndarray, pages: np.ndarray, begins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (ties: the first one) and the squared distance to it.

    Inside, distances lack the point's own squared length, which is the same for all entries.
    """
    size, lengths = len(entries), (points**2).sum(axis=1)
    left = np.column_stack([points, np.ones(len(points))])
    right = np.column_stack([-2.0 * entries, (entries**2).sum(axis=1)])
    at, page = np.zeros((2, len(points)), np.int64)
    distance = left @ right[0]
    met = np.zeros(len(points) * size, bool)
    searching = np.arange(len(points))
    while len(searching):
        team = searching[_teams(at[searching] * begins.shape[1] + page[searching])]
        near = pages[at[team[:, 0]], page[team[:, 0]]]
        found = left[team] @ right[near].transpose(0, 2, 1)
        mark = (team * size)[:, :, None] + near[:, None, :]
        np.copyto(found, np.inf, where=met.take(mark))
        met[mark.ravel()] = True
        best = found.argmin(axis=2)
        least = np.take_along_axis(found, best[:, :, None], axis=2)[:, :, 0]
        name = np.take_along_axis(near, best, axis=1)
        page[searching] += 1
        nearer = (least < distance[team]) | ((least == distance[team]) & (name < at[team]))
        moved = team[nearer]
        at[moved], distance[moved], page[moved] = name[nearer], least[nearer], 0
        reach = begins[at[searching], page[searching]]
        searching = searching[reach <= 4 * (distance[searching] + lengths[searching])]
    return at, distance.astype(np.int64) + lengths


class Codebooks:
    """One codebook per part of a vector: ``entries[part, index]``."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.lists = [neighbour_lists(part) for part in entries]

    def codes(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each part of the vectors: that part, its nearest entries and squared distances."""
        for part, entries, lists in zip(np.split(vectors, len(self.entries), axis=1), self.entries, self.lists):
            yield part, *nearest_entries(part, entries, *lists)


def compress_vectors(
    df: DataFrame,
    column: str = "embedding",
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Code each usable vector of ``df (vec_id, label, <column>)`` by ``parts`` codebook indexes.

    Components become ``floor(scale * x)``. The first codebooks are the parts
    of the ``entries`` vectors with the smallest ids; each of the ``rounds``
    replaces an entry by the mean of its parts, rounded down. Returns
    ``vec_id``, ``code`` (two hexadecimal digits per part), ``error`` (squared
    distance between the vector and its code), ``label_error`` (errors summed
    over equal labels, NULL being one of them) and ``codebooks_sha256``.

    Rows with a NULL, short, long, incomplete or non-finite vector are left
    out, and so are other columns. Repeated rows count each. With fewer vectors
    than ``entries`` the codebooks are that short. An empty table gives an
    empty one.
    """
    if entries > 256 or dimensions % parts:
        raise ValueError("codebooks have 256 entries at most and parts of equal length")
    vectors = whole_vectors(df.select("vec_id", "label", column), column, dimensions, scale)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return no_vectors(vectors, code="string", error="long", label_error="long", codebooks_sha256="string")
    start = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, dimensions // parts)
    books = Codebooks(start.transpose(1, 0, 2))
    size = len(first)
    for _ in range(rounds):
        now = books

        def cells(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for number, (part, code, _) in enumerate(now.codes(block)):
                yield number * size + code, part

        counts, sums = cell_sums(vectors, cells, parts * size, dimensions // parts)
        after = means(counts, sums, now.entries.reshape(parts * size, -1))
        books = Codebooks(after.reshape(now.entries.shape))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes, errors = zip(*[(code, error) for _, code, error in books.codes(matrix(batch))])
            names = [row.tobytes().hex() for row in np.stack(codes, axis=1).astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(names), pa.array(sum(errors))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = [f"{name} {vectors.schema[name].dataType.simpleString()}" for name in ("vec_id", "label")]
    coded = stored(vectors.mapInArrow(run, ", ".join([*kinds, "code string", "error long"])), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(digest_text(books.entries)).hexdigest()
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes for the whole ``embeddings`` table."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
