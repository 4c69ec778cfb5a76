"""Centroid clusters and vector codes against plain versions, on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ridelens.llm.centroid_clusters import cluster_vectors
from ridelens.llm.vector_codes import compress_vectors, nearest_entries, neighbour_lists

SCHEMA = "vec_id long, vector string, label int, cluster string, embedding array<float>"


def made_up_vectors(n: int) -> list[tuple]:
    """Vectors with ties and repeats, rows without a usable vector, and clashing column names."""
    draw = np.random.default_rng(3)
    rows = [(i, "x", i % 5 or None, "y", (draw.integers(-3, 4, 8) / 7).tolist()) for i in range(n)]
    rows += [(n + i, "x", 1, "y", rows[2][-1]) for i in range(4)]
    bad = [None, [], [0.5] * 7, [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [float("-inf")] + [0.5] * 7]
    return rows + [(n + 10 + i, None, None, None, vector) for i, vector in enumerate(bad)]


def usable(rows: list[tuple], scale: int) -> tuple[list[int], list[int], np.ndarray]:
    kept = [r for r in rows if r[4] is not None and len(r[4]) == 8 and all(x is not None and np.isfinite(x) for x in r[4])]
    vectors = np.floor(scale * np.array([r[4] for r in kept], np.float32).astype(float)).astype(int)
    return [r[0] for r in kept], [r[2] for r in kept], vectors


def learned(vectors: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centre, squared distance and the centres after some rounds, all pairs compared."""
    centres = start.copy()
    for last in [False] * rounds + [True]:
        apart = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        if last:
            return apart.argmin(axis=1), apart.min(axis=1), centres
        for c in range(len(centres)):
            mine = vectors[apart.argmin(axis=1) == c]
            if len(mine):
                centres[c] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize("n", [90, 3])
def test_clusters_match_all_pairs(spark, n):
    rows = made_up_vectors(n)
    ids, _, vectors = usable(rows, 256)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    near, apart, centres = learned(vectors, vectors[order[:12]], 3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.vec_id: r for r in cluster_vectors(df, dimensions=8, clusters=12, rounds=3).collect()}
    assert sorted(got) == ids
    for i, c, d in zip(ids, near, apart):
        digest = hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
        assert tuple(got[i])[1:] == (c, d, apart[near == c].sum(), apart.sum(), digest)


@pytest.mark.parametrize("n", [90, 3])
def test_codes_match_all_pairs(spark, n):
    rows = made_up_vectors(n)
    ids, labels, vectors = usable(rows, 1024)
    parts = [learned(part, part[:20], 2) for part in np.split(vectors, 2, axis=1)]
    errors = parts[0][1] + parts[1][1]
    books = ",".join(str(x) for _, _, centres in parts for x in centres.ravel())
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.vec_id: r for r in compress_vectors(df, dimensions=8, parts=2, entries=20, rounds=2).collect()}
    assert sorted(got) == ids
    for k, i in enumerate(ids):
        same = sum(e for e, label in zip(errors, labels) if label == labels[k])
        code = f"{parts[0][0][k]:02x}{parts[1][0][k]:02x}"
        assert tuple(got[i])[1:] == (code, errors[k], same, hashlib.sha256(books.encode()).hexdigest())


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_search_finds_the_first_of_the_nearest_entries(size):
    draw = np.random.default_rng(size)
    for spread in (2, 1000):
        points, entries = draw.integers(-spread, spread, (300, 5)), draw.integers(-spread, spread, (size, 5))
        apart = ((points[:, None] - entries) ** 2).sum(axis=2)
        found, distance = nearest_entries(points, entries, *neighbour_lists(entries))
        assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_tables_without_usable_vectors_give_no_rows(spark):
    for rows in ([], made_up_vectors(3)[-6:]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert cluster_vectors(df, dimensions=8).count() == compress_vectors(df, dimensions=8).count() == 0
        assert len(cluster_vectors(df, dimensions=8).columns) == 6
