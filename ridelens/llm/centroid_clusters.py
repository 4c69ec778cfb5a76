"""K-means clusters of whole-number vectors, with distances from lookup tables.

Small whole numbers repeat: a block of vectors holds few different values in a
dimension. So the squared difference between each value that occurs and each
centroid is worked out once per dimension, and a vector's distances are sums of
rows looked up in these tables. A table covers one dimension of one block, which
bounds its size for any data. Everything is whole-number arithmetic: the result
doesn't depend on how the rows are dealt out.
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

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
BLOCK = 2048  # vectors handled at a time, so that tables and sums stay in the processor's cache


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first one) and the squared distance to it."""
    nearest = np.empty(len(vectors), np.int64)
    distance = np.empty(len(vectors), np.int64)
    for start in range(0, len(vectors), BLOCK):
        block = vectors[start : start + BLOCK]
        total = np.zeros((len(block), len(centroids)), np.int64)
        for d in range(block.shape[1]):
            values, place = np.unique(block[:, d], return_inverse=True)
            total += np.take((values[:, None] - centroids[:, d]) ** 2, place, axis=0)
        best = total.argmin(axis=1)
        nearest[start : start + BLOCK] = best
        distance[start : start + BLOCK] = total[np.arange(len(block)), best]
    return nearest, distance


def cluster_vectors(
    df: DataFrame,
    column: str = "embedding",
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Assign each usable vector of ``df (vec_id, <column>)`` to one of ``clusters`` centroids.

    Components become ``floor(scale * x)``. The first centroids are the vectors
    whose ids have the smallest SHA-256 hashes; each of the ``rounds`` replaces
    them by the means of their vectors, rounded down. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``.

    Rows with a NULL, short, long, incomplete or non-finite vector are left
    out, and so are other columns. Repeated rows count each. With fewer vectors
    than ``clusters`` each starts a centroid of its own; equal ones leave some
    of them empty. An empty table gives an empty one.
    """
    vectors = whole_vectors(df.select("vec_id", column), column, dimensions, scale)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return no_vectors(
            vectors, cluster="int", distance="long", cluster_inertia="long", inertia="long", centroid_sha256="string"
        )
    centroids = np.array([r.vector for r in first], np.int64)
    for _ in range(rounds):
        now = centroids
        counts, sums = cell_sums(
            vectors, lambda block: [(nearest_centroids(block, now)[0], block)], len(now), dimensions
        )
        centroids = means(counts, sums, now)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest, distance = nearest_centroids(matrix(batch), centroids)
            columns = [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    placed = stored(placed, "vector_clusters")
    inertia = placed.groupBy("cluster").agg(F.sum("distance")).collect()  # one row per centroid
    total = sum(row[1] for row in inertia)
    facts = [(c, n, total, hashlib.sha256(digest_text(centroids[c])).hexdigest()) for c, n in inertia]
    facts = df.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
