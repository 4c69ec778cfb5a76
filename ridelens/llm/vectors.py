"""Whole-number vectors in numpy blocks, shared by the vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text import stored

# Squared distances between vectors of up to 64 components of this size are exact in doubles too.
LARGEST = 1 << 22


def whole_vectors(df: DataFrame, column: str, dimensions: int, scale: int) -> DataFrame:
    """Rows of ``df`` with a usable vector, each component ``x`` as ``floor(scale * x)`` in ``vector``.

    A vector is usable if it has exactly ``dimensions`` components and none is
    NULL, NaN or infinite. A whole number beyond ``LARGEST`` stops the job with
    an error, as distances to it could be wrong. ``df`` must have no column
    ``vector`` of its own. The table is written once, since every round of
    learning reads it again.
    """
    def whole(x):
        number = F.floor(scale * x.cast("double"))
        return F.when(F.abs(number) <= LARGEST, number).otherwise(
            F.raise_error(F.lit("vector component too large")).cast("bigint")
        ).cast("int")

    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = df.where((F.size(column) == dimensions) & finite)
    rest = [name for name in df.columns if name != column]
    return stored(kept.select(*rest, F.transform(column, whole).alias("vector")), "whole_vectors")


def no_vectors(vectors: DataFrame, **columns: str) -> DataFrame:
    """The result for a table without usable vectors: ``vec_id`` and the other columns, no rows."""
    return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in columns.items()])


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    flat = batch.column("vector").flatten().to_numpy()
    return flat.reshape(batch.num_rows, -1).astype(np.int64)


def cell_sums(
    vectors: DataFrame, assign: Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]], cells: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """How many rows fall into each of ``cells`` cells, and their componentwise sums.

    ``assign`` turns a block of vectors into cell numbers and the ``width``
    components to add up there, once or several times. A task returns one row
    per cell at most, whatever it reads, so the size of a cell doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(cells, np.int64), np.zeros((cells, width), np.int64)
        for batch in filter(len, batches):
            for cell, rows in assign(matrix(batch)):
                order = np.argsort(cell, kind="stable")
                found, starts, times = np.unique(cell[order], return_index=True, return_counts=True)
                counts[found] += times
                sums[found] += np.add.reduceat(rows[order], starts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cell": used, "n": counts[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))}
        )

    parts = vectors.select("vector").mapInArrow(run, "cell long, n long, sums array<long>")
    totals = parts.groupBy("cell").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    counts, sums = np.zeros(cells, np.int64), np.zeros((cells, width), np.int64)
    for cell, n, *values in totals.collect():
        counts[cell], sums[cell] = n, values
    return counts, sums


def means(counts: np.ndarray, sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise means, rounded down; a cell without rows stays as it was."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], before)


def digest_text(numbers: np.ndarray) -> bytes:
    """The numbers in decimal, joined by commas."""
    return ",".join(map(str, numbers.ravel().tolist())).encode()
