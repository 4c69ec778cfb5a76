"""Words, shingles and table access shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.storage import job_dir

# A word is a run of anything but the six ASCII white-space characters.
SPACES = r"[ \t-\r]+"

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it from there.

    Later steps then read the files: nothing upstream runs again, and a lost
    executor costs only the tasks it was running.
    """
    path = f"{job_dir(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``lower`` changes A-Z only. NULL has no words."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _FACTOR + hashes[i : i + n]
    return mix(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle, an empty one none."""
    hashes = word_hashes(words_of(text))
    return np.unique(shingle_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas inside read it."""
    return F.transform(F.array(value), body)[0]
