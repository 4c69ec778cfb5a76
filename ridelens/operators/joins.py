"""Join helpers: size-checked broadcast and the ride fact joins.

Broadcasting ships a whole table to every executor, so it is only safe for a
side whose size is bounded. ``broadcast_if_small`` checks the bound at run time
by counting at most ``max_rows + 1`` rows, and otherwise leaves the join to
Spark's planner (sort-merge join, with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import checkpoint_dir

# Default bound on rows shipped to every executor by an explicit broadcast.
BROADCAST_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate results that several branches of a plan
    read: the branches then scan the checkpoint instead of recomputing the
    inputs, and a lost executor does not replay the whole lineage. The data
    goes to the folder the session names in ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)
