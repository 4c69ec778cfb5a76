"""Top-k and extreme values without a global window.

A window with no partition key pulls every row into one task. These operators
first reduce the data to its distinct values (an aggregate with map-side
combine), then take the k largest or smallest with ``orderBy().limit(k)``,
which Spark runs as a per-partition top-k merged on one task: at most
``k x partitions`` rows ever meet, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def k_distinct_values(df: DataFrame, col: str, k: int, descending: bool) -> DataFrame:
    """The ``k`` largest (or smallest) distinct non-NULL values of ``col``, column ``col``."""
    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    order = F.col(col).desc() if descending else F.col(col).asc()
    return vals.orderBy(order).limit(k)


def extreme_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the k highest or k lowest distinct values.

    Ties are all kept; with 2k or fewer distinct values every non-NULL row stays.
    The chosen values (at most 2k) are broadcast into a semi join.
    """
    chosen = k_distinct_values(df, col, k, True).union(k_distinct_values(df, col, k, False))
    return df.join(F.broadcast(chosen.distinct()), col, "left_semi").select(*df.columns)


def nth_distinct_values(
    spark: SparkSession, value_counts: DataFrame, col: str, k: int
) -> DataFrame:
    """Rank the k highest and k lowest distinct values of ``col``.

    ``value_counts`` holds one row per distinct value with any further columns.
    Returns ``(side, n, <col>, ...)`` for side 'highest' and 'lowest' and n = 1..k;
    where fewer than n distinct values exist, the value columns are NULL.
    """
    others = [c for c in value_counts.columns if c != col]
    sides = []
    for side, desc in (("highest", True), ("lowest", False)):
        order = F.col(col).desc() if desc else F.col(col).asc()
        top = value_counts.where(F.col(col).isNotNull()).orderBy(order).limit(k)
        # At most k rows reach this aggregate, so the array is bounded by k.
        arr = top.agg(
            F.sort_array(F.collect_list(F.struct(col, *others)), asc=not desc).alias("v")
        )
        sides.append(
            arr.select(F.lit(side).alias("side"), F.posexplode("v").alias("pos", "v")).select(
                "side", (F.col("pos") + 1).cast("int").alias("n"), "v.*"
            )
        )
    ranked = sides[0].union(sides[1])
    skeleton = spark.createDataFrame(
        [(s, n) for s in ("highest", "lowest") for n in range(1, k + 1)], "side string, n int"
    )
    return skeleton.join(ranked, ["side", "n"], "left")


def top_k_with_ties(df: DataFrame, col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``col`` has fewer than ``k`` rows strictly above it, with that rank.

    rank = 1 + number of rows with a strictly larger value, so ties share a rank
    and more than k rows may come back. Only the k largest values (with their
    multiplicities, at most k rows) are ranked, so no global window is needed.
    """
    top_rows = df.select(col).where(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(k)
    threshold = top_rows.agg(F.min(col).alias("_threshold"))
    kept = df.crossJoin(F.broadcast(threshold)).where(F.col(col) >= F.col("_threshold"))
    # Distinct kept values number at most k; rank them by a bounded self join.
    counts = kept.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    a, b = counts.alias("a"), counts.alias("b")
    ranks = (
        a.join(F.broadcast(b), F.col(f"b.{col}") > F.col(f"a.{col}"), "left")
        .groupBy(F.col(f"a.{col}").alias(col))
        .agg((F.lit(1) + F.coalesce(F.sum(F.col("b._n")), F.lit(0))).cast("int").alias(rank_col))
    )
    return kept.drop("_threshold").join(F.broadcast(ranks), col, "inner")
