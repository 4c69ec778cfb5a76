"""Period grids: give every entity a row in every period.

A grid is a product, so its size is entities x periods. The period side is a
set of calendar buckets (months or years of the data), whose count grows with
the time span covered, not with the number of rows; it is broadcast only after
its size is checked, and the entity side is never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import broadcast_if_small, materialize

# Periods (months, years) are a calendar set; 100 years of months is 1,200.
PERIOD_BROADCAST_ROWS = 100_000


def month_series(spark: SparkSession, first: dt.date, n: int, pattern: str = "MM") -> DataFrame:
    """``n`` consecutive months from ``first`` as text labels in column ``month``."""
    return spark.range(n).select(
        F.date_format(
            F.add_months(F.lit(first), F.col("id").cast("int")), pattern
        ).alias("month")
    )


def densify(
    facts: DataFrame,
    entities: DataFrame,
    periods: DataFrame,
    keys: list[str],
    fill: dict[str, Column | object],
) -> DataFrame:
    """Left-join ``facts`` onto every (entity, period) pair and fill the gaps.

    ``entities`` and ``periods`` each hold distinct rows of their key columns;
    ``keys`` are all their columns together. ``fill`` maps a fact column to the
    value used where no fact exists. The period set is computed once and
    checkpointed, so its size check and the grid read the same small result.
    """
    periods = materialize(periods)
    grid = entities.crossJoin(broadcast_if_small(periods, PERIOD_BROADCAST_ROWS))
    out = grid.join(facts, keys, "left")
    for name, value in fill.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out
