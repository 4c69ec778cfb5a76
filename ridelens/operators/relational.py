"""Relational building blocks expressed as single-pass aggregates.

Each operator replaces a pattern that would otherwise scan a table several
times (one correlated subquery or one view per period, per rating level or per
side of a cutoff) with one ``groupBy`` whose aggregates are conditional. One
scan, one shuffle, and partial aggregation before the shuffle, so a key that
holds a large share of the rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` where ``cond`` is true; NULL when no row qualifies."""
    return F.sum(F.when(cond, value))


def null_if_zero(c: Column) -> Column:
    return F.when(c != 0, c)


def value_histogram(
    df: DataFrame, keys: list[str], col: str, values: Iterable, prefix: str, zero_as_null: bool
) -> DataFrame:
    """One count column per listed value of ``col``: ``<prefix><value>``.

    NULL values of ``col`` are not counted. With ``zero_as_null`` an empty
    bucket is NULL instead of 0.
    """
    aggs = []
    for v in values:
        c = count_if(F.col(col) == F.lit(v))
        aggs.append((null_if_zero(c) if zero_as_null else c).alias(f"{prefix}{v}"))
    return df.groupBy(*keys).agg(*aggs)


def for_all_groups(df: DataFrame, key: str, subkey: str, witness: Column) -> DataFrame:
    """Relational division: the ``key`` values whose every ``subkey`` group has a witness.

    A group has a witness when ``witness`` is non-NULL on at least one of its
    rows. NULL ``subkey`` values form a group of their own. Two aggregates, no
    anti join: first per (key, subkey), then per key.
    """
    groups = df.groupBy(key, subkey).agg(F.count(witness).alias("_w"))
    return groups.groupBy(key).agg(F.min("_w").alias("_min")).where(F.col("_min") > 0).select(key)


def period_metrics(
    df: DataFrame, keys: list[str], periods: dict[str, Column], measures: dict[str, Column]
) -> DataFrame:
    """Per key, the sum of every measure and the row count within every named period.

    Output columns ``<measure>_<period>`` (NULL when the period has no row)
    and ``n_<period>``. All periods come from one scan and one aggregate,
    instead of one correlated subquery or one view per period.
    """
    aggs = []
    for period, cond in periods.items():
        for name, value in measures.items():
            aggs.append(sum_if(cond, value).alias(f"{name}_{period}"))
        aggs.append(count_if(cond).alias(f"n_{period}"))
    return df.groupBy(*keys).agg(*aggs)


def total_vs_period_average(
    rows: DataFrame, entity: list[str], period: str, value: str
) -> DataFrame:
    """Each entity's total per period beside the period's mean per row.

    Returns ``entity + [period, total, period_avg, at_or_above]``, one row per
    entity and period having any row (``total`` is NULL when all its values
    are NULL). ``period_avg`` averages the non-NULL
    values of all entities in the period. ``at_or_above`` is decided exactly as
    ``total * n >= sum`` on decimals, NULL when either side is missing. The
    per-period statistics are a small aggregate; Spark's adaptive planner
    broadcasts it when its measured size allows.
    """
    totals = rows.groupBy(*entity, period).agg(F.sum(value).alias("total"))
    stats = rows.groupBy(period).agg(
        F.sum(value).alias("_sum"), F.count(value).alias("_n")
    )
    return totals.join(stats, period, "left").select(
        *entity,
        period,
        "total",
        (F.col("_sum").cast("double") / F.col("_n")).alias("period_avg"),
        F.when(F.col("_n") > 0, F.col("total") * F.col("_n") >= F.col("_sum")).alias(
            "at_or_above"
        ),
    )


def first_activity_cutoff(
    df: DataFrame, key: str, ts: str, offset_days: int, min_days: int
) -> DataFrame:
    """Per key active on at least ``min_days`` dates: first date, cutoff date, active dates.

    ``cutoff`` is the first date plus ``offset_days`` calendar days.
    """
    day = F.to_date(ts)
    return (
        df.groupBy(key)
        .agg(F.min(day).alias("first_day"), F.count_distinct(day).alias("active_days"))
        .where(F.col("active_days") >= min_days)
        .select(key, "first_day", F.date_add("first_day", offset_days).alias("cutoff"), "active_days")
    )
