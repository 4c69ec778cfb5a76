"""Operators over ordered events: next-event gaps, consecutive-day runs, overlaps.

All of them partition by an entity and a calendar bucket (a driver and a date,
or a driver's daily rows), so a window never holds more than one entity's
events of one bucket, or one row per calendar day. None of them pairs every
event of a group with every other one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTHS = (dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(days=30))


def next_start_gap(
    intervals: DataFrame, key: str, id_col: str, start: str, end: str
) -> DataFrame:
    """For each interval, the gap from its end to the nearest *other* start at or after it.

    Only starts on the same calendar date as the end are candidates, and the
    interval's own start is excluded. Returns ``(id, key, day, gap)`` for
    intervals with at least one candidate; ``day`` is the date of the end.

    Every interval becomes a start and an end event, dealt out by key, date and
    hour, so that a busy key's date is shared by many tasks. Going back in time
    through an hour, each start learns the start after it, and each end the
    nearest start. Hours pass on their two earliest starts to the hours before
    them, for the ends that have none left in their own.
    """
    def event(at: str, is_start: bool) -> Column:
        return F.struct(F.col(at).alias("_t"), F.lit(is_start).alias("_start"))

    events = intervals.select(
        key, F.col(id_col).alias("_id"), F.inline(F.array(event(start, True), event(end, False)))
    ).withColumns({"_day": F.to_date("_t"), "_hour": F.hour("_t")})
    # Stated here, as the join below would add it to one side only, and both sides should share one shuffle.
    events = events.where("_day IS NOT NULL AND _hour IS NOT NULL")
    # At equal times starts come first: a start right at the end counts. The smallest id comes last,
    # so that the earliest start of an hour (min below) has learned of others at the same time.
    back = Window.partitionBy(key, "_day", "_hour").orderBy(F.desc("_t"), F.desc("_start"), F.desc("_id"))
    earlier_rows, rows_so_far = (back.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    after = F.last(F.when(F.col("_start"), F.col("_t")), ignorenulls=True).over(earlier_rows)
    linked = F.when(F.col("_start"), F.struct("_t", "_id", "_after"))
    events = events.withColumn("_after", after).withColumn("_near", F.last(linked, ignorenulls=True).over(rows_so_far))

    later_hours = Window.partitionBy(key, "_day").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    first = F.struct("_first._t", "_first._id", F.coalesce("_first._after", "_next._t").alias("_after"))
    hours = (
        events.groupBy(key, "_day", "_hour").agg(F.min(linked).alias("_first"))
        .withColumn("_next", F.last("_first", ignorenulls=True).over(later_hours))
        .withColumn("_first", F.when(F.col("_first").isNotNull(), first))
        .withColumn("_later", F.last("_first", ignorenulls=True).over(later_hours))
        .select(key, "_day", "_hour", "_later")
    )

    def other(found: str) -> Column:
        return F.when(F.col(f"{found}._id") != F.col("_id"), F.col(f"{found}._t")).otherwise(F.col(f"{found}._after"))

    gap = F.coalesce(other("_near"), other("_later")) - F.col("_t")
    ends = events.where(~F.col("_start")).join(hours, [key, "_day", "_hour"])
    return ends.select(F.col("_id").alias(id_col), key, F.col("_day").alias("day"), gap.alias("gap")).where("gap IS NOT NULL")


def consecutive_runs_of(days: DataFrame, key: str, day: str, value: str, n: int) -> DataFrame:
    """Every run of ``n`` consecutive dates in ``days`` (one row per key and date).

    Returns ``(key, start, <value>1 .. <value>n)`` for each date that starts
    ``n`` consecutive qualifying dates; runs overlap, so n + 1 dates give two.
    The window holds one row per date of one key.
    """
    w = Window.partitionBy(key).orderBy(day)
    cols = [F.col(value).alias(f"{value}1")]
    for i in range(1, n):
        cols.append(F.lead(value, i).over(w).alias(f"{value}{i + 1}"))
    last = F.lead(day, n - 1).over(w) if n > 1 else F.col(day)
    return (
        days.select(key, F.col(day).alias("start"), last.alias("_last"), *cols)
        .where(F.col("_last") == F.date_add("start", n - 1))
        .drop("_last")
    )


def date_islands(days: DataFrame, key: str, day: str) -> DataFrame:
    """Maximal runs of consecutive dates per key: ``(key, start, length)``.

    Gaps and islands: within a key, ``day - row_number`` is constant along a run.
    """
    w = Window.partitionBy(key).orderBy(day)
    tagged = days.select(
        key, day, F.date_sub(F.col(day), F.row_number().over(w).cast("int")).alias("_island")
    )
    return tagged.groupBy(key, "_island").agg(
        F.min(day).alias("start"), F.count(F.lit(1)).cast("int").alias("length")
    ).drop("_island")


def overlapping_pairs(
    intervals: DataFrame,
    key: str,
    id_col: str,
    start: str,
    end: str,
    widths: tuple[dt.timedelta, ...] = BUCKET_WIDTHS,
) -> DataFrame:
    """Pairs of intervals of one key whose half-open ``[start, end)`` ranges share time.

    Returns ``(key, <id>_a, <id>_b, overlap)`` with a < b and overlap the shared
    length. Time is cut into buckets of several ``widths``, narrow to wide. An
    interval is listed under the buckets it covers, of the first width whose
    next one is at least as long as the interval, so even an absurdly long one
    has few. Every start is listed once per width, and a pair meets in the
    bucket of its later start. The join is bounded by the intervals active in
    one bucket, not by the key's whole history. Empty intervals (end at or
    before start) overlap nothing.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    sizes = [width // dt.timedelta(microseconds=1) for width in widths]

    def micros(c: str) -> Column:
        return F.timestamp_diff("MICROSECOND", epoch, F.col(c))

    def bucket(at: Column) -> Column:
        return F.floor(at / F.col("_w"))

    live = intervals.where(F.col(end) > F.col(start)).select(
        key, F.col(id_col).alias("_id"), F.col(start).alias("_s"), F.col(end).alias("_e")
    )
    length = F.col("_e") - F.col("_s")
    width = F.coalesce(
        *[F.when(length <= F.lit(wider), F.lit(size)) for size, wider in zip(sizes, widths[1:])],
        F.lit(sizes[-1]),
    )
    covering = live.withColumn("_w", width.cast("bigint")).withColumn(
        "_b", F.explode(F.sequence(bucket(micros("_s")), bucket(micros("_e") - 1)))
    )
    starting = (
        live.select(
            key, F.col("_id").alias("_id2"), F.col("_s").alias("_s2"), F.col("_e").alias("_e2"),
            F.explode(F.array(*[F.lit(size).cast("bigint") for size in sizes])).alias("_w"),
        )
        .withColumn("_b", bucket(micros("_s2")))
    )
    later_start = (F.col("_s2") > F.col("_s")) | (
        (F.col("_s2") == F.col("_s")) & (F.col("_id2") > F.col("_id"))
    )
    pairs = covering.join(starting, [key, "_w", "_b"]).where((F.col("_s2") < F.col("_e")) & later_start)
    return pairs.select(
        key,
        F.least("_id", "_id2").alias(f"{id_col}_a"),
        F.greatest("_id", "_id2").alias(f"{id_col}_b"),
        (F.least("_e", "_e2") - F.greatest("_s", "_s2")).alias("overlap"),
    )
