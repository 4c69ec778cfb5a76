"""Driver analyses: driving time, long-day streaks, breaks, shifts, rating change.

A driven ride is a request_id with dispatch, pickup and dropoff rows; its
driving time is dropoff minus pickup, assigned wholly to the dropoff date.
Windows are always partitioned by driver *and* a calendar bucket, or run over
one row per driver and date, so a driver with a very large share of the rides
never lands in a single task with all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.geo import great_circle_miles
from ridelens.functions.time import day_label, days_between, midnight, month_label, zero_interval
from ridelens.operators.joins import broadcast_if_small, materialize
from ridelens.operators.relational import count_if, first_activity_cutoff
from ridelens.operators.sequences import (
    consecutive_runs_of,
    date_islands,
    next_start_gap,
    overlapping_pairs,
)
from ridelens.plans.facts import driven_rides, places, with_endpoints
from ridelens.sources.tables import RideTables, load_tables

LONG_DAY = dt.timedelta(hours=12)
SHORT_BREAK = dt.timedelta(minutes=15)
SHIFT_REST = dt.timedelta(hours=8)
MICROSECOND = dt.timedelta(microseconds=1)
CHOICES_PER_TASK = 500_000  # choices of breaks that one task combines


def ride_timeline(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """One row per driven ride: driver, pickup and dropoff times and duration."""
    t = load_tables(spark, tables)
    return driven_rides(t).select(
        "request_id", "driver_id", "pickup_at", "dropoff_at", "duration"
    )


def _daily(t: RideTables) -> DataFrame:
    return (
        driven_rides(t)
        .groupBy("driver_id", F.to_date("dropoff_at").alias("day"))
        .agg(F.sum("duration").alias("driving"), F.count(F.lit(1)).alias("rides"))
    )


def driver_daily_driving(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Driving time and ride count per driver and dropoff date (negative durations included)."""
    return _daily(load_tables(spark, tables))


def _long_days(t: RideTables, long_day: dt.timedelta) -> DataFrame:
    return _daily(t).where(F.col("driving") > F.lit(long_day))


def long_day_streaks(
    spark: SparkSession, tables: str | RideTables, long_day: dt.timedelta = LONG_DAY, n: int = 3
) -> DataFrame:
    """Every run of ``n`` consecutive dates on which a driver drove strictly more than ``long_day``.

    Columns ``(driver_id, start, day1 .. dayN)`` with each day's driving; runs overlap.
    """
    t = load_tables(spark, tables)
    runs = consecutive_runs_of(_long_days(t, long_day), "driver_id", "day", "driving", n)
    return runs.select(
        "driver_id", "start", *[F.col(f"driving{i}").alias(f"day{i}") for i in range(1, n + 1)]
    )


def ride_next_gap(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Gap from each ride's dropoff to the same driver's next other pickup on that date."""
    t = load_tables(spark, tables)
    return next_start_gap(driven_rides(t), "driver_id", "request_id", "pickup_at", "dropoff_at")


def driver_breaks(
    spark: SparkSession, tables: str | RideTables, short: dt.timedelta = SHORT_BREAK
) -> DataFrame:
    """Per driver and dropoff date: number of breaks, total and longest break, short breaks."""
    gaps = ride_next_gap(spark, tables)
    return gaps.groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("breaks"),
        F.sum("gap").alias("total"),
        count_if(F.col("gap") <= F.lit(short)).alias("short"),
        F.max("gap").alias("longest"),
    )


def _streak_frame(t: RideTables, long_day: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """Three-day streaks, and how often each break length occurs per date of the drivers that have one.

    Breaks are the expensive part (two windows over every ride), and only
    drivers with a streak can appear in the result, so the rides are first
    narrowed to those drivers with a semi join; the driver set is broadcast
    only when its size is proven small. Streaks and breaks are each computed
    once and checkpointed, since several branches of the result read them.
    """
    runs = consecutive_runs_of(_long_days(t, long_day), "driver_id", "day", "driving", 3)
    streaks = materialize(
        runs.select(
            "driver_id",
            "start",
            (F.col("driving1") + F.col("driving2") + F.col("driving3")).alias("driving"),
        )
    )
    streak_drivers = broadcast_if_small(streaks.select("driver_id").distinct())
    rides = driven_rides(t).join(streak_drivers, "driver_id", "left_semi")
    gaps = next_start_gap(rides, "driver_id", "request_id", "pickup_at", "dropoff_at")
    return streaks, materialize(gaps.groupBy("driver_id", "day", "gap").agg(F.count(F.lit(1)).alias("n")))


def _break_choices(streaks: DataFrame, breaks: DataFrame) -> int:
    """How many choices of one distinct break per day the streaks have in all."""
    per_day = breaks.groupBy("driver_id", "day").agg(F.count(F.lit(1)).alias("_k"))
    # A date belongs to the streaks that start on it or up to two dates before.
    placed = per_day.select("driver_id", F.explode(F.array(*[F.date_sub("day", i) for i in range(3)])).alias("start"), "_k")
    per_start = placed.groupBy("driver_id", "start").agg(F.product("_k").alias("_k"))
    return int(per_start.join(streaks, ["driver_id", "start"]).agg(F.sum("_k")).first()[0] or 0)


def fatigue_streaks(
    spark: SparkSession,
    tables: str | RideTables,
    long_day: dt.timedelta = LONG_DAY,
    short: dt.timedelta = SHORT_BREAK,
    grain: str = "combination",
) -> DataFrame:
    """Drivers with three consecutive long days, with every combination of their daily breaks.

    For a streak, each choice of one break from each of its three days (a day
    without breaks contributes NULL) gives a total ``breaks``; only drivers
    with at least one short break on any date are listed. Identical rows are
    returned once with ``copies``: the number of choices giving that total,
    times the driver's number of short breaks.

    Equal break lengths of a day are counted first, and the three days are
    combined one at a time with the counts multiplied and re-aggregated by
    total, so the work follows the distinct totals, not the raw product.
    Few streaks and breaks make very many rows, so the streaks are dealt out to
    tasks by the number of choices, not by their own size.
    Columns ``(driver, start, driving, breaks, copies)``.

    ``grain="streak"`` returns one row per streak instead (see
    ``fatigue_streaks_by_streak``), whose size does not grow with the number
    of breaks.
    """
    if grain == "streak":
        return fatigue_streaks_by_streak(spark, tables, long_day, short)
    if grain != "combination":
        raise ValueError(f"grain must be 'combination' or 'streak', not {grain!r}")
    t = load_tables(spark, tables)
    streaks, breaks = _streak_frame(t, long_day)
    short_counts = (
        breaks.where(F.col("gap") <= F.lit(short)).groupBy("driver_id").agg(F.sum("n").alias("_short"))
    )
    acc = streaks.join(short_counts, "driver_id", "inner").select(
        "driver_id",
        "start",
        "driving",
        F.col("_short").alias("_copies"),
        zero_interval().alias("breaks"),
    )
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), _break_choices(streaks, breaks) // CHOICES_PER_TASK)
    acc = acc.repartition(tasks, "driver_id", "start")
    keys = ["driver_id", "start", "driving"]
    for offset in range(3):
        day = breaks.select(
            "driver_id",
            F.date_sub("day", offset).alias("start"),
            F.col("gap").alias("_g"),
            F.col("n").alias("_n"),
        )
        acc = (
            acc.join(day, ["driver_id", "start"], "left")
            .select(
                *keys,
                (F.col("breaks") + F.col("_g")).alias("breaks"),
                (F.col("_copies") * F.coalesce(F.col("_n"), F.lit(1))).alias("_copies"),
            )
            .groupBy(*keys, "breaks")
            .agg(F.sum("_copies").alias("_copies"))
        )
    return acc.select(
        F.col("driver_id").alias("driver"),
        day_label(F.col("start")).alias("start"),
        "driving",
        "breaks",
        F.col("_copies").cast("bigint").alias("copies"),
    )


def fatigue_streaks_by_streak(
    spark: SparkSession,
    tables: str | RideTables,
    long_day: dt.timedelta = LONG_DAY,
    short: dt.timedelta = SHORT_BREAK,
) -> DataFrame:
    """One row per three-long-day streak of drivers with a short break, with total break time.

    ``breaks`` sums every break of rides dropped off on the streak's three days,
    NULL when there are none. Columns ``(driver, start, driving, breaks)``.
    """
    days = fatigue_breaks_by_day(spark, tables, long_day, short)
    totals = F.filter(F.array("total1", "total2", "total3"), lambda x: x.isNotNull())
    breaks = F.aggregate(totals, zero_interval(), lambda a, x: a + x)
    return days.select("driver", "start", "driving", F.when(F.size(totals) > 0, breaks).alias("breaks"))


def fatigue_breaks_by_day(
    spark: SparkSession,
    tables: str | RideTables,
    long_day: dt.timedelta = LONG_DAY,
    short: dt.timedelta = SHORT_BREAK,
) -> DataFrame:
    """One row per three-long-day streak with each day's breaks side by side.

    Only drivers with a short break on any date are listed. For day N of the
    streak, ``breaksN`` counts the breaks, ``totalN`` is their sum (NULL when
    there are none) and ``shortN`` counts the short ones. Columns ``(driver,
    start, driving, breaks1, total1, short1, ..)``.
    """
    streaks, breaks = _streak_frame(load_tables(spark, tables), long_day)
    is_short = F.col("gap") <= F.lit(short)
    has_short = breaks.where(is_short).select("driver_id").distinct()
    daily = breaks.groupBy("driver_id", "day").agg(
        F.sum("n").alias("breaks"),
        F.sum(F.col("gap") * F.col("n")).alias("total"),
        F.sum(F.when(is_short, F.col("n")).otherwise(0)).alias("short"),
    )
    # A date is day 1, 2 or 3 of the streaks that start on it or up to two dates before.
    placed = daily.withColumn("_nth", F.explode(F.array(*[F.lit(n) for n in (1, 2, 3)]))).withColumn(
        "start", F.date_sub("day", F.col("_nth") - 1)
    )
    columns = [f"{name}{n}" for n in (1, 2, 3) for name in ("breaks", "total", "short")]
    by_start = placed.groupBy("driver_id", "start").agg(
        *[F.max(F.when(F.col("_nth") == int(c[-1]), F.col(c[:-1]))).alias(c) for c in columns]
    )
    return (
        streaks.join(has_short, "driver_id", "left_semi")
        .join(by_start, ["driver_id", "start"], "left")
        .select(
            F.col("driver_id").alias("driver"),
            day_label(F.col("start")).alias("start"),
            "driving",
            *[F.col(c) if c.startswith("total") else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns],
        )
    )


def _completed_dispatched(t: RideTables) -> DataFrame:
    return (
        t.select("request", "request_id", "datetime")
        .join(t.select("dispatch", "request_id", "driver_id"), "request_id")
        .join(t.select("dropoff", "request_id"), "request_id")
    )


def driver_rating_cutoff(
    spark: SparkSession, tables: str | RideTables, offset_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Drivers with completed rides on at least ``min_days`` request dates, their first date and cutoff."""
    t = load_tables(spark, tables)
    return first_activity_cutoff(_completed_dispatched(t), "driver_id", "datetime", offset_days, min_days)


def _early_late(t: RideTables, offset_days: int, min_days: int) -> DataFrame:
    """Per qualified driver: early/late rating means, counts and rating-row counts.

    One pass over the completed rides: they are reduced to one row per driver,
    request date and "exactly at midnight" flag (ride count, rating sum and
    counts), which is all both the cutoff and the early/late split need. The
    cutoffs come from that small table, and the join back to it sees at most
    two rows per driver and date.
    """
    rides = _completed_dispatched(t).join(
        t.select("driverrating", "request_id", "rating", F.lit(1).alias("_row")),
        "request_id",
        "left",
    )
    day = F.to_date("datetime")
    per_day = rides.groupBy(
        "driver_id", day.alias("day"), (F.col("datetime") == midnight(day)).alias("at_midnight")
    ).agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"), F.count("_row").alias("_rows")
    )
    cut = (
        per_day.groupBy("driver_id")
        .agg(F.min("day").alias("first_day"), F.count_distinct("day").alias("active_days"))
        .where(F.col("active_days") >= min_days)
        .select("driver_id", F.date_add("first_day", offset_days).alias("cutoff"))
    )
    j = per_day.join(cut, "driver_id")
    early = F.col("day") < F.col("cutoff")
    late = (F.col("day") > F.col("cutoff")) | (
        (F.col("day") == F.col("cutoff")) & ~F.col("at_midnight")
    )
    agg = j.groupBy("driver_id").agg(
        F.sum(F.when(early, F.col("_sum"))).alias("_es"),
        F.sum(F.when(early, F.col("_n"))).alias("_en"),
        F.sum(F.when(early, F.col("_rows"))).alias("_er"),
        F.sum(F.when(late, F.col("_sum"))).alias("_ls"),
        F.sum(F.when(late, F.col("_n"))).alias("_ln"),
        F.sum(F.when(late, F.col("_rows"))).alias("_lr"),
    )
    zero = F.lit(0).cast("bigint")
    return agg.where((F.coalesce("_er", zero) + F.coalesce("_lr", zero)) > 0).select(
        "driver_id",
        (F.col("_es") / F.col("_en")).cast("double").alias("early"),
        F.coalesce(F.col("_en"), zero).cast("bigint").alias("early_n"),
        (F.col("_ls") / F.col("_ln")).cast("double").alias("late"),
        F.coalesce(F.col("_ln"), zero).cast("bigint").alias("late_n"),
    )


def driver_rating_early_late(
    spark: SparkSession, tables: str | RideTables, offset_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Per qualified driver, mean rating and rating count strictly before and after the cutoff.

    The cutoff is midnight of the first active date plus ``offset_days``; a ride
    requested exactly at the cutoff counts in neither window. Drivers with no
    rating row in either window are absent.
    """
    return _early_late(load_tables(spark, tables), offset_days, min_days)


def driver_improvement(
    spark: SparkSession, tables: str | RideTables, offset_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Early versus late average ratings of drivers, grouped by whether they were trained.

    Per-driver means are averaged with each driver weighted equally. ``count``
    is the number of entering drivers that have a driver row; ``type`` is NULL
    for drivers without a row or a training value. Ordered false, true, NULL.
    """
    t = load_tables(spark, tables)
    per_driver = _early_late(t, offset_days, min_days)
    return (
        per_driver.join(
            t.select("driver", "driver_id", F.col("driver_id").alias("_known"), "trained"),
            "driver_id",
            "left",
        )
        .groupBy(F.col("trained").alias("type"))
        .agg(
            F.count("_known").alias("count"),
            F.avg("early").alias("early"),
            F.avg("late").alias("late"),
        )
        .orderBy(F.col("type").asc_nulls_last())
    )


def overlapping_rides(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Pairs of one driver's rides whose [pickup, dropoff) intervals share time, with the overlap."""
    t = load_tables(spark, tables)
    return overlapping_pairs(
        driven_rides(t), "driver_id", "request_id", "pickup_at", "dropoff_at"
    ).select(
        "driver_id",
        F.col("request_id_a").alias("request_a"),
        F.col("request_id_b").alias("request_b"),
        "overlap",
    )


def driver_shift_spans(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per driver and pickup date: first pickup, last dropoff, rides, driving, span and idle time."""
    t = load_tables(spark, tables)
    per = (
        driven_rides(t)
        .groupBy("driver_id", F.to_date("pickup_at").alias("day"))
        .agg(
            F.min("pickup_at").alias("first_pickup"),
            F.max("dropoff_at").alias("last_dropoff"),
            F.count(F.lit(1)).alias("rides"),
            F.sum("duration").alias("driving"),
        )
    )
    span = F.col("last_dropoff") - F.col("first_pickup")
    return per.select(
        "driver_id",
        "day",
        "first_pickup",
        "last_dropoff",
        "rides",
        "driving",
        span.alias("span"),
        (span - F.col("driving")).alias("idle"),
    )


def longest_long_day_run(
    spark: SparkSession, tables: str | RideTables, long_day: dt.timedelta = LONG_DAY
) -> DataFrame:
    """Per driver with a long day: the longest run of consecutive long days, its start, and the run count."""
    t = load_tables(spark, tables)
    islands = date_islands(_long_days(t, long_day).select("driver_id", "day"), "driver_id", "day")
    return islands.groupBy("driver_id").agg(
        F.max("length").alias("longest"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("start"),
        F.count(F.lit(1)).alias("runs"),
    )


def driver_scorecard(
    spark: SparkSession, tables: str | RideTables, long_day: dt.timedelta = LONG_DAY
) -> DataFrame:
    """One row per driver row: rides, driving time, long days, streaks, mean rating, billings."""
    t = load_tables(spark, tables)
    dispatched = (
        t.select("dispatch", "request_id", "driver_id")
        .join(t.select("dropoff", "request_id", F.lit(1).alias("_done")), "request_id", "left")
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
        .join(t.select("driverrating", "request_id", "rating"), "request_id", "left")
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("dispatched"),
            F.count("_done").alias("completed"),
            F.avg("rating").alias("avg_rating"),
            F.sum("amount").alias("billed"),
        )
    )
    daily = _daily(t)
    driving = daily.groupBy("driver_id").agg(
        F.sum("driving").alias("driving"),
        count_if(F.col("driving") > F.lit(long_day)).alias("long_days"),
    )
    streaks = (
        consecutive_runs_of(
            daily.where(F.col("driving") > F.lit(long_day)), "driver_id", "day", "driving", 3
        )
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("streaks"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        t.select("driver", "driver_id", "trained")
        .join(dispatched, "driver_id", "left")
        .join(driving, "driver_id", "left")
        .join(streaks, "driver_id", "left")
        .select(
            "driver_id",
            "trained",
            F.coalesce("dispatched", zero).alias("dispatched"),
            F.coalesce("completed", zero).alias("completed"),
            F.coalesce("driving", zero_interval()).alias("driving"),
            F.coalesce("long_days", zero).alias("long_days"),
            F.coalesce("streaks", zero).alias("streaks"),
            "avg_rating",
            F.coalesce("billed", F.lit(0).cast("decimal(22,2)")).alias("billed"),
        )
    )


def driver_rating_trend(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Least-squares slope of each driver's ratings against days since their first rated ride.

    The slope does not depend on where x starts, so x is measured from a fixed
    epoch and the regression runs as one streaming aggregate per driver.
    Drivers need two rated rides at two distinct times.
    """
    t = load_tables(spark, tables)
    rated = (
        t.select("request", "request_id", "datetime")
        .join(t.select("dispatch", "request_id", "driver_id"), "request_id")
        .join(t.driverrating.where(F.col("rating").isNotNull()), "request_id")
    )
    x = days_between(F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"), F.col("datetime"))
    return (
        rated.groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(F.col("rating").cast("double"), x).alias("slope"),
            F.avg("rating").alias("mean_rating"),
            F.min("datetime").alias("_first"),
            F.max("datetime").alias("_last"),
        )
        .where((F.col("n") >= 2) & (F.col("_first") < F.col("_last")))
        .select("driver_id", "n", "slope", "mean_rating")
    )


def driver_empty_miles(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per driver and request month, miles with a client and miles driven empty to the next ride.

    The next ride is the driver's other ride picked up first at or after the
    dropoff on its date. The gap to it gives its pickup time, so it is found
    with an equality join on driver and pickup; of rides picked up at one
    moment only the first two can be anyone's next ride.
    """
    t = load_tables(spark, tables)
    requests = t.select("request", "request_id", "datetime", "source", "destination")
    rides = driven_rides(t).join(requests, "request_id")
    gaps = next_start_gap(rides, "driver_id", "request_id", "pickup_at", "dropoff_at")
    same_moment = Window.partitionBy("driver_id", "pickup_at").orderBy("request_id")
    starts = (
        rides.withColumn("place_in_line", F.row_number().over(same_moment))
        .where("place_in_line <= 2")
        .withColumn("first_id", F.first("request_id").over(same_moment))
        .select(
            "driver_id",
            F.col("pickup_at").alias("next_at"),
            F.col("request_id").alias("next_id"),
            F.col("source").alias("next_source"),
            "place_in_line",
            "first_id",
        )
    )
    place = places(t)
    legs = (
        with_endpoints(rides, place, "left")
        .join(gaps.select("request_id", "gap"), "request_id", "left")
        .withColumn("next_at", F.col("dropoff_at") + F.col("gap"))
        .alias("ride")
        .join(
            starts.alias("next"),
            F.expr(
                "ride.driver_id = next.driver_id AND ride.next_at = next.next_at AND next_id <> request_id"
                " AND (place_in_line = 1 OR first_id = request_id)"
            ),
            "left",
        )
        .join(place.select(F.col("name").alias("next_source"), F.col("location").alias("next_location")), "next_source", "left")
    )
    paid = great_circle_miles(F.col("source_location"), F.col("destination_location"))
    empty = great_circle_miles(F.col("destination_location"), F.col("next_location"))
    return legs.groupBy("ride.driver_id", month_label(F.col("datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid_miles"),
        F.count("next_id").alias("legs"),
        F.coalesce(F.sum(empty), F.lit(0.0)).alias("empty_miles"),
        count_if(F.col("next_id").isNotNull() & empty.isNull()).alias("unknown_legs"),
    )


def driver_peak_driving_24h(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per driver, the most driving within any 24 hours, and the first moment that reaches it.

    Driving in the last 24 hours rises and falls in straight lines that bend
    only where a ride starts or ends, or did so 24 hours before. With a weight
    w for each bend at e, it is the sum of w * (t - e) over bends up to t: two
    running sums, taken over days first so that no window holds all rides of
    a driver.
    """
    t = load_tables(spark, tables)
    bend = lambda c, hours, w: F.struct((F.col(c) + F.lit(dt.timedelta(hours=hours))).alias("at"), F.lit(w).alias("w"))
    bends = (
        driven_rides(t)
        .where("dropoff_at > pickup_at")
        .select(
            "driver_id",
            F.inline(F.array(bend("pickup_at", 0, 1), bend("dropoff_at", 0, -1), bend("pickup_at", 24, -1), bend("dropoff_at", 24, 1))),
        )
        .groupBy("driver_id", "at")
        .agg(F.sum("w").alias("w"))
        .withColumn("day", F.to_date("at"))
        .withColumn("us", F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)), F.col("at")).cast("decimal(20,0)"))
        .withColumn("moment", F.col("w").cast("decimal(17,0)") * F.col("us"))
    )
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = bends.groupBy("driver_id", "day").agg(F.sum("w").alias("w"), F.sum("moment").alias("moment"))
    days = days.select(
        "driver_id",
        "day",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast(kind).alias(f"{c}_before") for c, kind in (("w", "long"), ("moment", "decimal(38,0)"))],
    )
    today = Window.partitionBy("driver_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = bends.join(days, ["driver_id", "day"]).select(
        "driver_id",
        "at",
        "us",
        (
            (F.col("w_before") + F.sum("w").over(today)).cast("decimal(17,0)") * F.col("us")
            - F.col("moment_before")
            - F.sum("moment").over(today)
        ).cast("long").alias("driving"),
    )
    top = running.groupBy("driver_id").agg(F.max(F.struct("driving", -F.col("us"), "at")).alias("top"))
    seconds = (F.col("top.driving").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return top.select(
        "driver_id",
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds).alias("peak"),
        F.col("top.at").alias("until"),
    )


def driver_shifts(spark: SparkSession, tables: str | RideTables, rest: dt.timedelta = SHIFT_REST) -> DataFrame:
    """Each driver's working shifts, parted by rests of at least ``rest``, whatever dates they touch.

    A driver rests while no ride is under way. Rides dropped off at or before
    their pickup are ignored. Columns ``(driver_id, started, ended, rides,
    driving, rested)``: first pickup, last dropoff, number and summed length of
    the rides, and the rest since the shift before (NULL for the first).

    A shift is a session that each ride keeps open until ``rest`` after its
    dropoff. Sessions are first built per driver and pickup hour, then joined
    up per driver, so a busy driver's rides are shared by many tasks.
    """
    def sessions(rows: DataFrame, *keys: str) -> DataFrame:
        # Sessions that touch are merged, so a rest of exactly the limit must leave a gap.
        open_for = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("ended")) + F.lit(rest // MICROSECOND - 1)
        length = F.make_interval(secs=(open_for / F.lit(1_000_000)).cast("decimal(18,6)"))
        return rows.groupBy(*keys, F.session_window("started", length)).agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            F.sum("rides").alias("rides"), F.sum("driving").alias("driving"),
        ).drop("session_window")

    rides = driven_rides(load_tables(spark, tables)).where("dropoff_at > pickup_at").select(
        "driver_id", F.date_trunc("hour", "pickup_at").alias("hour"), F.col("pickup_at").alias("started"),
        F.col("dropoff_at").alias("ended"), F.lit(1).cast("bigint").alias("rides"), F.col("duration").alias("driving"),
    )
    shifts = sessions(sessions(rides, "driver_id", "hour"), "driver_id")
    before = F.lag("ended").over(Window.partitionBy("driver_id").orderBy("started"))
    return shifts.select(
        "driver_id", "started", "ended", "rides", "driving", (F.col("started") - before).alias("rested")
    )
