"""Sequence operators against brute force on many random cases.

Each case is a handful of rides of a few drivers; all cases run in one Spark
job, kept apart by driver id. Times are drawn from a coarse grid so that equal
times, zero and negative durations and overnight rides all occur.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridelens.operators.sequences import (
    BUCKET_WIDTHS,
    consecutive_runs_of,
    date_islands,
    next_start_gap,
    overlapping_pairs,
)

BASE = dt.datetime(2014, 3, 1, 20, 0)
DURATIONS = [-30, 0, 5, 30, 60, 150, 600, 1500]


def _random_rides(seed: int, cases: int = 300):
    rng = random.Random(seed)
    rides = []
    rid = 0
    for case in range(cases):
        for d in range(rng.randint(1, 3)):
            driver = case * 10 + d
            for _ in range(rng.randint(1, 10)):
                rid += 1
                start = BASE + dt.timedelta(minutes=15 * rng.randint(0, 40))
                end = start + dt.timedelta(minutes=rng.choice(DURATIONS))
                rides.append((rid, driver, start, end))
    return rides


def _frame(spark, rides):
    return spark.createDataFrame(
        rides, "request_id bigint, driver_id bigint, pickup_at timestamp_ntz, dropoff_at timestamp_ntz"
    )


def test_next_start_gap_matches_brute_force(spark):
    rides = _random_rides(7)
    got = {
        r.request_id: (r.driver_id, r.day, r.gap)
        for r in next_start_gap(_frame(spark, rides), "driver_id", "request_id", "pickup_at", "dropoff_at").collect()
    }
    want = {}
    for rid, driver, _, end in rides:
        gaps = [
            s2 - end
            for rid2, driver2, s2, _ in rides
            if driver2 == driver and rid2 != rid and s2 >= end and s2.date() == end.date()
        ]
        if gaps:
            want[rid] = (driver, end.date(), min(gaps))
    assert got == want


@pytest.mark.parametrize("widths", [BUCKET_WIDTHS, (dt.timedelta(minutes=10), dt.timedelta(minutes=40))])
def test_overlapping_pairs_match_brute_force(spark, widths):
    rides = _random_rides(11)
    # Clock errors of days and years, also beside each other.
    for i, days in enumerate([2, 29, 31, 400, 4000]):
        rides.append((90_000 + i, 10, BASE - dt.timedelta(days=days / 2), BASE + dt.timedelta(days=days / 2)))
    got = sorted(
        (r.driver_id, r.request_id_a, r.request_id_b, r.overlap)
        for r in overlapping_pairs(
            _frame(spark, rides), "driver_id", "request_id", "pickup_at", "dropoff_at",
            widths=widths,
        ).collect()
    )
    want = []
    for i, (a, da, sa, ea) in enumerate(rides):
        for b, db, sb, eb in rides[i + 1:]:
            if da != db or ea <= sa or eb <= sb:
                continue
            lo, hi = max(sa, sb), min(ea, eb)
            if lo < hi:
                want.append((da, min(a, b), max(a, b), hi - lo))
    assert got == sorted(want)


def test_runs_and_islands_match_brute_force(spark):
    rng = random.Random(3)
    days = []
    for key in range(200):
        chosen = sorted({dt.date(2014, 1, 1) + dt.timedelta(days=rng.randint(0, 20)) for _ in range(rng.randint(1, 15))})
        days += [(key, d, float(i)) for i, d in enumerate(chosen)]
    df = spark.createDataFrame(days, "k bigint, day date, v double")
    got_runs = sorted(
        (r.k, r.start, r.v1, r.v2, r.v3) for r in consecutive_runs_of(df, "k", "day", "v", 3).collect()
    )
    have = {(k, d): v for k, d, v in days}
    want_runs = sorted(
        (k, d, v, have[(k, d + dt.timedelta(1))], have[(k, d + dt.timedelta(2))])
        for (k, d), v in have.items()
        if (k, d + dt.timedelta(1)) in have and (k, d + dt.timedelta(2)) in have
    )
    assert got_runs == want_runs
    got_islands = sorted((r.k, r.start, r.length) for r in date_islands(df, "k", "day").collect())
    want_islands = sorted(
        (k, d, next(n for n in range(1, 40) if (k, d + dt.timedelta(n)) not in have))
        for (k, d) in have
        if (k, d - dt.timedelta(1)) not in have
    )
    assert got_islands == want_islands


def test_great_circle_symmetry_and_known_values(spark):
    from ridelens.functions.geo import great_circle_miles

    pts = spark.createDataFrame(
        [((0.0, 0.0), (0.0, 1.0)), ((-79.4, 43.7), (-73.6, 45.5)), ((10.0, 20.0), (10.0, 20.0)),
         ((0.0, 0.0), (180.0, 0.0)), (None, (1.0, 1.0)), ((1.0, None), (1.0, 1.0))],
        "p struct<lon double, lat double>, q struct<lon double, lat double>",
    )
    out = pts.select(
        great_circle_miles(F.col("p"), F.col("q")).alias("d"),
        great_circle_miles(F.col("q"), F.col("p")).alias("back"),
    ).collect()
    assert abs(out[0].d - 69.0932) < 1e-4
    assert all((r.d is None and r.back is None) or abs(r.d - r.back) < 1e-9 for r in out)
    assert out[2].d == 0.0
    assert abs(out[3].d - 3.141592653589793 * 3958.747716) < 1e-6
    assert out[4].d is None and out[5].d is None
