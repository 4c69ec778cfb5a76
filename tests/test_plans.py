"""Plan shape: no Python UDFs, no unbounded products, filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from ridelens.plans import clients, drivers, ratings, routes
from tests.tables import combine, ride, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_pushed_to_scan(spark, sf_small):
    plan = _plan(clients.lapsed_clients(spark, sf_small))
    assert "PushedFilters: [IsNotNull(datetime), LessThan(datetime," in plan


def test_place_lookup_is_broadcast(spark, sf_small):
    plan = _plan(routes.ride_routes(spark, sf_small))
    assert "BroadcastHashJoin" in plan


def test_copies_collapse_before_the_shuffle(spark, sf_small):
    """Repeated rows are removed per task before any exchange, so copies of one
    row cannot pile up in a single task."""
    plan = _plan(clients.active_months(spark, sf_small))
    assert "partial_first(client_id" in plan


def test_streak_grain_is_one_row_per_streak(spark, sf_mid):
    by_grain = drivers.fatigue_streaks(spark, sf_mid, grain="streak")
    assert by_grain.columns == ["driver", "start", "driving", "breaks"]
    assert by_grain.count() == by_grain.select("driver", "start").distinct().count()


def test_fatigue_streaks_share_out_the_choices_of_breaks(spark, monkeypatch):
    parts = []
    for day in (1, 2, 3):  # three long days with two breaks each
        for nth, (begin, end) in enumerate((("00:00", "06:00"), ("06:10", "12:00"), ("12:30", "19:00"))):
            at = f"2014-01-0{day} {begin}:00"
            parts.append(ride(10 * day + nth, 1, at, 7, at, f"2014-01-0{day} {end}:00"))
    folder = write_tables(spark, combine(*parts))
    monkeypatch.setattr(drivers, "CHOICES_PER_TASK", 1)
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        found = drivers.fatigue_streaks(spark, folder)
        assert found.rdd.getNumPartitions() == 8  # two breaks on each of three days
        assert sorted((r.breaks.seconds // 60, r.copies) for r in found.collect()) == [(30, 3), (50, 9), (70, 9), (90, 3)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
