"""Hand-worked cases for boundaries, NULL rules and multiplicities.

Each case builds a few rows (names, emails and amounts are made up for the
test), writes them as a table folder and checks the analysis output.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ridelens.plans import clients, drivers, quality, ratings, routes
from tests.tables import combine, money, ride, ts, write_tables

MIN = dt.timedelta(minutes=1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_active_months_counts_months_and_collects_orphans(spark):
    t = combine(
        {"client": [(1, "Ann", "Lee", "ann@example.test"), (2, "Bo", None, None)]},
        ride(10, 1, "2014-01-05 08:00:00", dropoff="2014-01-05 09:00:00"),
        ride(11, 1, "2014-01-20 08:00:00", dropoff="2014-01-20 09:00:00"),
        ride(12, 1, "2015-01-05 08:00:00", dropoff="2015-01-05 09:00:00"),
        ride(13, 2, "2015-01-05 08:00:00"),
        # a repeated request row and a dropoff whose request does not exist
        {"request": [(10, 1, ts("2014-01-05 08:00:00"), "A", "B")]},
        {"dropoff": [(99, ts("2015-02-01 00:00:00"))]},
    )
    out = rows(clients.active_months(spark, write_tables(spark, t)))
    assert out == [(1, "ann@example.test", 2), (None, None, 0)]


def _lapsed_case(spark, before_total, rides_2014, rides_2015):
    parts = [{"client": [(1, "Cy", None, None)]}]
    rid = 100
    parts.append(ride(rid, 1, "2013-05-01 10:00:00", amount=before_total))
    for i in range(rides_2014):
        rid += 1
        parts.append(ride(rid, 1, f"2014-02-{i + 1:02d} 10:00:00", amount=5))
    for i in range(rides_2015):
        rid += 1
        parts.append(ride(rid, 1, f"2015-02-{i + 1:02d} 10:00:00", amount=5))
    return write_tables(spark, combine(*parts))


def test_lapsed_clients_boundaries(spark):
    folder = _lapsed_case(spark, 600, 3, 1)
    assert rows(clients.lapsed_clients(spark, folder)) == [(1, "Cy", "unknown", money(600), 2)]
    assert rows(clients.lapsed_clients(spark, _lapsed_case(spark, 500, 3, 1))) == []
    assert rows(clients.lapsed_clients(spark, _lapsed_case(spark, 600, 11, 1))) == []
    no_2015 = _lapsed_case(spark, 600, 3, 0)
    assert rows(clients.lapsed_clients(spark, no_2015)) == []
    assert rows(clients.lapsed_clients_including_no_ride(spark, no_2015)) == [
        (1, "Cy", "unknown", money(600), 3)
    ]


def _day_rides(driver, day, first_id, spec):
    """Rides of one driver on one date from (pickup hh:mm, dropoff hh:mm) pairs."""
    parts = []
    for i, (p, d) in enumerate(spec):
        parts.append(
            ride(first_id + i, 1, f"{day} {p}:00", driver, f"{day} {p}:00", f"{day} {d}:00")
        )
    return parts


def test_fatigue_streak_combinations_and_copies(spark):
    parts = [{"driver": [(7, True), (8, False)]}]
    # 7: three long days; day 1 has breaks of 10 and 30 minutes, days 2 and 3 one of 10.
    parts += _day_rides(7, "2014-03-01", 100, [("05:00", "18:10"), ("18:20", "18:30"), ("19:00", "19:05")])
    parts += _day_rides(7, "2014-03-02", 110, [("05:00", "18:10"), ("18:20", "18:30")])
    parts += _day_rides(7, "2014-03-03", 120, [("05:00", "18:10"), ("18:20", "18:30")])
    # 8: three days of exactly 12 hours, never a streak.
    for i, day in enumerate(["2014-03-01", "2014-03-02", "2014-03-03"]):
        parts += _day_rides(8, day, 200 + 10 * i, [("06:00", "18:00")])
    folder = write_tables(spark, combine(*parts))
    out = sorted(rows(drivers.fatigue_streaks(spark, folder)), key=lambda r: r[3])
    day1 = dt.timedelta(hours=13, minutes=25)
    day2 = dt.timedelta(hours=13, minutes=20)
    driving = day1 + 2 * day2
    assert out == [
        (7, "2014-03-01", driving, 30 * MIN, 3),
        (7, "2014-03-01", driving, 50 * MIN, 3),
    ]
    by_streak = rows(drivers.fatigue_streaks_by_streak(spark, folder))
    assert by_streak == [(7, "2014-03-01", driving, 60 * MIN)]


def test_fatigue_day_without_break_gives_null(spark):
    parts = [{"driver": [(7, True)]}]
    parts += _day_rides(7, "2014-03-01", 100, [("05:00", "18:10")])
    parts += _day_rides(7, "2014-03-02", 110, [("05:00", "18:10"), ("18:20", "18:30")])
    parts += _day_rides(7, "2014-03-03", 120, [("05:00", "18:10")])
    folder = write_tables(spark, combine(*parts))
    out = rows(drivers.fatigue_streaks(spark, folder))
    assert len(out) == 1 and out[0][3] is None and out[0][4] == 1


def test_four_long_days_give_two_streaks(spark):
    parts = []
    for i, day in enumerate(["2014-03-01", "2014-03-02", "2014-03-03", "2014-03-04"]):
        parts += _day_rides(7, day, 100 + 10 * i, [("05:00", "18:01")])
    folder = write_tables(spark, combine(*parts))
    starts = sorted(r[1] for r in rows(drivers.long_day_streaks(spark, folder)))
    assert starts == [dt.date(2014, 3, 1), dt.date(2014, 3, 2)]
    longest = rows(drivers.longest_long_day_run(spark, folder))
    assert longest == [(7, 4, dt.date(2014, 3, 1), 1)]


def test_next_gap_skips_own_pickup_and_overlaps(spark):
    parts = _day_rides(5, "2014-06-01", 1, [("08:00", "10:00"), ("09:00", "09:30"), ("10:20", "11:00")])
    # Clock error: dropped off before its own pickup; another ride starts at that same minute.
    parts += _day_rides(6, "2014-06-01", 10, [("12:00", "11:00"), ("12:00", "12:30")])
    folder = write_tables(spark, combine(*parts))
    gaps = {r[0]: r[3] for r in rows(drivers.ride_next_gap(spark, folder))}
    assert gaps == {1: 20 * MIN, 2: 50 * MIN, 10: 60 * MIN}
    pairs = rows(drivers.overlapping_rides(spark, folder))
    assert pairs == [(5, 1, 2, 30 * MIN)]


def test_overnight_ride_counts_on_dropoff_date(spark):
    t = ride(1, 1, "2014-06-01 22:50:00", 5, "2014-06-01 23:00:00", "2014-06-02 01:00:00")
    folder = write_tables(spark, t)
    assert rows(drivers.driver_daily_driving(spark, folder)) == [
        (5, dt.date(2014, 6, 2), dt.timedelta(hours=2), 1)
    ]


def test_driver_improvement_cutoff_instant_in_neither_window(spark):
    parts = [{"driver": [(5, True)]}]
    for rid, when in [(1, "2014-01-01 10:00:00"), (2, "2014-01-05 00:00:00"), (3, "2014-01-05 09:00:00")]:
        parts.append(ride(rid, 1, when, 5, when, when.replace(":00:00", ":30:00")))
    parts.append({"driverrating": [(1, 2), (2, 1), (3, 4)]})
    folder = write_tables(spark, combine(*parts))
    assert rows(drivers.driver_improvement(spark, folder)) == [(True, 1, 2.0, 4.0)]
    assert rows(drivers.driver_rating_early_late(spark, folder)) == [(5, 2.0, 1, 4.0, 1)]


def test_monthly_spend_compares_with_mean_bill_per_ride(spark):
    parts = [{"client": [(1, None, None, None), (2, None, None, None), (3, None, None, None)]}]
    parts.append(ride(10, 1, "2014-02-03 10:00:00", dropoff="2014-02-03 11:00:00", amount=10))
    parts.append(ride(11, 1, "2014-02-04 10:00:00", dropoff="2014-02-04 11:00:00", amount=10))
    parts.append(ride(12, 2, "2014-02-05 10:00:00", dropoff="2014-02-05 11:00:00", amount=40))
    folder = write_tables(spark, combine(*parts))
    out = rows(clients.monthly_spend(spark, folder))
    assert out == [
        (3, "2014 2", money(0), "below"),
        (1, "2014 2", money(20), "at or above"),
        (2, "2014 2", money(40), "at or above"),
    ]


def test_extreme_riders_keeps_three_highest_and_lowest(spark):
    counts = [0, 0, 1, 2, 3, 4, 5, 6, 6]
    parts = [{"client": [(c, None, None, None) for c in range(len(counts))]}]
    rid = 1000
    for client, n in enumerate(counts):
        for i in range(n):
            rid += 1
            parts.append(ride(rid, client, f"2014-03-{i + 1:02d} 10:00:00", dropoff=f"2014-03-{i + 1:02d} 11:00:00"))
    folder = write_tables(spark, combine(*parts))
    out = rows(clients.extreme_riders(spark, folder))
    assert sorted(r[2] for r in out) == [0, 0, 1, 2, 4, 5, 6, 6]
    assert [r[2] for r in out] == sorted((r[2] for r in out), reverse=True)
    values = rows(clients.ride_count_extremes(spark, folder))
    assert sorted(values) == [
        ("highest", 1, 6, 2), ("highest", 2, 5, 1), ("highest", 3, 4, 1),
        ("lowest", 1, 0, 2), ("lowest", 2, 1, 1), ("lowest", 3, 2, 1),
    ]


def test_extreme_riders_grid_uses_dropoff_years(spark):
    t = combine(
        {"client": [(1, None, None, None)]},
        ride(1, 1, "2014-12-31 23:30:00", dropoff="2015-01-01 00:20:00"),
    )
    out = rows(clients.extreme_riders(spark, write_tables(spark, t)))
    assert out == [(1, "2015", 0)]


def test_rating_histogram_requires_a_five(spark):
    t = {
        "driver": [(1, True), (2, False)],
        "dispatch": [(10, 1), (11, 1), (12, 1), (13, 2)],
        "driverrating": [(10, 5), (11, 5), (12, 3), (13, 4), (14, 5)],
    }
    folder = write_tables(spark, t)
    assert rows(ratings.rating_histogram(spark, folder)) == [(1, 2, None, 1, None, None, None)]
    all_rows = rows(ratings.rating_histogram_all_drivers(spark, folder))
    assert all_rows == [(2, None, 1, None, None, None, None), (1, 2, None, 1, None, None, None)]


def test_rating_reciprocity_means_over_different_rides(spark):
    t = combine(
        ride(1, 9, "2014-01-01 10:00:00"),
        ride(2, 9, "2014-01-02 10:00:00"),
        {"clientrating": [(1, 4), (2, 2)], "driverrating": [(1, 5)]},
    )
    out = rows(ratings.rating_reciprocity(spark, write_tables(spark, t)))
    assert out == [(9, 2.0, 2)]


@pytest.mark.parametrize("ignore", [False, True])
def test_consistent_raters_and_undispatched_requests(spark, ignore):
    base = combine(
        {"client": [(1, None, None, "c1@example.test")]},
        ride(1, 1, "2014-01-01 10:00:00", driver_id=5),
        ride(2, 1, "2014-01-02 10:00:00", driver_id=5),
        {"driverrating": [(1, None)]},
    )
    fn = clients.consistent_raters_dispatched_only if ignore else clients.consistent_raters
    assert rows(fn(spark, write_tables(spark, base))) == [(1, "c1@example.test")]
    with_open = combine(base, ride(3, 1, "2014-01-03 10:00:00"))
    expected = [(1, "c1@example.test")] if ignore else []
    assert rows(fn(spark, write_tables(spark, with_open))) == expected
    rated_open = combine(with_open, {"driverrating": [(3, 5)]})  # rates nobody
    assert rows(fn(spark, write_tables(spark, rated_open))) == expected


def test_year_over_year_one_degree_and_idle_driver(spark):
    t = combine(
        {"driver": [(1, True), (2, False)]},
        {"place": [("North", (-79.0, 44.0)), ("South", (-79.0, 43.0)), ("Nowhere", None)]},
        ride(1, 1, "2014-03-10 10:00:00", 1, dropoff="2014-03-10 11:00:00", source="North", destination="South"),
        ride(2, 1, "2014-04-10 10:00:00", 1, dropoff="2014-04-10 11:00:00", amount=9,
             source="North", destination="Unmapped Stop 7"),
        ride(3, 1, "2015-05-10 10:00:00", 1, dropoff="2015-05-10 11:00:00", amount=7,
             source="North", destination="Nowhere"),
    )
    out = rows(routes.driver_year_over_year(spark, write_tables(spark, t)))
    assert len(out) == 24
    march = [r for r in out if r[0] == 1 and r[1] == "03"][0]
    assert march[2] == pytest.approx(69.0932, abs=1e-4)
    assert march[7] == pytest.approx(-69.0932, abs=1e-4)
    assert march[3] == money(0) and march[6] == money(0)
    may = [r for r in out if r[0] == 1 and r[1] == "05"][0]
    assert may[4] == 0.0 and may[5] == money(7) and may[6] == money(7)
    assert all(r[2:] == (0.0, money(0), 0.0, money(0), money(0), 0.0) for r in out if r[0] == 2)


def test_two_years_apart_in_either_order(spark):
    t = combine(
        {"driver": [(1, True)], "place": [("North", (-79.0, 44.0)), ("South", (-79.0, 43.0))]},
        *[
            ride(y, 1, f"{y}-03-10 10:00:00", 1, dropoff=f"{y}-03-10 11:00:00", amount=y - 2000,
                 source="North", destination="South")
            for y in (2013, 2014, 2016)
        ],
    )
    folder = write_tables(spark, t)
    ahead = rows(routes.driver_two_years(spark, folder, 2013, 2016))[2]
    assert (ahead[1], ahead[3], ahead[5], ahead[6]) == ("03", money(13), money(16), money(3))
    back = rows(routes.driver_two_years(spark, folder, 2016, 2013))[2]
    assert back[2:6] == (ahead[4], ahead[5], ahead[2], ahead[3]) and back[6] == money(-3)


def test_fatigue_breaks_side_by_side(spark):
    parts = _day_rides(7, "2014-03-01", 100, [("05:00", "18:10"), ("18:20", "18:30"), ("19:00", "19:05")])
    parts += _day_rides(7, "2014-03-02", 110, [("05:00", "18:10")])
    parts += _day_rides(7, "2014-03-03", 120, [("05:00", "18:10"), ("18:20", "18:30")])
    out = rows(drivers.fatigue_breaks_by_day(spark, write_tables(spark, combine(*parts))))
    assert [r[3:] for r in out] == [(2, 40 * MIN, 1, 0, None, 0, 1, 10 * MIN, 1)]


def test_place_texts_are_repaired_only_when_one_name_fits(spark):
    texts = ["Park", " pArk\t", "OLD mill", "Old  Mill", "dock", "Dock", None, ""]
    t = combine(
        {"place": [(n, None) for n in ("Park", "Old Mill", "Dock", "DOCK")]},
        *[ride(i, 1, "2014-03-10 10:00:00", source=x, destination="Park") for i, x in enumerate(texts)],
    )
    out = sorted(rows(routes.request_place_repair(spark, write_tables(spark, t))))
    assert [(r[3], r[5]) for r in out] == [
        ("Park", "exact"), ("Park", "repaired"), ("Old Mill", "repaired"), ("Old  Mill", "unknown"),
        ("dock", "unknown"), ("Dock", "exact"), (None, "missing"), ("", "unknown"),
    ]


def test_hot_copies_and_hot_client(spark):
    """One request row copied thousands of times and one client holding most
    requests give the same answers as their de-duplicated tables."""
    copies = 3000
    parts = [{"client": [(1, None, None, "hot@example.test"), (2, None, None, None)]}]
    for i in range(200):
        day = f"2014-{(i % 12) + 1:02d}-{(i % 27) + 1:02d}"
        parts.append(ride(10_000 + i, 1, f"{day} 10:00:00", dropoff=f"{day} 11:00:00", amount=3))
    parts.append(ride(1, 2, "2014-05-05 10:00:00", dropoff="2014-05-05 11:00:00", amount=7))
    hot = ride(1, 2, "2014-05-05 10:00:00", dropoff="2014-05-05 11:00:00", amount=7)
    parts.append({name: rows_ * copies for name, rows_ in hot.items()})
    folder = write_tables(spark, combine(*parts))
    assert rows(clients.active_months(spark, folder)) == [
        (1, "hot@example.test", 12),
        (2, None, 1),
    ]
    billing = sorted(rows(clients.client_year_billing(spark, folder)))
    assert billing == [(1, 2014, money(600), 200), (2, 2014, money(7), 1)]
    report = {r.table_name: r for r in quality.duplicate_row_report(spark, folder).collect()}
    assert report["request"].repeated == copies and report["request"].conflicting_keys == 0
