"""Analyses against plain Python versions of themselves, on the ``odd`` tables and small made-up ones."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ridelens.plans import clients, drivers
from tests.tables import combine, ride, write_tables

HOUR = dt.timedelta(hours=1)


def table(folder: str, name: str) -> set[tuple]:
    """The distinct rows of a table."""
    return set(zip(*pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pydict().values()))


def driven(folder: str) -> dict[int, list[tuple]]:
    """Pickup and dropoff of every driver's rides."""
    picked, dropped = dict(table(folder, "pickup")), dict(table(folder, "dropoff"))
    rides = defaultdict(list)
    for request_id, driver_id in table(folder, "dispatch"):
        if request_id in picked and request_id in dropped:
            rides[driver_id].append((picked[request_id], dropped[request_id]))
    return rides


def plain_shifts(folder: str, rest: dt.timedelta) -> list[tuple]:
    out = []
    for driver_id, rides in driven(folder).items():
        shifts = []
        for start, end in sorted(r for r in rides if r[1] > r[0]):
            if not shifts or start - shifts[-1][1] >= rest:
                before = start - shifts[-1][1] if shifts else None
                shifts.append([start, end, 0, dt.timedelta(0), before])
            shifts[-1][1] = max(shifts[-1][1], end)
            shifts[-1][2] += 1
            shifts[-1][3] += end - start
        out += [(driver_id, *shift) for shift in shifts]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("rest", [8 * HOUR, HOUR / 2])
def test_driver_shifts(spark, odd, rest):
    got = drivers.driver_shifts(spark, odd, rest).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_shifts(odd, rest)


def test_a_rest_of_exactly_the_limit_ends_a_shift(spark):
    folder = write_tables(spark, combine(
        ride(1, 1, "2014-01-01 20:00:00", 7, "2014-01-01 22:00:00", "2014-01-02 01:00:00"),
        # lies within the first ride, and a clock error
        ride(2, 1, "2014-01-01 20:00:00", 7, "2014-01-01 23:00:00", "2014-01-01 23:30:00"),
        ride(3, 1, "2014-01-01 20:00:00", 7, "2014-01-02 05:00:00", "2014-01-02 04:00:00"),
        ride(4, 1, "2014-01-01 20:00:00", 7, "2014-01-02 08:59:59.999999", "2014-01-02 09:10:00"),
        ride(5, 1, "2014-01-01 20:00:00", 7, "2014-01-02 17:10:00", "2014-01-02 18:00:00"),
    ))
    got = sorted(map(tuple, drivers.driver_shifts(spark, folder).collect()))
    assert got == plain_shifts(folder, 8 * HOUR)
    assert [(r[3], r[5]) for r in got] == [(3, None), (1, 8 * HOUR)]


def plain_groups(folder: str) -> list[tuple]:
    group, seen = {}, {}
    for client_id, *values in sorted(table(folder, "client"), key=lambda r: r[0]):
        first, last, email = [(v or "").lower().strip(" \t\r\n") for v in values]
        group[client_id] = client_id
        for mark in ([("email", email)] if email else []) + ([(first, last, "name")] if first and last else []):
            low, high = sorted((group[seen.setdefault(mark, client_id)], group[client_id]))
            group = {c: low if g == high else g for c, g in group.items()} if low != high else group
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    return sorted((c, g, sizes[g]) for c, g in group.items() if sizes[g] > 1)


def test_duplicate_clients(spark, odd):
    got = sorted(map(tuple, clients.duplicate_clients(spark, odd).collect()))
    assert got and got == plain_groups(odd)


def test_clients_are_linked_through_others(spark):
    # Names and addresses are made up for the test.
    accounts = [
        (5, "Ann", "Lee", None), (4, " ann", "LEE\n", "a@example.test"), (9, "Bo", None, "A@Example.test "),
        (1, "Bo", None, ""), (2, "Bo", None, " "), (3, None, "Lee", None), (6, "Ann", "Le", None),
    ]
    folder = write_tables(spark, {"client": accounts})
    got = sorted(map(tuple, clients.duplicate_clients(spark, folder).collect()))
    assert got == [(4, 4, 3), (5, 4, 3), (9, 4, 3)] == plain_groups(folder)
    assert clients.duplicate_clients(spark, write_tables(spark, {})).count() == 0
