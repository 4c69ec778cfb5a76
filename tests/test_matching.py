"""Fair ratings and suspicious pairs against plain versions, on the ``odd`` tables and made-up ones."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridelens.plans.matching import chance_of_count, collusion_suspects, fair_driver_ratings
from tests.tables import combine, ride, write_tables


def column(folder: str, name: str, value: str) -> dict:
    """``value`` by request_id."""
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=["request_id", value]).to_pydict()
    return dict(zip(rows["request_id"], rows[value]))


def plain_fair_ratings(folder: str, weight: float) -> dict[int, tuple]:
    clients, sent = column(folder, "request", "client_id"), column(folder, "dispatch", "driver_id")
    used = [
        (sent[r], clients[r], rating) for r, rating in column(folder, "driverrating", "rating").items()
        if rating is not None and r in clients and r in sent
    ]
    drivers, riders = sorted({u[0] for u in used}), sorted({u[1] for u in used})
    place = {("d", d): i for i, d in enumerate(drivers)} | {("c", c): len(drivers) + i for i, c in enumerate(riders)}
    mean = np.mean([u[2] for u in used])
    left, right = weight * np.eye(len(place)), np.zeros(len(place))
    for driver, client, rating in used:
        both = [place["d", driver], place["c", client]]
        left[np.ix_(both, both)] += 1
        right[both] += rating - mean
    quality = np.linalg.solve(left, right)
    given = defaultdict(list)
    for driver, _, rating in used:
        given[driver].append(rating)
    return {d: (len(x), np.mean(x), mean + quality[place["d", d]]) for d, x in given.items()}


@pytest.mark.parametrize("weight", [5, 0.1])
def test_fair_ratings_solve_the_whole_fit(spark, odd, weight):
    want = plain_fair_ratings(odd, weight)
    got = {r.driver_id: (r.ratings, r.plain, r.fair) for r in fair_driver_ratings(spark, odd, weight).collect()}
    assert set(got) == set(want) and len(want) > 1
    assert all(got[d] == pytest.approx(want[d], abs=1e-6) for d in want)


def test_no_ratings_and_equal_ratings(spark):
    assert fair_driver_ratings(spark, write_tables(spark, {})).count() == 0
    rides = combine(*[ride(i, i % 2, "2014-01-01 10:00:00", i % 3) for i in range(6)])
    folder = write_tables(spark, rides | {"driverrating": [(i, 4) for i in range(5)] + [(5, None), (9, 1)]})
    assert {(r.plain, r.fair) for r in fair_driver_ratings(spark, folder).collect()} == {(4.0, 4.0)}


def test_chance_of_count():
    counts, means = np.array([0, 1, 1, 3, 5, 40, 90, 100, 130, 3]), np.array([2, 0.02, 9, 3, 0.1, 2, 100, 100, 100, 1e-9])
    plain = [
        math.fsum(math.exp(i * math.log(m) - m - math.lgamma(i + 1)) for i in range(k, k + 400))
        for k, m in zip(counts.tolist(), means.tolist())
    ]
    assert chance_of_count(counts, means) == pytest.approx(plain, rel=1e-9)


@pytest.mark.parametrize("limit", [0.001, 0.2, 1.0])
def test_collusion_suspects(spark, odd, limit):
    clients, sent = column(odd, "request", "client_id"), column(odd, "dispatch", "driver_id")
    done = [r for r in column(odd, "dropoff", "datetime") if r in clients and r in sent]
    pairs = Counter((clients[r], sent[r]) for r in done)
    by_client, by_driver = Counter(clients[r] for r in done), Counter(sent[r] for r in done)
    ratings = defaultdict(lambda: ([], []))
    for i, name in enumerate(("driverrating", "clientrating")):
        given = column(odd, name, "rating")
        for r in done:
            if given.get(r) is not None:
                ratings[clients[r], sent[r]][i].append(given[r])
    expected = np.array([by_client[c] * by_driver[d] / len(done) for c, d in pairs])
    chances = chance_of_count(np.array(list(pairs.values())), expected)
    want = {
        pair: (n, mean, chance, *[np.mean(x) if x else None for x in ratings[pair]])
        for (pair, n), mean, chance in zip(pairs.items(), expected, chances) if chance <= limit
    }
    got = {(r.client_id, r.driver_id): tuple(r)[2:] for r in collusion_suspects(spark, odd, limit).collect()}
    assert set(got) == set(want) and (limit < 1 or set(got) == set(pairs))
    for pair, values in want.items():
        assert [x is None for x in got[pair]] == [x is None for x in values]
        assert [x or 0 for x in got[pair]] == pytest.approx([x or 0 for x in values])
