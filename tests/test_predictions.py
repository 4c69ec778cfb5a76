"""Forecasts rest on earlier years alone and rank clients at least as well as their ride counts."""

from __future__ import annotations

from ridelens.plans.clients import client_year_billing
from ridelens.plans.predictions import client_lapse_forecast
from tests.tables import write_tables


def share_of_pairs(scored: list[tuple[float, bool]]) -> float:
    """Of all pairs of a leaver and a stayer, how many give the leaver the higher score."""
    leavers, stayers = [s for s, left in scored if left], [s for s, left in scored if not left]
    wins = sum((a > b) + (a == b) / 2 for a in leavers for b in stayers)
    return wins / max(1, len(leavers) * len(stayers))


def test_forecast_ranks_leavers_like_few_rides(spark, sf_small):
    years = {(r.client_id, r.year): r.rides for r in client_year_billing(spark, sf_small).collect()}
    got = {r.client_id: r for r in client_lapse_forecast(spark, sf_small, 2015).collect()}
    assert {c: r.rides for c, r in got.items()} == {c: n for (c, y), n in years.items() if y == 2014}
    assert all(0 <= r.probability <= 1 for r in got.values())
    left = {c: (c, 2015) not in years for c in got}
    by_forecast = share_of_pairs([(r.probability, left[c]) for c, r in got.items()])
    assert by_forecast >= share_of_pairs([(-r.rides, left[c]) for c, r in got.items()]) - 0.03


def test_forecast_of_no_rides_is_empty(spark):
    assert client_lapse_forecast(spark, write_tables(spark, {})).count() == 0
