"""Streams: rows arriving shuffled, in pieces, stage rows before their request,
with a stop and restart in the middle, end with the batch result."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from ridelens.plans import clients, drivers, ledger
from ridelens.sources.schemas import SCHEMAS
from ridelens.sources.batches import BatchTable
from ridelens.streaming import incremental, streams
from tests.compare import rows_of, _key
from tests.tables import combine, ride, ts, write_tables

PIECES = 3
RIDE = ride(1, 5, "2014-01-01 10:00:00", 7, "2014-01-01 10:05:00", "2014-01-01 10:30:00", "9.50")


def _sorted(df_rows):
    return sorted(rows_of(df_rows), key=_key)


@pytest.fixture(scope="module")
def arrivals(odd):
    """Source folder with one sub-folder per table, and a function adding pieces.

    Rows are shuffled; piece i of every table lands on call i, and for the
    stage tables the later pieces come first, so stage rows precede their
    requests.
    """
    source = tempfile.mkdtemp(prefix="ridelens-arrivals-")
    names = ["client", "request", "dispatch", "pickup", "dropoff", "billed",
             "driverrating", "clientrating"]
    shuffled = {}
    for name in names:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        order = duckdb.sql(f"SELECT hash(i, 7) AS h, i FROM range({table.num_rows}) t(i) ORDER BY h").fetchall()
        shuffled[name] = table.take([i for _, i in order])
        os.makedirs(os.path.join(source, f"{name}.parquet"))

    def add(step: int) -> None:
        for name, table in shuffled.items():
            size = -(-table.num_rows // PIECES)
            piece = step if name in ("client", "request") else PIECES - 1 - step
            part = table.slice(piece * size, size)
            pq.write_table(part, os.path.join(source, f"{name}.parquet", f"part-{step}.parquet"))

    return source, add


def test_streams_resume_and_match_batch(spark, odd, arrivals):
    source, add = arrivals
    work = {name: tempfile.mkdtemp(prefix=f"ridelens-{name}-") for name in
            ("months", "daily", "alerts", "spend", "ledger")}

    def run_all():
        return {
            "months": streams.active_months_stream(spark, source, work["months"], 1),
            "daily": streams.driver_daily_driving_stream(spark, source, work["daily"], 1),
            "alerts": streams.fatigue_alert_stream(spark, source, work["alerts"], 1),
            "spend": streams.monthly_spend_stream(spark, source, work["spend"], 1),
            "ledger": streams.ride_ledger_stream(spark, source, work["ledger"], 1),
        }

    add(0)
    run_all()  # a first run over part of the data, then the job stops
    for step in range(1, PIECES):
        add(step)
    final = run_all()

    assert _sorted(final["months"].collect()) == _sorted(clients.active_months(spark, odd).collect())
    assert _sorted(final["daily"].collect()) == _sorted(
        drivers.driver_daily_driving(spark, odd).collect()
    )
    streaks = drivers.long_day_streaks(spark, odd).selectExpr(
        "driver_id", "start", "day1 + day2 + day3 AS alerted_driving"
    )
    assert _sorted(final["alerts"].collect()) == _sorted(streaks.collect())
    assert _sorted(final["ledger"].collect()) == _sorted(ledger.ride_ledger(spark, odd).collect())
    want = duckdb.sql(f"""
        WITH req AS (SELECT DISTINCT * FROM '{odd}/request.parquet'),
             drp AS (SELECT DISTINCT request_id FROM '{odd}/dropoff.parquet'),
             bil AS (SELECT DISTINCT * FROM '{odd}/billed.parquet')
        SELECT r.client_id, strftime(r.datetime, '%Y-%m') AS month, sum(b.amount) AS total,
               count(*) AS rides
        FROM req r JOIN drp d USING (request_id) JOIN bil b USING (request_id)
        GROUP BY 1, 2""").fetchall()
    assert _sorted(final["spend"].collect()) == _sorted(want)


def test_replayed_batch_changes_nothing(spark, odd):
    table = ledger.ledger_table(spark, tempfile.mkdtemp(prefix="ridelens-replay-") + "/state")
    assert table.rows().isEmpty()
    t = ledger.load_tables(spark, odd)
    events = ledger.events_of("billed", t.raw("billed"))
    table.write(events, "b1")
    first = _sorted(table.rows().collect())
    for batch in ("b1", "b2"):
        table.write(events, batch)
        assert _sorted(table.rows().collect()) == first
    assert table.batches().groupBy("batch").count().count() == 2


def test_late_pickups_resume_and_match_all_rows(spark, odd, arrivals):
    source, add = arrivals
    work = tempfile.mkdtemp(prefix="ridelens-late-")
    for step in range(PIECES):
        add(step)
        got = streams.late_pickup_alerts(spark, source, work, 1)
    want = duckdb.sql(f"""
        WITH req AS (SELECT DISTINCT * FROM '{odd}/request.parquet'),
             clock AS (SELECT max(datetime) AS now FROM (
                 SELECT datetime FROM req UNION ALL SELECT datetime FROM '{odd}/pickup.parquet'))
        SELECT r.request_id, r.client_id, d.driver_id, r.datetime, r.datetime + INTERVAL 15 MINUTE AS deadline
        FROM req r JOIN '{odd}/dispatch.parquet' d USING (request_id)
        LEFT JOIN '{odd}/pickup.parquet' p USING (request_id), clock
        WHERE now >= deadline AND (p.datetime IS NULL OR p.datetime > deadline)""").fetchall()
    assert want and _sorted(got.collect()) == _sorted(want)


def test_a_late_row_withdraws_an_alert(spark):
    first = combine(
        ride(1, 5, "2014-01-01 10:00:00", 7), ride(2, 5, "2014-01-01 10:14:59", 8),
        ride(3, 5, "2014-01-01 10:00:00"), ride(4, 6, "2014-01-01 10:00:00", 9, "2014-01-01 10:15:01"),
    )
    folder, work = write_tables(spark, first), tempfile.mkdtemp(prefix="ridelens-late-")
    alerts = lambda: sorted(r.request_id for r in streams.late_pickup_alerts(spark, folder, work).collect())
    assert alerts() == [1, 4]
    late = spark.createDataFrame([(1, ts("2014-01-01 10:15:00"))], SCHEMAS["pickup"])
    late.write.mode("append").parquet(f"{folder}/pickup.parquet")
    assert alerts() == [4]


@pytest.mark.parametrize(
    "stream",
    [
        streams.driver_daily_driving_stream,
        streams.active_months_stream,
        streams.fatigue_alert_stream,
        streams.monthly_spend_stream,
    ],
    ids=lambda f: f.__name__,
)
def test_streams_keep_no_rows_in_executors(spark, odd, stream):
    work = tempfile.mkdtemp(prefix="ridelens-state-")
    stream(spark, odd, work)
    assert "state" not in {os.path.basename(folder) for folder, _, _ in os.walk(work)}


def test_copies_and_replays_add_nothing_to_a_view(spark):
    work = tempfile.mkdtemp(prefix="ridelens-copies-")
    kept = BatchTable(spark, f"{work}/requests", incremental.REQUEST_SCHEMA, incremental.by_request)
    views = incremental.view_tables(spark, work, ["daily"])
    shape = lambda name, *row: incremental.stage_rows(name, spark.createDataFrame([row], SCHEMAS[name]))
    dispatch, pickup = shape("dispatch", 1, 7), shape("pickup", 1, ts("2014-01-01 10:00:00"))
    dropoff = shape("dropoff", 1, ts("2014-01-01 10:30:00"))
    rides = lambda: [(r.k1, r.dur_us, r.n) for r in incremental.current(views["daily"]).collect()]
    incremental.add_batch(kept, views, dropoff.union(dispatch), "0")
    assert rides() == []
    for batch, rows in (("1", pickup), ("1", pickup), ("2", dropoff.union(dropoff)), ("3", pickup), ("3", pickup)):
        incremental.add_batch(kept, views, rows, batch)
        assert rides() == [(7, 30 * 60 * 1_000_000, 1)]


def test_requests_are_brought_together_before_folding_and_keep_given_fields(spark):
    folder = write_tables(spark, RIDE)
    rows = incremental.stage_rows("billed", spark.read.parquet(f"{folder}/billed.parquet"))
    plan = incremental.by_request(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and plan.rindex("HashAggregate") < plan.index("Exchange")
    work = tempfile.mkdtemp(prefix="ridelens-fields-")
    streams.monthly_spend_stream(spark, folder, work)
    kept = set(spark.read.parquet(f"{work}/requests").columns)
    assert kept == {"request_id", "client_id", "requested_at", "dropped_off_at", "amount", "batch"}


def test_a_single_batch_is_not_folded_again(spark):
    schema = spark.createDataFrame([], "k long, n long").schema
    fold = lambda df: df.groupBy("k").agg({"n": "sum"}).toDF("k", "n")
    table = BatchTable(spark, tempfile.mkdtemp(prefix="ridelens-fold-") + "/t", schema, fold)
    shuffles = lambda: "Exchange" in table.rows()._jdf.queryExecution().executedPlan().toString()
    table.write(spark.createDataFrame([(1, 2), (1, 3)], schema), "0")
    assert not shuffles() and table.rows().collect() == [(1, 5)]
    table.write(spark.createDataFrame([(1, 4)], schema), "1")
    assert shuffles() and table.rows().collect() == [(1, 9)]


def test_long_days_are_picked_where_they_are_read(spark):
    work = tempfile.mkdtemp(prefix="ridelens-long-")
    streams.fatigue_alert_stream(spark, write_tables(spark, RIDE), work)
    streaks = streams._streaks(incremental.view_tables(spark, work, ["daily"]))
    assert "GreaterThan(dur_us,43200000000)" in streaks._jdf.queryExecution().executedPlan().toString()
