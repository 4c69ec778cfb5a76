"""Jobs that write: loading clean tables, the resumable suite, ledger batches, quarantine."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ridelens.plans import clients, ledger, quality, suite
from ridelens.sources import load, storage
from ridelens.sources.schemas import TABLE_NAMES
from ridelens.sources.tables import RideTables, SchemaMismatch
from tests.compare import _key, rows_of


def test_load_counts_and_clean_tables(spark, odd):
    out = tempfile.mkdtemp(prefix="ridelens-load-") + "/clean"
    report = {r.table_name: (r.rows_read, r.rows_written) for r in load.ride_tables_load(spark, odd, out).collect()}
    for name in TABLE_NAMES:
        path = os.path.join(odd, f"{name}.parquet")
        rows = duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
        distinct = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchall()[0][0]
        assert report[name] == (rows, distinct), name
    assert any(n.startswith("request_year=") for n in storage.list_names(spark, f"{out}/request.parquet"))
    # the clean folder opens like the raw one and gives the same analyses
    clean = RideTables(spark, out)
    plan = clients.lapsed_clients(spark, clean)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(request_year" in plan
    assert sorted(rows_of(clients.active_months(spark, clean).collect()), key=_key) == sorted(
        rows_of(clients.active_months(spark, odd).collect()), key=_key
    )


def test_load_rejects_other_types(spark, odd):
    folder = tempfile.mkdtemp(prefix="ridelens-bad-")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        if name == "billed":
            df = df.withColumn("amount", df["amount"].cast("double"))
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        load.ride_tables_load(spark, folder, folder + "/clean")


def test_suite_resumes_without_rewriting(spark, sf_small):
    out = tempfile.mkdtemp(prefix="ridelens-suite-") + "/results"
    first = dict(list(suite.CORE_ANALYSES.items())[:3])
    assert suite.run_suite(spark, sf_small, out, first) == list(first)
    report = {r.analysis: r.rows for r in suite.analysis_suite_run(spark, sf_small, out).collect()}
    assert set(report) == set(suite.CORE_ANALYSES)
    for name, fn in suite.CORE_ANALYSES.items():
        assert report[name] == fn(spark, sf_small).count(), name
    assert suite.run_suite(spark, sf_small, out) == []


def test_ledger_batches_in_any_order(spark, odd):
    t = RideTables(spark, odd)
    states = []
    for order in (ledger.LEDGER_TABLES, tuple(reversed(ledger.LEDGER_TABLES))):
        table = ledger.ledger_table(spark, tempfile.mkdtemp(prefix="ridelens-ledger-"))
        for name in order:
            table.write(ledger.events_of(name, t.raw(name)), name)
        states.append(sorted(rows_of(ledger.ledger_view(table.rows()).collect()), key=_key))
    assert states[0] == states[1]
    assert states[0] == sorted(rows_of(ledger.ride_ledger(spark, odd).collect()), key=_key)


def test_quarantine_splits_every_distinct_row(spark, odd):
    out = tempfile.mkdtemp(prefix="ridelens-quarantine-") + "/q"
    quality.write_quarantine(spark, odd, out)
    for name in ("dispatch", "dropoff", "billed", "driverrating"):
        bad = spark.read.parquet(f"{out}/quarantine/{name}").count()
        good = spark.read.parquet(f"{out}/clean/{name}").count()
        path = os.path.join(odd, f"{name}.parquet")
        assert bad + good == duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchall()[0][0]


def test_views_serve_spark_sql(spark, odd):
    names = RideTables(spark, odd).register_views("odd_")
    try:
        got = spark.sql(
            "SELECT count(*) AS n FROM odd_request r JOIN odd_dropoff d USING (request_id)"
        ).collect()[0].n
        want = duckdb.sql(f"""
            SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/request.parquet') r
            JOIN (SELECT DISTINCT * FROM '{odd}/dropoff.parquet') d USING (request_id)""").fetchall()[0][0]
        assert got == want
    finally:
        for name in names:
            spark.catalog.dropTempView(name)


def test_a_batch_writes_only_its_own_rows(spark, odd):
    t = RideTables(spark, odd)
    table = ledger.ledger_table(spark, tempfile.mkdtemp(prefix="ridelens-batches-"))
    table.write(ledger.events_of("request", t.raw("request")), "requests")
    files = set(table.batches().inputFiles())
    request_id = t.raw("request").join(t.raw("dropoff").select("request_id"), "request_id").first().request_id
    one = t.raw("dropoff").where(f"request_id = {request_id}")
    table.write(ledger.events_of("dropoff", one), "one dropoff")
    assert files < set(table.batches().inputFiles())
    assert table.batches().where("batch = 'one dropoff'").count() == 1
    row = ledger.ledger_view(table.rows()).where(f"request_id = {request_id}").collect()
    assert [r.status for r in row] == ["completed"]


def test_loading_twice_gives_the_same_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="ridelens-reload-")
    reports = [
        sorted(tuple(r) for r in load.ride_tables_load(spark, odd, f"{root}/{n}").collect())
        for n in ("first", "second")
    ]
    assert reports[0] == reports[1]
    for name in TABLE_NAMES:
        a = spark.read.parquet(f"{root}/first/{name}.parquet")
        b = spark.read.parquet(f"{root}/second/{name}.parquet")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_ledger_takes_rows_that_reach_a_merged_folder_later(spark, sf_small, scratch_dir):
    folder, store = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "ledger")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        target = os.path.join(folder, f"{name}.parquet")
        half = df.where("request_id % 2 = 0") if "request_id" in df.columns else df
        half.coalesce(1).write.parquet(target)
    first = ledger.ride_ledger_merge(spark, folder, store).count()
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        if "request_id" in df.columns:
            df.where("request_id % 2 <> 0").coalesce(1).write.mode("append").parquet(
                os.path.join(folder, f"{name}.parquet")
            )
    whole = ledger.ride_ledger(spark, sf_small)
    for _ in range(2):  # a repeated merge changes nothing
        merged = ledger.ride_ledger_merge(spark, folder, store)
        assert merged.count() == whole.count() > first
        assert merged.exceptAll(whole).isEmpty()


def test_second_load_into_the_same_folder_changes_nothing(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    first = sorted(load.ride_tables_load(spark, sf_small, out).collect())
    assert sorted(load.ride_tables_load(spark, sf_small, out).collect()) == first
