"""Streaming versions of the ride analyses (Structured Streaming).

Ride stage rows arrive as files in one folder per table (or a single file per
table), in any order, late, repeated, and stage rows before their request.
No watermark is used, because no late row may be dropped.

* Active months, daily driving, fatigue alerts and monthly spend are kept by
  ``ridelens.streaming.incremental``: each micro-batch keeps its rows per request
  as one partition of a table and adds what they change to a small result table.
* The ride ledger is per-request state itself; each micro-batch is one more
  partition of it (see ``ridelens.plans.ledger``).

Every stream keeps its progress in a checkpoint below its work folder; call
again with the same folder to resume after a stop without loss or double
counting.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import materialize
from ridelens.operators.sequences import consecutive_runs_of
from ridelens.plans import drivers
from ridelens.plans.ledger import (
    LEDGER_TABLES,
    events_of,
    ledger_table,
    ledger_view,
)
from ridelens.sources import storage
from ridelens.sources.batches import BatchTable
from ridelens.sources.schemas import SCHEMAS
from ridelens.sources.tables import table_path
from ridelens.streaming import incremental


def stream_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where new files of a table appear: its folder, or a one-file glob for a single file.

    A file-stream source watches a directory; a table stored as one file is
    matched by a glob that names exactly that file.
    """
    path = table_path(source_dir, name)
    if storage.is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _stream_rows(spark: SparkSession, source_dir: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, source_dir, name))


def _run(spark, source_dir, work, tables, views, max_files, after_batch=None):
    return incremental.run_incremental(
        spark, source_dir, work, tables, after_batch, max_files, read_stream=_stream_rows, views=views
    )


def _daily_view(views, which: str = "true") -> DataFrame:
    return incremental.current(views["daily"]).where(which).select(
        F.col("k1").alias("driver_id"),
        "day",
        incremental.interval_of_micros(F.col("dur_us")).alias("driving"),
        F.col("n").alias("rides"),
    )


def active_months_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Active months per client, kept current as client, request and dropoff rows arrive.

    The maintained table counts completed requests per client and request
    month; a client's active months are its months with a non-zero count.
    Dropoffs whose request has not arrived (or never does) are counted too and
    make up the single NULL-client row while any exist.
    """
    work = work_dir or storage.job_dir(spark, "active_months_stream")
    views = _run(
        spark, source_dir, work, ["client", "request", "dropoff"], ["months", "orphan_dropoff"],
        max_files_per_trigger,
    )
    per_client = incremental.current(views["months"]).groupBy("k1").agg(F.count(F.lit(1)).alias("months"))
    client = views["client"].rows().select(F.col("client_id").alias("cid"), "email")
    joined = per_client.join(client, per_client.k1 == client.cid, "left").select(
        "cid", "email", F.when(F.col("cid").isNotNull(), F.col("months")).otherwise(0).alias("months")
    )
    orphans = incremental.current(views["orphan_dropoff"]).select(
        F.lit(None).cast("bigint").alias("cid"),
        F.lit(None).cast("string").alias("email"),
        F.lit(0).cast("bigint").alias("months"),
    )
    return (
        joined.unionByName(orphans)
        .groupBy(F.col("cid").alias("client_id"), "email")
        .agg(F.max("months").alias("months"))
        .orderBy(F.col("months").desc())
    )


def driver_daily_driving_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Driving time per driver and dropoff date, kept current as stage rows arrive."""
    work = work_dir or storage.job_dir(spark, "driver_daily_driving_stream")
    views = _run(
        spark, source_dir, work, ["dispatch", "pickup", "dropoff"], ["daily"], max_files_per_trigger
    )
    return _daily_view(views)


def monthly_spend_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Billed total and billed ride count per client and 'YYYY-MM' month over completed rides."""
    work = work_dir or storage.job_dir(spark, "monthly_spend_stream")
    views = _run(
        spark, source_dir, work, ["request", "dropoff", "billed"], ["spend"], max_files_per_trigger
    )
    return incremental.current(views["spend"]).select(
        F.col("k1").alias("client_id"),
        F.col("k2").alias("month"),
        F.col("amount").alias("total"),
        F.col("n").alias("rides"),
    )


def ride_ledger_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The one-row-per-request ride ledger, upserted from streams of all stage tables.

    Each micro-batch is one partition of the per-request ledger state, which a
    replay replaces; requests are put together when the ledger is read.
    Stage rows that arrive before their request wait in the state and show in
    the ledger once the request row arrives.
    """
    work = (work_dir or storage.job_dir(spark, "ride_ledger_stream")).rstrip("/")
    ledger = ledger_table(spark, f"{work}/state")
    events = reduce(
        DataFrame.unionByName,
        [events_of(n, _stream_rows(spark, source_dir, n, max_files_per_trigger)) for n in LEDGER_TABLES],
    )
    query = (
        events.writeStream.foreachBatch(lambda df, i: ledger.write(df, str(i)))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ledger_view(ledger.rows())


ALERT_SCHEMA = "driver_id bigint, start date"


def _streaks(views, long_day: dt.timedelta = drivers.LONG_DAY) -> DataFrame:
    # Few days are long, so they are picked by the stored number before anything else is done.
    long_days = _daily_view(views, f"dur_us > {long_day // dt.timedelta(microseconds=1)}")
    runs = consecutive_runs_of(long_days, "driver_id", "day", "driving", 3)
    return runs.select(
        "driver_id",
        "start",
        (F.col("driving1") + F.col("driving2") + F.col("driving3")).alias("alerted_driving"),
    )


def fatigue_alert_stream(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per three-day run of over-twelve-hour driving days, emitted once.

    After each micro-batch the long days are searched for runs. Runs not yet alerted go to the alert log, in the
    partition of that micro-batch, and an alert is never raised again. The
    result lists the alerts with the run's driving in the current data.
    """
    work = (work_dir or storage.job_dir(spark, "fatigue_alert_stream")).rstrip("/")
    schema = spark.createDataFrame([], ALERT_SCHEMA).schema
    alerts = BatchTable(spark, f"{work}/alerts", schema, lambda rows: rows.distinct())

    def raise_alerts(views, batch: str) -> None:
        known = alerts.batches().where(F.col("batch") != batch)
        found = _streaks(views)
        # Written to the partition this micro-batch would replace, so known alerts are read first.
        alerts.write(materialize(found.join(known, ["driver_id", "start"], "left_anti")), batch)

    views = _run(
        spark, source_dir, work, ["dispatch", "pickup", "dropoff"], ["daily"], max_files_per_trigger,
        raise_alerts,
    )
    return alerts.rows().join(_streaks(views), ["driver_id", "start"]).select(
        "driver_id", "start", "alerted_driving"
    )


PICKUP_WAIT_SCHEMA = (
    "request_id bigint, client_id bigint, requested_at timestamp_ntz, driver_id bigint, picked_up_at timestamp_ntz"
)


def pickup_waits(spark: SparkSession, work_dir: str) -> BatchTable:
    """What the late pickup stream has seen of each request so far."""
    schema = spark.createDataFrame([], PICKUP_WAIT_SCHEMA).schema
    merged = [F.max(name).alias(name) for name in schema.fieldNames()[1:]]
    fold = lambda rows: rows.groupBy("request_id").agg(*merged)
    return BatchTable(spark, f"{work_dir.rstrip('/')}/waits", schema, fold)


def late_pickups(waits: DataFrame, minutes: int = 15) -> DataFrame:
    """Dispatched requests without a pickup within ``minutes``, as far as ``waits`` tells.

    The clock is the latest request or pickup time in ``waits``, so a request
    is late as soon as any later row shows that its time is up.
    """
    clock = waits.agg(F.greatest(F.max("requested_at"), F.max("picked_up_at")).alias("clock"))
    deadline = F.col("requested_at") + F.lit(dt.timedelta(minutes=minutes))
    return (
        waits.where("driver_id IS NOT NULL AND requested_at IS NOT NULL")
        .withColumn("deadline", deadline)
        .where("picked_up_at IS NULL OR picked_up_at > deadline")
        .join(F.broadcast(clock), F.col("clock") >= F.col("deadline"))
        .select("request_id", "client_id", "driver_id", "requested_at", "deadline")
    )


def late_pickup_alerts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    minutes: int = 15,
) -> DataFrame:
    """Alerts for dispatched requests that have no pickup ``minutes`` after they were made.

    Each micro-batch adds its rows as one partition, which a replay replaces.
    The alerts follow from all rows so far, so none waits for a pickup row, and
    one that a late row disproves is gone the next time they are read. While
    the stream runs, ``late_pickups(pickup_waits(spark, work_dir).rows())``
    gives the alerts of the moment.
    """
    work = (work_dir or storage.job_dir(spark, "late_pickup_alerts")).rstrip("/")
    waits = pickup_waits(spark, work)
    given = {
        "request": {"client_id": "client_id", "requested_at": "datetime"},
        "dispatch": {"driver_id": "driver_id"},
        "pickup": {"picked_up_at": "datetime"},
    }
    rows = reduce(
        DataFrame.unionByName,
        [
            _stream_rows(spark, source_dir, name, max_files_per_trigger).select(
                "request_id",
                *[
                    (F.col(cols[f.name]) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in waits.schema.fields[1:]
                ],
            )
            for name, cols in given.items()
        ],
    )
    query = (
        rows.writeStream.foreachBatch(lambda df, i: waits.write(df, str(i)))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return late_pickups(waits.rows(), minutes)
