"""Incremental view maintenance for the ride streams.

Stage rows arrive as one stream of rows per request, each with the fields that
its stage gives. A micro-batch does three things:

1. it folds its rows by request and keeps them as its own partition of the
   table ``requests``, which is the streams' memory of every request;
2. it looks up what earlier micro-batches kept of the same requests, and so has
   each request as it was and as it is now;
3. it adds to every view what the requests contribute now, less what they
   contributed before. A copy changes nothing, and a late row corrects what was
   missing, whatever the arrival order.

The memory lies in Parquet files, not in executors' heaps, so it may grow far
beyond them, and no late row is ever dropped. Views are small result tables (per
driver and day, per client and month). A micro-batch writes its changes to them
as one partition, which a replay replaces, and reading a view sums them. The
first micro-batch has nothing to look up; a later one also reads, but doesn't
shuffle or write, what the earlier ones kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.time import month_label
from ridelens.sources.batches import BatchTable

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("picked_up_at", T.TimestampNTZType()),
        T.StructField("dropped_off_at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)

STAGE_FIELDS = {
    "request": {"client_id": "client_id", "requested_at": "datetime"},
    "dispatch": {"driver_id": "driver_id"},
    "pickup": {"picked_up_at": "datetime"},
    "dropoff": {"dropped_off_at": "datetime"},
    "billed": {"amount": "amount"},
}


def request_schema(tables: list[str]) -> T.StructType:
    """The fields of ``REQUEST_SCHEMA`` that the stages among ``tables`` give."""
    given = {"request_id"}.union(*[STAGE_FIELDS.get(name, {}) for name in tables])
    return T.StructType([f for f in REQUEST_SCHEMA.fields if f.name in given])


def stage_rows(name: str, rows: DataFrame, schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """Rows of one stage table in the shape of ``schema``, other stages' fields NULL."""
    given = {"request_id": "request_id", **STAGE_FIELDS[name]}
    return rows.select(
        *[
            (F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def by_request(rows: DataFrame) -> DataFrame:
    """One row per request with all that ``rows`` tell of it; repeated rows are copies.

    A request has few rows, and these seldom lie in one task's input. So they are
    brought together first: folding before that takes time and memory for nothing.
    """
    fields = [name for name in rows.columns if name != "request_id"]
    return rows.repartition("request_id").groupBy("request_id").agg(*[F.max(name).alias(name) for name in fields])


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("k1", T.LongType()),
        T.StructField("k2", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("dur_us", T.LongType()),
        T.StructField("amount", T.DecimalType(22, 2)),
        T.StructField("n", T.LongType()),
    ]
)

VIEW_KEYS = {
    "daily": ["k1", "day"],
    "months": ["k1", "k2"],
    "orphan_dropoff": [],
    "spend": ["k1", "k2"],
}
VIEW_SUMS = {"daily": ["dur_us", "n"], "months": ["n"], "orphan_dropoff": ["n"], "spend": ["amount", "n"]}


def _shape(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select(
        *[cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOTALS_SCHEMA.fields]
    )


def contributions(requests: DataFrame, view: str, sign: int = 1) -> DataFrame:
    """What ``requests``, one row each, add to one view; with ``sign`` -1, what takes that back."""
    absent = [f for f in REQUEST_SCHEMA.fields if f.name not in requests.columns]
    requests = requests.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    has = lambda *names: reduce(Column.__and__, [F.col(name).isNotNull() for name in names])
    n = F.lit(sign)
    month = month_label(F.col("requested_at"))
    if view == "daily":
        return _shape(
            requests.where(has("driver_id", "picked_up_at", "dropped_off_at")),
            k1=F.col("driver_id"),
            day=F.to_date("dropped_off_at"),
            dur_us=n * F.timestamp_diff("MICROSECOND", F.col("picked_up_at"), F.col("dropped_off_at")),
            n=n,
        )
    if view == "months":
        return _shape(requests.where(has("requested_at", "dropped_off_at")), k1=F.col("client_id"), k2=month, n=n)
    if view == "spend":
        return _shape(
            requests.where(has("requested_at", "dropped_off_at", "amount")),
            k1=F.col("client_id"),
            k2=month,
            amount=n * F.col("amount"),
            n=n,
        )
    if view == "orphan_dropoff":
        return _shape(requests.where(has("dropped_off_at") & ~has("requested_at")), n=n)
    raise ValueError(view)


def add_batch(kept: BatchTable, views: dict[str, BatchTable], rows: DataFrame, batch: str) -> None:
    """Keep a micro-batch's rows and add what they change to every view."""
    kept.write(rows, batch)
    new = kept.batches().where(F.col("batch") == batch).drop("batch")
    earlier = kept.batches().where(F.col("batch") != batch).drop("batch")
    known = not earlier.isEmpty()
    if known:
        touched = new.select(F.col("request_id").alias("touched"))
        earlier = earlier.join(touched, F.col("request_id").eqNullSafe(F.col("touched")), "left_semi").persist()
        new = by_request(new.union(earlier)).persist()
        before = by_request(earlier)
    for view, table in views.items():
        changes = contributions(new, view)
        table.write(changes.union(contributions(before, view, -1)) if known else changes, batch)
    if known:
        new.unpersist()
        earlier.unpersist()


def _totals_fold(keys: list[str], sums: list[str]):
    def fold(df: DataFrame) -> DataFrame:
        out = df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
        return _shape(out, **{c: F.col(c) for c in out.columns})

    return fold


def view_tables(
    spark: SparkSession, work_dir: str, views: list[str] | None = None
) -> dict[str, BatchTable]:
    return {
        view: BatchTable(spark, f"{work_dir}/totals/{view}", TOTALS_SCHEMA, _totals_fold(keys, VIEW_SUMS[view]))
        for view, keys in VIEW_KEYS.items()
        if views is None or view in views
    }


def current(table: BatchTable) -> DataFrame:
    """The totals of a view; what was added and taken back again is gone."""
    return table.rows().where("n <> 0")


def interval_of_micros(c: Column) -> Column:
    """A day-time interval from a count of microseconds."""
    secs = (c.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


CLIENT_SCHEMA = T.StructType(
    [T.StructField("client_id", T.LongType()), T.StructField("email", T.StringType())]
)


def run_incremental(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    tables: list[str],
    after_batch: Callable[[dict[str, BatchTable], str], None] | None = None,
    max_files_per_trigger: int | None = None,
    read_stream: Callable[[SparkSession, str, str, int | None], DataFrame] | None = None,
    views: list[str] | None = None,
) -> dict[str, BatchTable]:
    """Run the stream over ``tables`` until no new file is left; return the view tables.

    ``views`` names the maintained views (default all). Client rows, when
    ``client`` is among the tables, are gathered by their own stream in a
    ``client`` table of (client_id, email).
    """
    work, schema = work_dir.rstrip("/"), request_schema(tables)
    rows = reduce(
        DataFrame.unionByName,
        [
            stage_rows(name, read_stream(spark, source_dir, name, max_files_per_trigger), schema)
            for name in tables
            if name != "client"
        ],
    )
    kept = BatchTable(spark, f"{work}/requests", schema, by_request)
    results = view_tables(spark, work, views)

    def apply(batch_rows: DataFrame, batch_id: int) -> None:
        add_batch(kept, results, batch_rows, str(batch_id))
        if after_batch is not None:
            after_batch(results, str(batch_id))

    def start(stream: DataFrame, name: str, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoints/{name}")
        return writer.trigger(availableNow=True).start()

    queries, clients = [start(rows, "requests", apply)], {}
    if "client" in tables:
        table = BatchTable(spark, f"{work}/clients", CLIENT_SCHEMA, lambda df: df.dropDuplicates(["client_id"]))
        stream = read_stream(spark, source_dir, "client", max_files_per_trigger).select("client_id", "email")
        queries.append(start(stream, "clients", lambda df, i: table.write(df, str(i))))
        clients = {"client": table}
    for query in queries:
        query.awaitTermination()
    return results | clients
