"""The ride ledger: one row per request with every stage attached, kept by upserts.

Stage rows of all tables are turned into *events* of one shape and folded
into a per-request *state* with merge rules that do not care about order,
batching or repetition: earliest time wins for the stage times, the set of
distinct bill amounts is united, and single-valued fields keep their one
value. Merging a batch twice therefore changes nothing, and any split of the
rows into batches gives the same ledger.

Stage rows may arrive before their request; the state keeps them, and the
ledger shows a request once its ``request`` row is there. Each batch is kept
as one partition of the state table and upserted by request when the ledger is
read, so a batch costs its own size and a repeated one replaces itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources import storage
from ridelens.sources.batches import BatchTable
from ridelens.sources.tables import RideTables, load_tables

MONEY = T.DecimalType(12, 2)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("has_request", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("picked_up_at", T.TimestampNTZType()),
        T.StructField("dropped_off_at", T.TimestampNTZType()),
        T.StructField("amounts", T.ArrayType(MONEY)),
        T.StructField("driver_rating", T.IntegerType()),
        T.StructField("driver_rated", T.BooleanType()),
        T.StructField("client_rating", T.IntegerType()),
        T.StructField("client_rated", T.BooleanType()),
    ]
)

LEDGER_TABLES = ("request", "dispatch", "pickup", "dropoff", "billed", "driverrating", "clientrating")


def _null(name: str):
    return F.lit(None).cast(STATE_SCHEMA[name].dataType).alias(name)


def events_of(name: str, rows: DataFrame) -> DataFrame:
    """Rows of one stage table as state-shaped events (all other fields NULL)."""
    given = {
        "request": {
            "client_id": F.col("client_id"),
            "requested_at": F.col("datetime"),
            "has_request": F.lit(True),
            "source": F.col("source"),
            "destination": F.col("destination"),
        },
        "dispatch": {"driver_id": F.col("driver_id")},
        "pickup": {"picked_up_at": F.col("datetime")},
        "dropoff": {"dropped_off_at": F.col("datetime")},
        "billed": {"amounts": F.array(F.col("amount").cast(MONEY))},
        "driverrating": {"driver_rating": F.col("rating"), "driver_rated": F.lit(True)},
        "clientrating": {"client_rating": F.col("rating"), "client_rated": F.lit(True)},
    }[name]
    cols = [F.col("request_id")]
    for field in STATE_SCHEMA.fieldNames()[1:]:
        if field in given:
            cols.append(given[field].cast(STATE_SCHEMA[field].dataType).alias(field))
        else:
            cols.append(_null(field))
    return rows.select(*cols)


def all_events(t: RideTables) -> DataFrame:
    return reduce(DataFrame.unionByName, [events_of(n, t.raw(n)) for n in LEDGER_TABLES])


def fold(events: DataFrame) -> DataFrame:
    """Merge events (or states) into one state row per request_id."""
    return events.groupBy("request_id").agg(
        F.max("client_id").alias("client_id"),
        F.min("requested_at").alias("requested_at"),
        F.max("has_request").alias("has_request"),
        F.max("source").alias("source"),
        F.max("destination").alias("destination"),
        F.max("driver_id").alias("driver_id"),
        F.min("picked_up_at").alias("picked_up_at"),
        F.min("dropped_off_at").alias("dropped_off_at"),
        # A set per task and per key: repeated bills collapse before the shuffle.
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("amounts")))).alias("amounts"),
        F.max("driver_rating").alias("driver_rating"),
        F.max("driver_rated").alias("driver_rated"),
        F.max("client_rating").alias("client_rating"),
        F.max("client_rated").alias("client_rated"),
    )


def ledger_view(state: DataFrame) -> DataFrame:
    """The ledger rows of a state: known requests with amount and status."""
    money = T.DecimalType(22, 2)
    amount = F.when(
        F.size("amounts") > 0,
        F.aggregate("amounts", F.lit(0).cast(money), lambda acc, x: (acc + x).cast(money)),
    )
    status = (
        F.when(F.col("dropped_off_at").isNotNull(), F.lit("completed"))
        .when(F.col("picked_up_at").isNotNull(), F.lit("picked_up"))
        .when(F.col("driver_id").isNotNull(), F.lit("dispatched"))
        .otherwise(F.lit("requested"))
    )
    return state.where(F.col("has_request")).select(
        "request_id",
        "client_id",
        "requested_at",
        "driver_id",
        "picked_up_at",
        "dropped_off_at",
        amount.alias("amount"),
        "driver_rating",
        "client_rating",
        status.alias("status"),
    )


def ride_ledger(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """The ledger of a table folder, computed in one pass (no stored state)."""
    return ledger_view(fold(all_events(load_tables(spark, tables))))


def ledger_table(spark: SparkSession, path: str) -> BatchTable:
    """The stored per-request state of a ledger."""
    return BatchTable(spark, path, STATE_SCHEMA, fold)


def ride_ledger_merge(
    spark: SparkSession, tables: str | RideTables, ledger_dir: str | None = None, batch: str = "all"
) -> DataFrame:
    """Upsert all stage rows that a folder holds now into the ledger.

    ``ledger_dir`` (default: a new folder below ``spark.checkpoint.dir``) may
    already hold other batches, which stay. A batch of the same name is
    replaced: run the job again after a stop, or whenever the folder has grown.
    Returns the ledger.
    """
    table = ledger_table(spark, ledger_dir or storage.job_dir(spark, "ride_ledger"))
    table.write(all_events(load_tables(spark, tables)), batch)
    return ledger_view(table.rows())
