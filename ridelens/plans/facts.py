"""Ride facts shared by the analyses.

"Ride" means different things in different questions: a request with a
dropoff (a completed ride), a request with a bill, or a request_id with
dispatch, pickup and dropoff rows (a driven ride). These builders keep the
joins on ``request_id`` together so that Spark shuffles each table once by that
key and reuses the partitioning across the chain of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import broadcast_if_small
from ridelens.sources.tables import RideTables

# The place table is a fixed gazetteer of named points; broadcast it up to
# this many rows and fall back to a shuffle join beyond.
PLACE_BROADCAST_ROWS = 100_000


def completed_requests(t: RideTables, *cols: str) -> DataFrame:
    """Requests that have a dropoff row (de-duplicated), with the chosen request columns."""
    req = t.select("request", "request_id", *cols)
    return req.join(t.select("dropoff", "request_id"), "request_id", "inner")


def billed_requests(t: RideTables, *cols: str, requests: DataFrame | None = None) -> DataFrame:
    """Requests joined to their (de-duplicated) bill: one row per billed request.

    ``requests`` narrows the requests first (for example to some years).
    """
    req = t.select("request", *cols) if requests is None else requests.select("request_id", *cols)
    return req.join(t.select("billed", "request_id", "amount"), "request_id", "inner")


def driven_rides(t: RideTables) -> DataFrame:
    """request_ids with dispatch, pickup and dropoff rows.

    Columns: request_id, driver_id, pickup_at, dropoff_at, duration
    (dropoff minus pickup as a day-time interval, negative on clock errors).
    """
    return (
        t.select("dispatch", "request_id", "driver_id")
        .join(t.select("pickup", "request_id", F.col("datetime").alias("pickup_at")), "request_id")
        .join(
            t.select("dropoff", "request_id", F.col("datetime").alias("dropoff_at")), "request_id"
        )
        .withColumn("duration", F.col("dropoff_at") - F.col("pickup_at"))
    )


def places(t: RideTables) -> DataFrame:
    """``(name, location)`` of the place table, broadcast when its size is proven small.

    The size check runs once per opened table set.
    """
    cached = t.derived.get("places")
    if cached is None:
        cached = broadcast_if_small(t.select("place", "name", "location"), PLACE_BROADCAST_ROWS)
        t.derived["places"] = cached
    return cached


def with_endpoints(df: DataFrame, place: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``source_location`` and ``destination_location`` by exact name match."""
    src = place.select(F.col("name").alias("source"), F.col("location").alias("source_location"))
    dst = place.select(
        F.col("name").alias("destination"), F.col("location").alias("destination_location")
    )
    return df.join(src, "source", how).join(dst, "destination", how)
