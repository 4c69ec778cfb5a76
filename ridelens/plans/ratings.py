"""Rating analyses: per-driver histograms and how clients rate versus are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.relational import value_histogram
from ridelens.sources.tables import RideTables, load_tables

LEVELS = (5, 4, 3, 2, 1, 0)


def rating_histogram(
    spark: SparkSession, tables: str | RideTables, require_top: bool = True
) -> DataFrame:
    """Count of each star rating, 5 down to 0, per driver; an empty bucket is NULL.

    A rating belongs to the driver dispatched to its request. By default only
    drivers with at least one 5 are listed; ``require_top=False`` lists every
    driver row. All six counts come from one conditional aggregate. Ordered by
    r5 .. r0, each descending with NULL first.
    """
    t = load_tables(spark, tables)
    rated = t.driverrating.where(F.col("rating").isNotNull()).join(
        t.select("dispatch", "request_id", "driver_id"), "request_id"
    )
    hist = value_histogram(rated, ["driver_id"], "rating", LEVELS, "r", zero_as_null=True)
    how = "inner" if require_top else "left"
    out = t.select("driver", "driver_id").join(hist, "driver_id", how)
    if require_top:
        out = out.where(F.col("r5").isNotNull())
    cols = [f"r{v}" for v in LEVELS]
    return out.select("driver_id", *cols).orderBy(*[F.col(c).desc_nulls_first() for c in cols])


def rating_histogram_all_drivers(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """``rating_histogram`` for every driver row, including drivers without a 5."""
    return rating_histogram(spark, tables, require_top=False)


def rating_reciprocity(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per client: mean driver rating it gave minus mean rating it received, over its client-rated rides.

    Starts from every clientrating row; the driver rating of the same ride is
    used when present. The two means may cover different rides, so this is
    not the mean of paired differences. Client ratings whose request is
    unknown form one NULL-client row. ``count`` is the number of non-NULL client
    ratings. Ordered by difference ascending, NULL last.
    """
    t = load_tables(spark, tables)
    rides = (
        t.select("clientrating", "request_id", F.col("rating").alias("received"))
        .join(t.select("driverrating", "request_id", F.col("rating").alias("given")), "request_id", "left")
        .join(t.select("request", "request_id", "client_id"), "request_id", "left")
    )
    return (
        rides.groupBy("client_id")
        .agg(
            (F.avg("given") - F.avg("received")).alias("difference"),
            F.count("received").alias("count"),
        )
        .orderBy(F.col("difference").asc_nulls_last())
    )


def rating_pair_difference(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per client: mean of (driver rating minus client rating) over rides rated both ways."""
    t = load_tables(spark, tables)
    pairs = (
        t.select("request", "request_id", "client_id")
        .join(
            t.driverrating.where(F.col("rating").isNotNull()).select(
                "request_id", F.col("rating").alias("given")
            ),
            "request_id",
        )
        .join(
            t.clientrating.where(F.col("rating").isNotNull()).select(
                "request_id", F.col("rating").alias("received")
            ),
            "request_id",
        )
    )
    return pairs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("given") - F.col("received")).alias("difference"),
    )
