"""What the pairing of clients and drivers tells: fair ratings, and pairs who meet too often."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import materialize
from ridelens.plans.facts import completed_requests
from ridelens.sources.tables import RideTables, load_tables

# Fair ratings lie within this distance of the exact solution.
RATING_TOLERANCE = 1e-7


def chance_of_count(count: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """The probability that a Poisson-distributed count with mean ``expected`` is ``count`` or more.

    Sums the shorter side: the terms from ``count`` up, or those below it. Both
    shrink from the first term on, which makes small probabilities exact too.
    """
    count, expected = count.astype(float), expected.astype(float)
    upper = count > expected
    at = np.where(upper, count, count - 1)
    log_factorial = np.fromiter((math.lgamma(k + 1) for k in np.maximum(at, 0)), float, len(at))
    term = np.where(at < 0, 0, np.exp(at * np.log(expected) - expected - log_factorial))
    total = term.copy()
    going = np.flatnonzero(term > 0)
    while len(going):
        at[going] += np.where(upper[going], 1, 0)
        term[going] *= np.where(upper[going], expected[going] / np.maximum(at[going], 1), at[going] / expected[going])
        at[going] -= np.where(upper[going], 0, 1)
        total[going] += term[going]
        going = going[term[going] > total[going] * 1e-17]
    return np.where(upper, total, 1 - total)


def collusion_suspects(spark: SparkSession, tables: str | RideTables, limit: float = 0.001) -> DataFrame:
    """Clients and drivers who ride together far more often than chance explains.

    If drivers were sent at random, a pair would share ``expected`` completed
    rides: the client's rides times the driver's, by all rides. A pair is listed
    if a Poisson-distributed count with that mean reaches its ``rides`` with a
    ``chance`` of at most ``limit``. The pair's mean ratings of each other come
    along, as traded ratings are high ones.

    Everything is derived from one row per pair, so a client with a large share
    of the rides is combined before any shuffle by client.
    """
    t = load_tables(spark, tables)
    rides = completed_requests(t, "client_id").join(t.select("dispatch", "request_id", "driver_id"), "request_id")
    for given, name in (("driverrating", "driver_rating"), ("clientrating", "client_rating")):
        rides = rides.join(t.select(given, "request_id", F.col("rating").alias(name)), "request_id", "left")
    pairs = materialize(
        rides.groupBy("client_id", "driver_id").agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg("driver_rating").alias("driver_rating"),
            F.avg("client_rating").alias("client_rating"),
        )
    )
    all_rides = pairs.agg(F.sum("rides")).first()[0] or 1
    totals = lambda who: pairs.groupBy(who).agg(F.sum("rides").cast("double").alias(f"{who}_rides"))
    expected = F.col("client_id_rides") * F.col("driver_id_rides") / F.lit(float(all_rides))
    compared = pairs.join(totals("client_id"), "client_id").join(totals("driver_id"), "driver_id").select(
        "client_id", "driver_id", "rides", expected.alias("expected"), "driver_rating", "client_rating"
    )

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            chance = chance_of_count(rows["rides"].to_numpy(), rows["expected"].to_numpy())
            yield rows.assign(chance=chance)[chance <= limit]

    return compared.mapInPandas(
        judge,
        "client_id long, driver_id long, rides long, expected double, driver_rating double, client_rating double, "
        "chance double",
    ).select("client_id", "driver_id", "rides", "expected", "chance", "driver_rating", "client_rating")


def fair_driver_ratings(spark: SparkSession, tables: str | RideTables, weight: float = 5) -> DataFrame:
    """Drivers' ratings without the strictness of the clients they happened to drive.

    A rating is the mean of all ratings plus the driver's quality plus the
    client's leniency. The least-squares fit draws both towards 0 with
    ``weight`` (above 0), as if everyone had that many more average ratings.
    ``fair`` is the mean plus the quality, beside the ``plain`` mean.

    Putting the best leniencies for given qualities into the fit leaves linear
    equations for the qualities. They are solved by conjugate gradients: each
    step passes values from drivers to clients and back over the rated pairs,
    and only five sums reach the driver program. The steps end once no quality
    can be further than ``RATING_TOLERANCE`` from the solution.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    t = load_tables(spark, tables)
    pairs = materialize(
        t.select("driverrating", "request_id", "rating").where("rating IS NOT NULL")
        .join(t.select("request", "request_id", "client_id"), "request_id")
        .join(t.select("dispatch", "request_id", "driver_id"), "request_id")
        .groupBy("client_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    def clients_then_drivers(pairs: DataFrame, value: str) -> DataFrame:
        """Per driver, the sum over its ratings of what each client's ``value`` averages to."""
        client = pairs.groupBy("client_id").agg((F.sum(value) / (F.sum("n") + weight)).alias("mean"))
        return pairs.join(client, "client_id").groupBy("driver_id").agg(F.sum(F.col("n") * F.col("mean")).alias("back"))

    above = pairs.withColumn("above", F.col("total") - F.col("n") * mean)
    drivers = above.groupBy("driver_id").agg(
        F.sum("n").alias("ratings"), F.sum("total").alias("total"), F.sum("above").alias("above")
    )
    size = F.col("ratings") + weight
    state = materialize(
        drivers.join(clients_then_drivers(above, "above"), "driver_id").select(
            "driver_id", "ratings", (F.col("total") / F.col("ratings")).alias("plain"), F.lit(0.0).alias("quality"),
            (F.col("above") - F.col("back")).alias("miss"), ((F.col("above") - F.col("back")) / size).alias("step"),
        )
    )
    while True:
        moved = pairs.join(state.select("driver_id", "step"), "driver_id").withColumn("moved", F.col("n") * F.col("step"))
        state = materialize(
            state.join(clients_then_drivers(moved, "moved"), "driver_id")
            .withColumn("change", size * F.col("step") - F.col("back")).drop("back")
        )
        s = state.agg(
            F.sum(F.col("miss") ** 2).alias("left"),
            F.sum(F.col("miss") ** 2 / size).alias("miss_miss"),
            F.sum(F.col("miss") * F.col("change") / size).alias("miss_change"),
            F.sum(F.col("change") ** 2 / size).alias("change_change"),
            F.sum(F.col("step") * F.col("change")).alias("step_change"),
        ).first()
        # The equations stretch every vector at least ``weight`` times, which bounds the error.
        if not s.left or math.sqrt(s.left) <= RATING_TOLERANCE * weight:
            return state.select("driver_id", "ratings", "plain", (mean + F.col("quality")).alias("fair"))
        far = s.miss_miss / s.step_change
        after = max(s.miss_miss - 2 * far * s.miss_change + far * far * s.change_change, 0.0)
        miss = F.col("miss") - far * F.col("change")
        state = state.select(
            "driver_id", "ratings", "plain", (F.col("quality") + far * F.col("step")).alias("quality"),
            miss.alias("miss"), (miss / size + after / s.miss_miss * F.col("step")).alias("step"),
        )
