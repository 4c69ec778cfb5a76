"""What past rides predict: fares that stand out, and clients about to leave."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.geo import great_circle_miles
from ridelens.functions.time import before_year, seconds_between
from ridelens.operators.joins import materialize
from ridelens.plans.facts import billed_requests, places, with_endpoints
from ridelens.sources.tables import RideTables, load_tables


def fare_audit(spark: SparkSession, tables: str | RideTables, limit: float = 3) -> DataFrame:
    """Rides billed more than ``limit`` typical differences off what minutes and miles predict.

    The prediction is the least-squares fit over all billed rides that took
    time and whose distance is known; the typical difference is their root
    mean square. One aggregate gives the fit, so only its nine moments reach
    the driver.
    """
    t = load_tables(spark, tables)
    rides = (
        billed_requests(t, "source", "destination")
        .join(t.select("pickup", "request_id", F.col("datetime").alias("pickup_at")), "request_id")
        .join(t.select("dropoff", "request_id", F.col("datetime").alias("dropoff_at")), "request_id")
        .where("dropoff_at > pickup_at")
    )
    miles = great_circle_miles(F.col("source_location"), F.col("destination_location"))
    rides = materialize(
        with_endpoints(rides, places(t))
        .select(
            "request_id",
            F.col("amount").cast("decimal(22,2)").alias("amount"),
            (seconds_between(F.col("pickup_at"), F.col("dropoff_at")) / 60).alias("minutes"),
            miles.alias("miles"),
        )
        .where("miles IS NOT NULL")
    )
    m = rides.withColumn("paid", F.col("amount").cast("double")).agg(
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in ("paid", "minutes", "miles")],
        *[
            F.coalesce(F.covar_pop(a, b), F.lit(0.0)).alias(f"{a}_{b}")
            for a, b in (("minutes", "minutes"), ("minutes", "miles"), ("miles", "miles"), ("minutes", "paid"), ("miles", "paid"))
        ],
    ).first()
    spread = np.array([[m.minutes_minutes, m.minutes_miles], [m.minutes_miles, m.miles_miles]])
    per_minute, per_mile = (np.linalg.pinv(spread) @ [m.minutes_paid, m.miles_paid]).tolist()
    expected = m.paid + per_minute * (F.col("minutes") - m.minutes) + per_mile * (F.col("miles") - m.miles)
    audited = rides.withColumn("expected", expected).withColumn("difference", F.col("amount").cast("double") - F.col("expected"))
    typical = audited.agg(F.sqrt(F.avg(F.col("difference") ** 2)).alias("typical"))
    return (
        audited.join(F.broadcast(typical), F.abs("difference") > limit * F.col("typical"))
        .drop("typical")
    )


def client_lapse_forecast(spark: SparkSession, tables: str | RideTables, year: int = 2015) -> DataFrame:
    """How likely each client of the year before ``year`` is to have no billed ride in ``year``.

    A logistic regression on the logarithm of a year's rides, learned from who
    left in earlier years. Clients with equal rides count as one weighted row,
    so the fit reads a table as long as the distinct ride counts. One made
    leaver and one made stayer with a single ride keep the fit defined where
    the earlier years lack either.
    """
    t = load_tables(spark, tables)
    requests = t.select("request", "client_id", "datetime").where(before_year(F.col("datetime"), year))
    years = materialize(
        billed_requests(t, "client_id", "datetime", requests=requests)
        .groupBy("client_id", F.year("datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    came_back = years.select("client_id", (F.col("year") - 1).alias("year"), F.lit(0.0).alias("left"))
    past = (
        years.where(F.col("year") < year - 1)
        .join(came_back, ["client_id", "year"], "left")
        .groupBy("rides", F.coalesce("left", F.lit(1.0)).alias("left"))
        .agg(F.count(F.lit(1)).cast("double").alias("clients"))
        .unionByName(spark.createDataFrame([(1, 0.0, 1.0), (1, 1.0, 1.0)], "rides long, left double, clients double"))
    )
    features = VectorAssembler(inputCols=["size"], outputCol="features")
    sized = lambda df: features.transform(df.withColumn("size", F.log("rides")))
    model = LogisticRegression(labelCol="left", weightCol="clients").fit(sized(past))
    return model.transform(sized(years.where(F.col("year") == year - 1))).select(
        "client_id", "rides", vector_to_array("probability")[1].alias("probability")
    )
