"""Route analyses: distances between named places, mileage and billings by driver and route.

Places are a fixed gazetteer matched by exact name (case and spaces count).
The place table is broadcast after a size check, so matching ride endpoints
to coordinates never shuffles the ride tables. Route-level results aggregate
rides per (source, destination) text pair first and attach coordinates to the
aggregate, so the distance is computed once per pair rather than per ride.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.geo import great_circle_miles
from ridelens.functions.time import in_year, month_label, two_digit_month
from ridelens.operators.grids import month_series
from ridelens.operators.ranking import top_k_with_ties
from ridelens.operators.relational import period_metrics
from ridelens.operators.joins import broadcast_if_small
from ridelens.plans.facts import PLACE_BROADCAST_ROWS, completed_requests, places, with_endpoints
from ridelens.sources import storage
from ridelens.sources.tables import RideTables, load_tables


def _miles():
    return great_circle_miles(F.col("source_location"), F.col("destination_location"))


def request_distance(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Great-circle miles of every request between its source and destination places.

    ``known`` is true when both names match a place exactly; ``miles`` is NULL
    when a name is unknown or a location or coordinate is missing.
    """
    t = load_tables(spark, tables)
    place = places(t).withColumn("_known", F.lit(True))
    src = place.select(
        F.col("name").alias("source"),
        F.col("location").alias("source_location"),
        F.col("_known").alias("_ks"),
    )
    dst = place.select(
        F.col("name").alias("destination"),
        F.col("location").alias("destination_location"),
        F.col("_known").alias("_kd"),
    )
    return (
        t.select("request", "request_id", "source", "destination")
        .join(src, "source", "left")
        .join(dst, "destination", "left")
        .select(
            "request_id",
            "source",
            "destination",
            (F.col("_ks").isNotNull() & F.col("_kd").isNotNull()).alias("known"),
            _miles().alias("miles"),
        )
    )


def _route_rides(t: RideTables, years: tuple[int, ...] | None = None) -> DataFrame:
    cols = ("datetime", "source", "destination")
    if years:
        asked = reduce(Column.__or__, [in_year(F.col("datetime"), year) for year in years])
        rides = t.requests_in_years(min(years), max(years), *cols).where(asked)
    else:
        rides = t.select("request", *cols)
    rides = (
        rides.join(t.select("dispatch", "request_id", "driver_id"), "request_id")
        .join(t.select("dropoff", "request_id"), "request_id")
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
    )
    return with_endpoints(rides, places(t), "inner").withColumn("miles", _miles())


def ride_routes(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Completed, dispatched rides between known places, with driver, distance and bill."""
    t = load_tables(spark, tables)
    return _route_rides(t).select(
        "request_id",
        "driver_id",
        F.col("datetime").alias("requested_at"),
        "source",
        "destination",
        "miles",
        F.col("amount").cast("decimal(22,2)").alias("amount"),
    )


def driver_monthly_mileage(
    spark: SparkSession, tables: str | RideTables, year: int = 2014
) -> DataFrame:
    """Miles, billings and rides per driver and month ('MM') of ``year``, over rides between known places."""
    t = load_tables(spark, tables)
    return (
        _route_rides(t, (year,))
        .groupBy("driver_id", two_digit_month(F.col("datetime")).alias("month"))
        .agg(
            F.sum("miles").alias("mileage"),
            F.sum("amount").alias("billings"),
            F.count(F.lit(1)).alias("rides"),
        )
    )


def driver_year_over_year(
    spark: SparkSession, tables: str | RideTables, year: int = 2014
) -> DataFrame:
    """``driver_two_years`` for ``year`` and the one after, with columns named for them, e.g. ``mileage_2014``."""
    names = {
        f"{name}_{nth}": f"{name}_{y}"
        for nth, y in (("first", year), ("second", year + 1))
        for name in ("mileage", "billings")
    }
    return driver_two_years(spark, tables, year, year + 1).withColumnsRenamed(names)


def driver_two_years(
    spark: SparkSession, tables: str | RideTables, first_year: int = 2014, second_year: int = 2015
) -> DataFrame:
    """Monthly mileage and billings per driver for any two years with the increases, second minus first.

    Every driver row gets twelve rows, months '01' to '12', with empty sums as
    0. Both years come from one scan and one conditional aggregate; the
    12-month series is generated, not read. Ordered by driver_id and month.
    """
    t = load_tables(spark, tables)
    y0, y1 = first_year, second_year
    when = F.col("datetime")
    facts = period_metrics(
        _route_rides(t, (y0, y1)).withColumn("month", two_digit_month(when)),
        ["driver_id", "month"],
        {"y0": in_year(when, y0), "y1": in_year(when, y1)},
        {"miles": F.col("miles"), "amount": F.col("amount")},
    ).select(
        "driver_id",
        "month",
        F.col("miles_y0").alias("m0"),
        F.col("amount_y0").alias("b0"),
        F.col("miles_y1").alias("m1"),
        F.col("amount_y1").alias("b1"),
    )
    months = F.broadcast(month_series(spark, dt.date(y0, 1, 1), 12))
    grid = t.select("driver", "driver_id").crossJoin(months)
    zero_money = F.lit(0).cast("decimal(22,2)")
    m0, m1 = F.coalesce("m0", F.lit(0.0)), F.coalesce("m1", F.lit(0.0))
    b0, b1 = F.coalesce("b0", zero_money), F.coalesce("b1", zero_money)
    return (
        grid.join(facts, ["driver_id", "month"], "left")
        .select(
            "driver_id",
            "month",
            m0.alias("mileage_first"),
            b0.alias("billings_first"),
            m1.alias("mileage_second"),
            b1.alias("billings_second"),
            (b1 - b0).alias("billings_increase"),
            (m1 - m0).alias("mileage_increase"),
        )
        .orderBy("driver_id", "month")
    )


def driver_year_over_year_2015(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """The year-over-year driver report for 2015 against 2016."""
    return driver_year_over_year(spark, tables, year=2015)


def repaired_requests(t: RideTables) -> DataFrame:
    """Requests whose place texts differ from one place name only by letter case or outer white space, put right.

    A text that equals a name stays; one that fits several names, or none, stays
    too. ``source_state`` and ``destination_state`` are 'exact', 'repaired',
    'unknown' or 'missing' (NULL text).
    """
    def plain(text: Column) -> Column:
        return F.lower(F.btrim(text, F.lit(" \t\n\x0b\f\r")))

    names = t.select("place", "name").where("name IS NOT NULL").distinct()
    exact = broadcast_if_small(names.select("name", F.lit(True).alias("_exact")), PLACE_BROADCAST_ROWS)
    fits = names.groupBy(plain(F.col("name")).alias("_plain")).agg(F.min("name").alias("_fit"), F.count("*").alias("_n"))
    fits = broadcast_if_small(fits.where("_n = 1").drop("_n"), PLACE_BROADCAST_ROWS)
    rides = t.select("request", "request_id", "client_id", "datetime", "source", "destination")
    for end in ("source", "destination"):
        state = (
            F.when(F.col(end).isNull(), "missing").when(F.col("_exact"), "exact")
            .when(F.col("_fit").isNotNull(), "repaired").otherwise("unknown")
        )
        rides = (
            rides.join(exact.withColumnRenamed("name", end), end, "left")
            .withColumn("_plain", plain(F.col(end)))
            .join(fits, "_plain", "left")
            .withColumn(f"{end}_state", state)
            .withColumn(end, F.when(F.col(f"{end}_state") == "repaired", F.col("_fit")).otherwise(F.col(end)))
            .drop("_exact", "_fit", "_plain")
        )
    return rides.select(
        "request_id", "client_id", "datetime", "source", "destination", "source_state", "destination_state"
    )


def request_place_repair(spark: SparkSession, tables: str | RideTables, out_dir: str | None = None) -> DataFrame:
    """Write ``repaired_requests`` as a table to ``out_dir/request`` and return it.

    ``out_dir`` defaults to a new folder below ``spark.checkpoint.dir``.
    """
    out = out_dir or storage.job_dir(spark, "request_place_repair")
    return storage.write_once(repaired_requests(load_tables(spark, tables)), out, "request")


def _completed_pairs(t: RideTables) -> DataFrame:
    return (
        completed_requests(t, "source", "destination")
        .where(F.col("source").isNotNull() & F.col("destination").isNotNull())
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
    )


def route_flows(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Completed rides, billings and distance per ordered (source, destination) text pair.

    ``miles`` is set when both texts equal place names exactly, else NULL.
    """
    t = load_tables(spark, tables)
    flows = _completed_pairs(t).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("billed")
    )
    return with_endpoints(flows, places(t), "left").select(
        "source",
        "destination",
        "rides",
        F.coalesce(F.col("billed"), F.lit(0).cast("decimal(22,2)")).alias("billed"),
        _miles().alias("miles"),
    )


def top_routes_by_billings(
    spark: SparkSession, tables: str | RideTables, k: int = 10
) -> DataFrame:
    """The ``k`` (source, destination) pairs with the largest billed totals, ties included.

    ``rank`` = 1 + number of pairs with a strictly larger total; pairs without
    any bill are left out. No global sort or window: see ``top_k_with_ties``.
    """
    t = load_tables(spark, tables)
    totals = (
        _completed_pairs(t)
        .where(F.col("amount").isNotNull())
        .groupBy("source", "destination")
        .agg(F.sum("amount").alias("billed"))
    )
    return top_k_with_ties(totals, "billed", k).select("source", "destination", "billed", "rank")


def place_activity_monthly(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per place and request month ('YYYY-MM'): completed rides departing from and arriving at it."""
    t = load_tables(spark, tables)
    rides = completed_requests(t, "datetime", "source", "destination").select(
        month_label("datetime").alias("month"), "source", "destination"
    )
    names = places(t).select("name")
    legs = rides.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("source").alias("name"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(
                    F.col("destination").alias("name"), F.lit(0).alias("dep"), F.lit(1).alias("arr")
                ),
            )
        ).alias("leg"),
    ).select("month", "leg.*")
    return (
        legs.join(names, "name", "left_semi")
        .groupBy("name", "month")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum("arr").cast("bigint").alias("arrivals"),
        )
    )


def _normal_name(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_place_names(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Request source/destination texts that match no place name, with counts and a likely place.

    ``suggestion`` is the single place whose name equals the text after trimming
    outer white space and ignoring case; NULL when none or several match.
    """
    t = load_tables(spark, tables)
    req = t.select("request", "request_id", "source", "destination")
    uses = req.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("name"), F.lit("source").alias("role")),
                F.struct(F.col("destination").alias("name"), F.lit("destination").alias("role")),
            )
        ).alias("u")
    ).select("u.*")
    place_names = places(t).select("name")
    counts = (
        uses.where(F.col("name").isNotNull())
        .join(place_names, "name", "left_anti")
        .groupBy("name", "role")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    lookup = broadcast_if_small(
        place_names.groupBy(_normal_name(F.col("name")).alias("_norm")).agg(
            F.when(F.count(F.lit(1)) == 1, F.min("name")).alias("suggestion")
        ),
        PLACE_BROADCAST_ROWS,
    )
    return counts.join(lookup, _normal_name(counts["name"]) == lookup["_norm"], "left").select(
        "name", "role", "requests", "suggestion"
    )


def fare_per_mile_monthly(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per request month: billed amount per mile over billed rides between known places.

    Rides with no distance (a missing location) or zero distance are left
    out, so the ratio divides billings by miles of the same rides.
    """
    t = load_tables(spark, tables)
    rides = _route_rides(t).where(F.col("amount").isNotNull() & (F.col("miles") > 0))
    return rides.groupBy(month_label("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("amount").alias("billed"),
        F.sum("miles").alias("miles"),
        (F.sum("amount").cast("double") / F.sum("miles")).alias("per_mile"),
    )
