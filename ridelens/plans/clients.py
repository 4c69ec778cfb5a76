"""Client analyses: activity, spend, lapsing, extremes, rating coverage.

Every function takes ``(spark, tables, ...)`` where ``tables`` is a tables
folder or an open ``RideTables``, and returns a lazy DataFrame.

Clients are skewed (one corporate account places about a tenth of all
requests), so facts are always aggregated to the client grain *before* they
are joined to ``client``: partial aggregation then combines the hot client's
rows map-side and the client join sees one row per client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.time import before_year, in_year, month_label, month_label_unpadded
from ridelens.operators.components import connected_components
from ridelens.operators.grids import densify
from ridelens.operators.ranking import extreme_values, nth_distinct_values
from ridelens.operators.relational import (
    count_if,
    for_all_groups,
    period_metrics,
    total_vs_period_average,
)
from ridelens.plans.facts import billed_requests, completed_requests
from ridelens.sources.tables import RideTables, load_tables


def active_months(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Distinct calendar months in which each client requested a completed ride.

    Columns ``(client_id, email, months)``, ordered by months descending. Clients
    without completed rides are absent. Dropoffs whose request is unknown, or
    whose client has no client row, form one extra ``(NULL, NULL, 0)`` row.
    """
    t = load_tables(spark, tables)
    req = t.select("request", "client_id", "datetime").select(
        "request_id", "client_id", month_label("datetime").alias("month")
    )
    per_client = (
        t.select("dropoff", "request_id")
        .join(req, "request_id", "left")
        .groupBy("client_id")
        .agg(F.count_distinct("month").alias("months"))
    )
    client = t.select("client", F.col("client_id").alias("cid"), "email")
    joined = per_client.join(client, per_client.client_id == client.cid, "left")
    # Unmatched rows (unknown request or client) collapse into one NULL row;
    # this second aggregate runs over client-grain rows only.
    return (
        joined.groupBy(F.col("cid").alias("client_id"), "email")
        .agg(F.max(F.when(F.col("cid").isNotNull(), F.col("months")).otherwise(0)).alias("months"))
        .orderBy(F.col("months").desc())
    )


def _client_label(t: RideTables) -> DataFrame:
    return t.select("client", 
        "client_id",
        F.concat_ws(" ", "firstname", "surname").alias("name"),
        F.coalesce(F.col("email"), F.lit("unknown")).alias("email"),
    )


def lapsed_clients(
    spark: SparkSession,
    tables: str | RideTables,
    year: int = 2014,
    min_billed: float = 500,
    max_rides: int = 10,
    include_zero: bool = False,
) -> DataFrame:
    """Former big spenders whose billed ride count fell from ``year`` to ``year + 1``.

    A client is kept when its bills before ``year`` sum to more than
    ``min_billed``, it has 1 to ``max_rides`` billed rides in ``year`` and fewer
    in ``year + 1``. By default a client with no billed ride in ``year + 1`` is
    dropped; ``include_zero=True`` keeps it with a count of 0.
    Columns ``(client_id, name, email, billed, decline)``, unordered.
    """
    t = load_tables(spark, tables)
    rides = billed_requests(t, "client_id", "datetime", requests=t.requests_in_years(None, year + 1, "client_id", "datetime"))
    when = F.col("datetime")
    per = period_metrics(
        rides,
        ["client_id"],
        {"before": before_year(when, year), "y0": in_year(when, year), "y1": in_year(when, year + 1)},
        {"amount": F.col("amount")},
    ).select(
        "client_id",
        F.col("amount_before").alias("billed"),
        F.col("n_y0").alias("n0"),
        F.col("n_y1").alias("n1"),
    )
    kept = per.where(
        (F.col("billed") > F.lit(min_billed))
        & (F.col("n0") >= 1)
        & (F.col("n0") <= max_rides)
        & (F.col("n1") < F.col("n0"))
    )
    if not include_zero:
        kept = kept.where(F.col("n1") >= 1)
    return kept.join(_client_label(t), "client_id", "inner").select(
        "client_id", "name", "email", "billed", (F.col("n0") - F.col("n1")).alias("decline")
    )


def lapsed_clients_including_no_ride(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """``lapsed_clients`` that also keeps clients with no billed ride in the later year."""
    return lapsed_clients(spark, tables, include_zero=True)


def monthly_spend(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Each client's billed total per month beside the month's average bill.

    One row per client row and per month that has any request (month as
    unpadded ``'2014 3'`` text). ``total`` sums the client's billed completed
    rides (0 if none); ``comparison`` is ``'at or above'`` when the client has a
    billed completed ride that month and its total is at least the month's mean
    bill per ride, else ``'below'``. The test uses ``total * n >= sum`` so that
    no rounded decimal average is involved. Ordered by month text, total,
    client_id.
    """
    t = load_tables(spark, tables)
    month = month_label_unpadded(F.col("datetime")).alias("month")
    billed = billed_requests(t, "client_id", "datetime").join(
        t.select("dropoff", "request_id"), "request_id"
    ).select("client_id", month, "amount")
    facts = total_vs_period_average(billed, ["client_id"], "month", "amount").select(
        "client_id", "month", "total", "at_or_above"
    )
    months = t.raw("request").select(month).distinct()
    grid = densify(
        facts,
        t.select("client", "client_id"),
        months,
        ["client_id", "month"],
        {},
    )
    return grid.select(
        "client_id",
        "month",
        F.coalesce(F.col("total"), F.lit(0).cast("decimal(22,2)")).alias("total"),
        F.when(F.col("at_or_above"), F.lit("at or above"))
        .otherwise(F.lit("below"))
        .alias("comparison"),
    ).orderBy("month", "total", "client_id")


def _yearly_ride_grid(t: RideTables) -> DataFrame:
    """Completed rides per client row and dropoff year (text), 0-filled."""
    counts = (
        completed_requests(t, "client_id", "datetime")
        .groupBy("client_id", F.date_format("datetime", "yyyy").alias("year"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    years = t.raw("dropoff").select(F.date_format("datetime", "yyyy").alias("year")).distinct()
    return densify(
        counts, t.select("client", "client_id"), years, ["client_id", "year"], {"rides": 0}
    ).select("client_id", "year", F.col("rides").cast("bigint").alias("rides"))


def extreme_riders(spark: SparkSession, tables: str | RideTables, k: int = 3) -> DataFrame:
    """Client-years whose completed ride count is among the k highest or k lowest counts.

    The grid is every client row times every year in which any dropoff
    happened; rides are counted by request year, 0 where none. Counts are
    compared as distinct values over all years, ties kept. Ordered by rides
    descending, then year.
    """
    t = load_tables(spark, tables)
    grid = _yearly_ride_grid(t)
    return extreme_values(grid, "rides", k).orderBy(F.col("rides").desc(), F.col("year").asc())


def ride_count_extremes(spark: SparkSession, tables: str | RideTables, k: int = 3) -> DataFrame:
    """The k highest and k lowest distinct yearly ride counts of the client-year grid.

    Columns ``(side, n, rides, cells)``: rides is the n-th largest ('highest') or
    smallest ('lowest') distinct value, NULL if fewer exist; cells counts the grid
    cells holding it (0 when NULL).
    """
    t = load_tables(spark, tables)
    counts = _yearly_ride_grid(t).groupBy("rides").agg(F.count(F.lit(1)).alias("cells"))
    ranked = nth_distinct_values(spark, counts, "rides", k)
    return ranked.select(
        "side", "n", "rides", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells")
    )


def client_year_billing(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Billed total and billed ride count per client and request year."""
    t = load_tables(spark, tables)
    return (
        billed_requests(t, "client_id", "datetime")
        .groupBy("client_id", F.year("datetime").alias("year"))
        .agg(F.sum("amount").alias("billed"), F.count(F.lit(1)).alias("rides"))
    )


def client_yearly_rides(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Completed rides per client and request year (clients taken from request)."""
    t = load_tables(spark, tables)
    return (
        completed_requests(t, "client_id", "datetime")
        .groupBy("client_id", F.year("datetime").alias("year"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def client_month_billing_vs_average(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per client and 'YYYY-MM' month with completed rides: billed total vs the month's mean bill.

    ``total`` is NULL when none of the rides is billed; ``month_avg`` is the mean
    amount over billed completed rides of all clients; ``at_or_above`` compares
    exactly (``total * n >= sum``) and is NULL when either side is NULL.
    """
    t = load_tables(spark, tables)
    rides = (
        completed_requests(t, "client_id", "datetime")
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
        .select("client_id", month_label("datetime").alias("month"), "amount")
    )
    return total_vs_period_average(rides, ["client_id"], "month", "amount").select(
        "client_id", "month", "total", F.col("period_avg").alias("month_avg"), "at_or_above"
    )


def client_year_over_year_billing(
    spark: SparkSession, tables: str | RideTables, year: int = 2014
) -> DataFrame:
    """Per client row, billed totals and ride counts of ``year`` and ``year + 1`` with changes."""
    t = load_tables(spark, tables)
    y0, y1 = year, year + 1
    when = F.col("datetime")
    rides = billed_requests(
        t, "client_id", "datetime", requests=t.requests_in_years(y0, y1, "client_id", "datetime")
    )
    per = period_metrics(
        rides, ["client_id"], {"y0": in_year(when, y0), "y1": in_year(when, y1)},
        {"amount": F.col("amount")},
    ).select(
        "client_id",
        F.col("amount_y0").alias("b0"),
        F.col("amount_y1").alias("b1"),
        F.col("n_y0").alias("r0"),
        F.col("n_y1").alias("r1"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    out = t.select("client", "client_id").join(per, "client_id", "left")
    b0, b1 = F.coalesce("b0", zero), F.coalesce("b1", zero)
    r0, r1 = F.coalesce("r0", F.lit(0).cast("bigint")), F.coalesce("r1", F.lit(0).cast("bigint"))
    return out.select(
        "client_id",
        b0.alias(f"billed_{y0}"),
        b1.alias(f"billed_{y1}"),
        (b1 - b0).alias("billed_change"),
        r0.alias(f"rides_{y0}"),
        r1.alias(f"rides_{y1}"),
        (r1 - r0).alias("rides_change"),
    )


def client_profile(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """One summary row per client: activity, active months, spend, ratings, first and last request.

    All stage tables join the requests on ``request_id`` (one co-partitioned
    chain), then a single aggregate per client feeds a join to ``client``.
    """
    t = load_tables(spark, tables)
    rides = (
        t.select("request", "request_id", "client_id", "datetime")
        .join(t.select("dropoff", "request_id", F.lit(True).alias("done")), "request_id", "left")
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
        .join(
            t.select("driverrating", "request_id", F.col("rating").alias("given")),
            "request_id",
            "left",
        )
        .join(
            t.select("clientrating", "request_id", F.col("rating").alias("received")),
            "request_id",
            "left",
        )
    )
    per = rides.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("done").alias("completed"),
        F.count_distinct(F.when(F.col("done"), month_label("datetime"))).alias("months_active"),
        F.sum("amount").alias("billed"),
        F.avg("given").alias("rating_given"),
        F.avg("received").alias("rating_received"),
        F.min("datetime").alias("first_request"),
        F.max("datetime").alias("last_request"),
    )
    zero = F.lit(0).cast("bigint")
    return t.select("client", "client_id", "email").join(per, "client_id", "left").select(
        "client_id",
        "email",
        F.coalesce("requests", zero).alias("requests"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("months_active", zero).alias("months_active"),
        F.coalesce("billed", F.lit(0).cast("decimal(22,2)")).alias("billed"),
        "rating_given",
        "rating_received",
        "first_request",
        "last_request",
    )


def client_month_grid(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Every client row in every 'YYYY-MM' month with a request: completed rides and billed total, 0-filled."""
    t = load_tables(spark, tables)
    month = month_label("datetime").alias("month")
    facts = (
        completed_requests(t, "client_id", "datetime")
        .join(t.select("billed", "request_id", "amount"), "request_id", "left")
        .groupBy("client_id", month)
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("amount").alias("billed"))
    )
    months = t.raw("request").select(month).distinct()
    return densify(
        facts,
        t.select("client", "client_id"),
        months,
        ["client_id", "month"],
        {"rides": 0, "billed": F.lit(0).cast("decimal(22,2)")},
    ).select("client_id", "month", F.col("rides").cast("bigint").alias("rides"), "billed")


def client_retention_cohorts(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Clients by month of first completed ride, counted as active in each later month.

    ``(cohort 'YYYY-MM', age in months >= 0, clients)``. Each client is first
    reduced to its distinct active months (bounded by the calendar), so the
    per-client window sees at most one row per month even for a hot client.
    """
    t = load_tables(spark, tables)
    idx = (F.year("datetime") * 12 + F.month("datetime") - 1).alias("m")
    active = completed_requests(t, "client_id", "datetime").select("client_id", idx).distinct()
    first = active.groupBy("client_id").agg(F.min("m").alias("c"))
    return (
        active.join(first, "client_id")
        .groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("age"))
        .agg(F.count(F.lit(1)).alias("clients"))
        .select(
            F.format_string(
                "%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int")
            ).alias("cohort"),
            "age",
            "clients",
        )
    )


def _assigned_groups(t: RideTables, ignore_undispatched: bool) -> DataFrame:
    how = "inner" if ignore_undispatched else "left"
    return (
        t.select("request", "request_id", "client_id")
        .join(t.select("dispatch", "request_id", "driver_id"), "request_id", how)
        .join(t.select("driverrating", "request_id", F.lit(1).alias("_row")), "request_id", "left")
        .withColumn("rated", F.when(F.col("driver_id").isNotNull(), F.col("_row")))
    )


def consistent_raters(
    spark: SparkSession, tables: str | RideTables, ignore_undispatched: bool = False
) -> DataFrame:
    """Clients who left a driver rating for every driver they were assigned.

    A client's requests are grouped by dispatched driver; a group is rated when
    any of its requests has a driverrating row (even with a NULL rating).
    Undispatched requests form a group of their own that is never rated, so by
    default such a client is excluded; ``ignore_undispatched=True`` skips those
    requests. Columns ``(client_id, email)`` ordered by email, NULL last.
    """
    t = load_tables(spark, tables)
    raters = for_all_groups(
        _assigned_groups(t, ignore_undispatched), "client_id", "driver_id", F.col("rated")
    )
    return (
        raters.join(t.select("client", "client_id", "email"), "client_id", "left")
        .select("client_id", "email")
        .orderBy(F.col("email").asc_nulls_last())
    )


def consistent_raters_dispatched_only(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """``consistent_raters`` ignoring requests that were never dispatched."""
    return consistent_raters(spark, tables, ignore_undispatched=True)


def client_rating_coverage(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per client in request: distinct drivers assigned, how many it rated, undispatched requests."""
    t = load_tables(spark, tables)
    groups = (
        _assigned_groups(t, ignore_undispatched=False)
        .groupBy("client_id", "driver_id")
        .agg(F.count("rated").alias("_w"), F.count(F.lit(1)).alias("_n"))
    )
    per = groups.groupBy("client_id").agg(
        F.count("driver_id").alias("drivers"),
        count_if(F.col("driver_id").isNotNull() & (F.col("_w") > 0)).alias("rated_drivers"),
        F.coalesce(F.sum(F.when(F.col("driver_id").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("undispatched"),
    )
    return per.select(
        "client_id",
        "drivers",
        "rated_drivers",
        "undispatched",
        (
            (F.col("drivers") == F.col("rated_drivers"))
            & (F.col("drivers") > 0)
            & (F.col("undispatched") == 0)
        ).alias("all_rated"),
    )


def duplicate_clients(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Client accounts that share an email or a full name, directly or through other accounts.

    Emails and names are compared in lower case and without outer white space;
    missing ones match nothing. Returns ``(client_id, group_id, accounts)`` for
    accounts in groups of two or more, named by their smallest client_id.

    Each shared email or name ties its accounts to the smallest of them, so a
    value that very many accounts share costs one link per account.
    """
    def plain(name: str) -> Column:
        value = F.trim(F.lower(name), F.lit(" \t\r\n"))
        return F.when(value != "", value)

    email, first, last = plain("email"), plain("firstname"), plain("surname")
    full_name = F.when(first.isNotNull() & last.isNotNull(), F.struct(first.alias("first"), last.alias("last")))
    same_email = F.when(email.isNotNull(), F.struct(email.alias("first"), F.lit(None).cast("string").alias("last")))
    t = load_tables(spark, tables)
    marks = t.select("client", "client_id", "email", "firstname", "surname").select(
        "client_id", F.explode(F.array(same_email, full_name)).alias("mark")
    ).where("mark IS NOT NULL")
    oldest = marks.groupBy("mark").agg(F.min("client_id").alias("a"))
    groups = connected_components(marks.join(oldest, "mark").select("a", F.col("client_id").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("client_id"), F.col("component").alias("group_id"), "accounts"
    )
