"""Data quality: repeated rows, out-of-order stage times and rows to set aside.

These views read the tables as stored (``RideTables.raw``) where repeats are
the subject, and the de-duplicated tables otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.joins import materialize
from ridelens.sources import storage
from ridelens.sources.schemas import KEYS, STAGES, TABLE_NAMES
from ridelens.sources.tables import RideTables, load_tables

RATING_RANGE = (0, 5)


def stage_order_violations(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Rides whose stage times are out of order.

    'pickup_before_request': pickup strictly earlier than the request;
    'dropoff_before_pickup': dropoff strictly earlier than the pickup. ``earlier``
    is the time that came too early and ``later`` the time it must not precede.
    """
    t = load_tables(spark, tables)
    pickup = t.select("pickup", "request_id", F.col("datetime").alias("_p"))
    early_pickup = (
        t.select("request", "request_id", F.col("datetime").alias("_r"))
        .join(pickup, "request_id")
        .where(F.col("_p") < F.col("_r"))
        .select(
            "request_id",
            F.lit("pickup_before_request").alias("check"),
            F.col("_p").alias("earlier"),
            F.col("_r").alias("later"),
        )
    )
    early_dropoff = (
        t.select("dropoff", "request_id", F.col("datetime").alias("_d"))
        .join(pickup, "request_id")
        .where(F.col("_d") < F.col("_p"))
        .select(
            "request_id",
            F.lit("dropoff_before_pickup").alias("check"),
            F.col("_d").alias("earlier"),
            F.col("_p").alias("later"),
        )
    )
    return early_pickup.union(early_dropoff)


def duplicate_row_report(spark: SparkSession, tables: str | RideTables) -> DataFrame:
    """Per table: rows, distinct rows, identical repeats and keys carrying conflicting rows.

    The key is each table's first column; NULLs compare equal. Each table is
    scanned once: grouping by all columns gives every distinct row with its
    multiplicity, and both counts come from that result.
    """
    t = load_tables(spark, tables)
    parts = []
    for name in TABLE_NAMES:
        raw = t.raw(name)
        key = KEYS[name]
        versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = versions.groupBy(key).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                "conflicting_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _quarantine_flags(t: RideTables) -> dict[str, DataFrame]:
    """Per stage table: its distinct rows with a ``reasons`` array (empty when clean)."""
    known_requests = t.select("request", "request_id", F.lit(True).alias("_known"))
    known_drivers = t.select("driver", "driver_id", F.lit(True).alias("_driver_known"))
    out = {}
    for name in STAGES:
        rows = t.raw(name).distinct().join(known_requests, "request_id", "left")
        reasons = [F.when(F.col("_known").isNull(), F.lit("orphan"))]
        if name == "dispatch":
            rows = rows.join(known_drivers, "driver_id", "left")
            reasons.append(F.when(F.col("_driver_known").isNull(), F.lit("unknown_driver")))
        if name in ("driverrating", "clientrating"):
            lo, hi = RATING_RANGE
            bad = F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi)
            reasons.append(F.when(bad, F.lit("bad_rating")))
        columns = t.raw(name).columns
        out[name] = rows.select(*columns, F.filter(F.array(*reasons), lambda r: r.isNotNull()).alias("reasons"))
    return out


def write_quarantine(spark: SparkSession, tables: str | RideTables, out_dir: str) -> dict[str, DataFrame]:
    """Write each stage table's quarantined rows (with reasons) and its clean rows; return the former.

    Layout: ``<out_dir>/quarantine/<table>`` and ``<out_dir>/clean/<table>``.
    Tables that are complete stay as they are, so a stopped run resumes with
    the same folder; give a new one for new input.
    """
    bad = F.size("reasons") > 0
    quarantined = {}
    for name, flagged in _quarantine_flags(load_tables(spark, tables)).items():
        if not storage.exists(spark, f"{out_dir}/clean/{name}"):
            flagged = materialize(flagged)  # both tables come from one pass over the joins
        quarantined[name] = storage.write_once(flagged.where(bad), out_dir, f"quarantine/{name}")
        storage.write_once(flagged.where(~bad).drop("reasons"), out_dir, f"clean/{name}")
    return quarantined


def ride_quarantine(spark: SparkSession, tables: str | RideTables, out_dir: str | None = None) -> DataFrame:
    """Set aside stage rows without a known request or driver, or with an impossible rating.

    Writes the tables of ``write_quarantine`` to ``out_dir`` (by default a new
    folder below ``spark.checkpoint.dir``). Returns one row per (table_name,
    request_id, reason) with the number of distinct rows; reasons are 'orphan',
    'unknown_driver' and 'bad_rating'.
    """
    written = write_quarantine(spark, tables, out_dir or storage.job_dir(spark, "ride_quarantine"))
    parts = [
        rows.select(F.lit(name).alias("table_name"), "request_id", F.explode("reasons").alias("reason"))
        for name, rows in written.items()
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name", "request_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
