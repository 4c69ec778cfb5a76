"""Run the ten core analyses on one table folder and write each result, resumably.

Each analysis is written to a fresh staging folder and renamed into
``<out_dir>/<analysis>`` only after Spark's commit protocol has finished the
write, so a result folder is either complete or absent. A restarted run skips
every analysis whose folder exists, and a stop part-way leaves at most an
uncommitted staging folder that nothing reads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans import clients, drivers, ratings, routes
from ridelens.sources import storage
from ridelens.sources.tables import RideTables, load_tables

CORE_ANALYSES: dict[str, Callable[[SparkSession, RideTables], DataFrame]] = {
    "active_months": clients.active_months,
    "lapsed_clients": clients.lapsed_clients,
    "fatigue_streaks": drivers.fatigue_streaks,
    "driver_improvement": drivers.driver_improvement,
    "monthly_spend": clients.monthly_spend,
    "extreme_riders": clients.extreme_riders,
    "rating_histogram": ratings.rating_histogram,
    "rating_reciprocity": ratings.rating_reciprocity,
    "consistent_raters": clients.consistent_raters,
    "driver_year_over_year": routes.driver_year_over_year,
}


def run_suite(
    spark: SparkSession,
    tables: str | RideTables,
    out_dir: str,
    analyses: dict[str, Callable[[SparkSession, RideTables], DataFrame]] = CORE_ANALYSES,
) -> list[str]:
    """Write every analysis not yet committed below ``out_dir``; return the names written now."""
    t = load_tables(spark, tables)
    written = []
    for name, fn in analyses.items():
        if storage.exists(spark, f"{out_dir}/{name}"):
            continue
        storage.write_once(fn(spark, t), out_dir, name)
        written.append(name)
    return written


def suite_report(
    spark: SparkSession, out_dir: str, names: list[str] | None = None
) -> DataFrame:
    """``(analysis, rows)`` counted from the committed result folders."""
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("analysis"), "rows")
        for name in (names or list(CORE_ANALYSES))
    ]
    return reduce(DataFrame.unionByName, parts)


def analysis_suite_run(
    spark: SparkSession, tables: str | RideTables, out_dir: str | None = None
) -> DataFrame:
    """Run (or resume) the ten analyses into ``out_dir`` and report their row counts.

    ``out_dir`` defaults to a new folder below ``spark.checkpoint.dir``; pass
    the same folder again to resume a stopped run.
    """
    out = out_dir or storage.job_dir(spark, "analysis_suite")
    run_suite(spark, tables, out)
    return suite_report(spark, out)
