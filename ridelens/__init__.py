"""ridelens: ride-hailing analytics on Spark DataFrames.

The library reads the ten ride tables (place, client, driver, request,
dispatch, pickup, dropoff, billed, driverrating, clientrating), cleans them
of identical repeated rows and answers questions about clients, drivers,
ratings, routes and billing as lazy Spark DataFrames.

Every analysis is a function ``name(spark, tables_dir, **params)`` that
returns a DataFrame; nothing is collected on the Spark driver.
"""

from ridelens.sources.tables import RideTables, load_tables

__all__ = ["RideTables", "load_tables"]
