"""Declared schemas of the ten ride tables.

A ride moves through request -> dispatch -> pickup -> dropoff -> billed and may
be rated both ways. Stage tables join to ``request`` on ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "place": T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("location", LOCATION)]
    ),
    "client": T.StructType(
        [
            T.StructField("client_id", T.LongType()),
            T.StructField("firstname", T.StringType()),
            T.StructField("surname", T.StringType()),
            T.StructField("email", T.StringType()),
        ]
    ),
    "driver": T.StructType(
        [T.StructField("driver_id", T.LongType()), T.StructField("trained", T.BooleanType())]
    ),
    "request": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("client_id", T.LongType()),
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("source", T.StringType()),
            T.StructField("destination", T.StringType()),
        ]
    ),
    "dispatch": T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("driver_id", T.LongType())]
    ),
    "pickup": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("datetime", T.TimestampNTZType()),
        ]
    ),
    "dropoff": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("datetime", T.TimestampNTZType()),
        ]
    ),
    "billed": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("amount", T.DecimalType(12, 2)),
        ]
    ),
    "driverrating": T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("rating", T.IntegerType())]
    ),
    "clientrating": T.StructType(
        [T.StructField("request_id", T.LongType()), T.StructField("rating", T.IntegerType())]
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The first column of every table is its key.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Tables whose rows may repeat; repeated rows with the same request_id are
# identical copies. All other tables hold each key once.
REPEATING = ("request", "dropoff", "billed")

# Stage tables: every one carries request_id and attaches to a request.
STAGES = ("dispatch", "pickup", "dropoff", "billed", "driverrating", "clientrating")
