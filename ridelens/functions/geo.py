"""Great-circle distance between (lon, lat) points, as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in statute miles used for point distances.
EARTH_RADIUS_MILES = 3958.747716


def great_circle_miles(p: Column, q: Column) -> Column:
    """Haversine distance in statute miles between two ``struct<lon, lat>`` points.

    Coordinates are degrees. The result is NULL when either point or any of
    its coordinates is NULL. The haversine term is clamped to 1 with ``when``
    rather than ``least``, because ``least`` skips NULLs and would turn a
    missing point into a distance.
    """
    lat1, lat2 = F.radians(p["lat"]), F.radians(q["lat"])
    dlon = F.radians(p["lon"]) - F.radians(q["lon"])
    dlat = lat1 - lat2
    h = F.sin(dlat / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(dlon / 2) ** 2
    s = F.sqrt(h)
    s = F.when(s > 1.0, F.lit(1.0)).otherwise(s)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(s)
