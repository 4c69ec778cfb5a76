"""Build small ride table folders for hand-worked cases.

Every table not given is written empty, with its declared schema.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from ridelens.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<dir>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="ridelens-case-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ride(request_id, client_id, requested, driver_id=None, pickup=None, dropoff=None,
         amount=None, source="A", destination="B"):
    """Rows of one ride across the stage tables, as a dict of table -> rows."""
    out = {"request": [(request_id, client_id, ts(requested), source, destination)]}
    if driver_id is not None:
        out["dispatch"] = [(request_id, driver_id)]
    if pickup is not None:
        out["pickup"] = [(request_id, ts(pickup))]
    if dropoff is not None:
        out["dropoff"] = [(request_id, ts(dropoff))]
    if amount is not None:
        out["billed"] = [(request_id, money(amount))]
    return out


def combine(*parts: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for part in parts:
        for name, rows in part.items():
            out.setdefault(name, []).extend(rows)
    return out
