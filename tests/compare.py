"""Compare a Spark result with DuckDB reference SQL over the same table files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ridelens.sources.schemas import TABLE_NAMES


def duckdb_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.timedelta):
        return round(v.total_seconds(), 3)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "num", v))
        else:
            out.append((0, type(v).__name__, v))
    return tuple(out)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered_by: list[str] | None = None):
    """Same columns and the same multiset of rows (floats to 9 significant digits)."""
    got_cols = spark_df.columns
    got = rows_of(spark_df.collect())
    want_cols, want_rows = duckdb_result(sql, tables_dir)
    assert got_cols == want_cols, (got_cols, want_cols)
    want = rows_of(want_rows)
    assert len(got) == len(want), (len(got), len(want))
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got_sorted, want_sorted):
        assert _close(a, b), (a, b)
    if ordered_by:
        idx = [got_cols.index(c) for c in ordered_by]
        got_keys = [tuple(r[i] for i in idx) for r in got]
        want_keys = [tuple(r[i] for i in idx) for r in want]
        assert got_keys == want_keys


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (int, float)):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
