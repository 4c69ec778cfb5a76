"""Calendar keys and interval helpers for TIMESTAMP_NTZ columns.

Spark's datetime patterns are case sensitive: ``yyyy`` is the year and ``dd``
the day of month (``DD`` would be the day of year), so month and day labels
are built from these helpers rather than ad hoc format strings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """Zero-padded ``YYYY-MM`` text of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def month_label_unpadded(ts: Column) -> Column:
    """``<year> <month>`` with an unpadded month number, such as ``2014 3``."""
    return F.concat_ws(" ", F.year(ts).cast("string"), F.month(ts).cast("string"))


def day_label(ts: Column) -> Column:
    """``YYYY-MM-DD`` text of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM-dd")


def two_digit_month(ts: Column) -> Column:
    """Month number as two-digit text, ``01`` to ``12``."""
    return F.date_format(ts, "MM")


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1)


def in_year(ts: Column, year: int) -> Column:
    """``ts`` lies in calendar ``year``, as a range predicate that Parquet can push down."""
    return (ts >= F.lit(year_start(year))) & (ts < F.lit(year_start(year + 1)))


def before_year(ts: Column, year: int) -> Column:
    return ts < F.lit(year_start(year))


def midnight(d: Column) -> Column:
    """Midnight of a date as TIMESTAMP_NTZ, for comparing with timestamps."""
    return d.cast("timestamp_ntz")


def zero_interval() -> Column:
    return F.lit(dt.timedelta(0))


def hours(n: float) -> Column:
    return F.lit(dt.timedelta(hours=n))


def minutes(n: float) -> Column:
    return F.lit(dt.timedelta(minutes=n))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds as DOUBLE (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional days as DOUBLE, from microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 86_400e6
