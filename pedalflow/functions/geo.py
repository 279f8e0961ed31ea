"""Column expressions for positions on the earth and for UTC calendar arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_DAY = 86_400


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, which would break comparisons and clamps."""
    return F.when(~F.isnan(c), c)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees, ignoring height."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)  # rounding, for positions on opposite sides of the earth
    return F.lit(2 * EARTH_RADIUS_M) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial compass bearing in [0, 360) from the first to the second position: 0 is north, 90 east."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2) - F.radians(lon1)
    y = F.sin(dlmb) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)
    return F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0))


def grid_cell(deg: Column) -> Column:
    """Index of the 0.1-degree weather grid cell: ``floor(deg * 10 + 0.5)``."""
    return F.floor(deg * F.lit(10.0) + F.lit(0.5)).cast("long")


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(1_000_000 * SECONDS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
