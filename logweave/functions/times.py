"""Time column expressions for the log formats.

All parsing is strict: the text must match the layout exactly, otherwise
the result is null and the caller quarantines the row.  Times without an
applied offset are read as UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the time fields in the logs.
TRAFFIC_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
ACCESS_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"
COMPACT_TIME_24H = "yyyyMMddHHmmss"
COMPACT_TIME_12H = "yyyyMMddhhmmss"
REPORT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.S"

_TRAFFIC_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ACCESS_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_traffic_time(c: Column) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` with two-digit fields and a four-digit year."""
    return F.when(c.rlike(_TRAFFIC_SHAPE), F.try_to_timestamp(c, F.lit(TRAFFIC_TIME_PATTERN)))


def parse_access_time(c: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` with an English month abbreviation."""
    return F.when(c.rlike(_ACCESS_SHAPE), F.try_to_timestamp(c, F.lit(ACCESS_TIME_PATTERN)))


def compact_time(ts: Column, clock: int = 24) -> Column:
    """14 digits, year first.  ``clock=12`` writes the hour on a 12-hour
    clock without a day-half marker, as older reports did."""
    if clock not in (12, 24):
        raise ValueError("clock must be 12 or 24")
    return F.date_format(ts, COMPACT_TIME_24H if clock == 24 else COMPACT_TIME_12H)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
