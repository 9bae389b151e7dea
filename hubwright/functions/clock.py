"""Helpers for timestamps stored as TIMESTAMP_NTZ in UTC, regardless of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubwright.functions.columns import ColumnOrName

EPOCH = datetime(1970, 1, 1)


def utc_literal(value: datetime | date) -> Column:
    """Return a TIMESTAMP_NTZ literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), utc_literal(EPOCH))


def utc_now() -> Column:
    """Return the query start time in UTC, which is the same for all rows."""
    return as_utc(F.current_timestamp())
