"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def day_start_plus_hours(day: Column, hours: float) -> Column:
    """Midnight UTC of a date column plus a number of hours, as a timestamp."""
    seconds = F.unix_date(day).cast("long") * SECONDS_PER_DAY + int(round(hours * 3600))
    return F.timestamp_seconds(seconds)


def plus_hours(ts: Column, hours: float) -> Column:
    """A timestamp column moved by a number of hours."""
    return F.timestamp_micros(F.unix_micros(ts) + int(round(hours * 3_600_000_000)))
