"""Strict parsing of text into typed values.

Every parser returns NULL for a value it does not accept instead of failing
the query, so one bad field never stops a load; the reports in
``snapsync.plans.validation`` list the values that were lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shapes end with \z, not $, which would let a line break follow.
# Accepted shapes of a date in raw files: ISO year-month-day and US month/day/year.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An optionally signed run of decimal digits.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A UTC time written as YYYY-MM-DDTHH:MM:SS with an optional 1 to 6 digit fraction.
UTC_STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _try_to_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def parse_iso_date(c: Column) -> Column:
    """A valid calendar date written YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def parse_flexible_date(c: Column) -> Column:
    """A valid calendar date written YYYY-MM-DD or M/D/YYYY, else NULL."""
    return parse_iso_date(c).when(c.rlike(US_DATE_SHAPE), _try_to_date(c, "M/d/yyyy"))


def parse_int(c: Column, type_name: str = "int") -> Column:
    """An optionally signed decimal integer that fits ``type_name``, else NULL."""
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast(type_name))


def parse_utc_stamp(c: Column) -> Column:
    """A timestamp from ``YYYY-MM-DDTHH:MM:SS[.f]`` read as UTC, else NULL.

    The zone is appended before the cast, so the session time zone does not
    change the instant, and the fraction is kept to the microsecond.
    """
    return F.when(c.rlike(UTC_STAMP_SHAPE), F.concat(c, F.lit("Z")).try_cast("timestamp"))
