"""Date column functions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, make_date, unix_date, when

MONTH_LENGTHS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of `timestamp` as a `timestamp_ntz` literal."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def parse_int_date(date_int: Column) -> Column:
    """Parse a yyyyMMdd integer, returning null unless it is a valid eight-digit date.

    Uses arithmetic, which is about ten times as fast as formatting and parsing a string.
    """
    year = (date_int / 10_000).cast("int")
    month = (date_int % 10_000 / 100).cast("int")
    # Day 0 wraps around to 99 and an invalid month has a zero or null length, so both fail this check.
    is_common_year_date = (date_int - 1) % 100 < get(lit([0, *MONTH_LENGTHS]), month)
    # 29 February of a year divisible by 4, unless it is divisible by 100 but not by 400.
    is_leap_day = (date_int % 4_0000 == 229) & (
        (date_int % 100_0000 != 229) | (date_int % 400_0000 == 229)
    )
    is_valid = date_int.between(1000_00_00, 9999_12_31) & (
        is_common_year_date | is_leap_day
    )
    return when(is_valid, make_date(year, month, date_int % 100))


def null_if_future(date_col: Column, as_of: datetime) -> Column:
    return when(date_col <= lit(as_of.date()), date_col)


def date_desc_sort_key(date_col: Column | str) -> Column:
    """Return a key that, when sorted ascending, orders dates descending with nulls last."""
    return coalesce(-unix_date(date_col), lit(2**31 - 1))
