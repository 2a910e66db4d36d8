"""Helpers for local and UTC timestamp_ntz values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    convert_timezone,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    get,
    lit,
    month,
    replace,
    sequence,
    transform,
    weekday,
    when,
    year,
)

from obsforge.schema import ZONE_OFFSET_SECONDS

# Labels for the four six-hour periods of a local day, starting at midnight.
DAY_PERIODS = ("madrugada", "manana", "tarde", "noche")

_CALENDAR_FIELDS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "hour": F.hour,
    "weekday": lambda timestamp: dayofweek(timestamp) - 1,
}


def to_utc(local_time_col: str) -> Column:
    """Convert the named local timestamp column to UTC."""
    return col(local_time_col) - expr(f"INTERVAL {ZONE_OFFSET_SECONDS} SECONDS")


def null_if_ambiguous(local_time: Column, zone: str) -> Column:
    """Return `local_time`, or null if it falls in a one-hour DST gap or overlap in `zone`."""
    local_tz, utc_tz = lit(zone), lit("UTC")
    utc_time = convert_timezone(local_tz, utc_tz, local_time)
    exists = convert_timezone(utc_tz, local_tz, utc_time) == local_time
    is_ambiguous = (
        convert_timezone(utc_tz, local_tz, utc_time + expr("INTERVAL 1 HOUR"))
        == local_time
    )
    return when(exists & ~is_ambiguous, local_time)


def calendar_fields(*names: str, of: str = "observation_time") -> dict[str, Column]:
    """Build a `withColumns` map of local_date, year, month, day, hour or weekday (Sunday is 0)."""
    return {
        name: (
            col(of).cast("date")
            if name == "local_date"
            else _CALENDAR_FIELDS[name](of).cast("bigint")
        )
        for name in names
    }


def day_period(hour: Column) -> Column:
    return get(lit(list(DAY_PERIODS)), floor(hour / 6).cast("int"))


def is_weekend(date: Column | str) -> Column:
    return weekday(date) >= 5


def dates_between(start: Column, end: Column) -> Column:
    """Return dates from `start` to `end` inclusive; empty if either is null or `start > end`."""
    offsets = sequence(lit(0), datediff(end, start))
    return when(
        start <= end, transform(offsets, lambda days: date_add(start, days))
    ).otherwise(array())


def format_iso_timestamp(timestamp: Column, offset: str) -> Column:
    """Format a timestamp as ISO 8601, appending `offset` without any time zone conversion."""
    return concat(replace(timestamp.cast("string"), lit(" "), lit("T")), lit(offset))
