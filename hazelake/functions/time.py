"""Timestamp parsing and formatting, time windows and calendar columns, all in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    dayofweek,
    expr,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

WINDOW_MINUTES = 15
DAY_SECONDS = 86_400

ISO_8601_PATTERN = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"


def parse_iso_timestamp(column: str) -> Column:
    """Parse the ISO-8601 string in `column` as a timestamp, returning null if it is invalid.

    The offset defaults to UTC and the time to midnight. The regex rejects strings such as `2025`
    or `14:00` that a plain cast would accept. The two UTC formats that the collectors write take
    a fast path that skips the regex and time zone lookup, which would dominate bronze scan time.
    It replaces the zone with fractional zeros, which the cast accepts only after a valid time.
    """
    quoted = f"`{column}`"

    def substr_sql(start: int, length: int = 1) -> str:
        return f"string(substr(binary({quoted}), {start}, {length}))"

    has_date = f"{substr_sql(5)} = '-' AND {substr_sql(11)} = 'T'"
    is_utc_seconds = f"octet_length({quoted}) = 20 AND endswith({quoted}, 'Z')"
    is_utc_micros = f"octet_length({quoted}) = 32 AND endswith({quoted}, '+00:00') AND {substr_sql(20)} = '.'"
    return expr(f"""try_cast(CASE
            WHEN {is_utc_seconds} AND {has_date} THEN {substr_sql(1, 19)} || '.0'
            WHEN {is_utc_micros} AND {has_date} THEN {substr_sql(1, 26)} || '0000000'
            WHEN {quoted} RLIKE r'{ISO_8601_PATTERN}' THEN {quoted}
        END AS TIMESTAMP)""")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601, e.g. `2025-09-04T07:05:09.000120+00:00`."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def minutes_interval(minutes: int) -> Column:
    """Return an interval of `minutes` for timestamp arithmetic."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def floor_time(
    timestamp: Column | str, window_minutes: Column | int = WINDOW_MINUTES
) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned tumbling window."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(window_minutes * 60)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def month_start(date: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date, "month")


def week_start(date: Column | str, first_day: str = "sunday") -> Column:
    """Return the Sunday or Monday on or before `date`, depending on `first_day`."""
    if first_day == "sunday":
        return date_sub(date, dayofweek(date) - 1)
    if first_day == "monday":
        return date_sub(date, weekday(date))
    raise ValueError(f"a week starts on 'sunday' or 'monday', not {first_day!r}")


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name, e.g. `Monday`."""
    return date_format(date, "EEEE")
