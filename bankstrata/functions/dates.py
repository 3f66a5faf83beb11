"""Date and time arithmetic that does not depend on the session time zone or the system clock."""

from __future__ import annotations

from datetime import datetime, timedelta

from bankstrata.functions.sql import literal

# Sentinel used as the initial watermark and in place of null dates in comparisons.
BEGINNING = datetime(1900, 1, 1)

_MICROS = 1_000_000


def date_unless_future(column: str, now: str) -> str:
    """Cast a timestamp to a date, or to null if it is later than `now`."""
    return f"CASE WHEN {column} <= {now} THEN CAST({column} AS date) END"


def round_to_second(column: str) -> str:
    """Round a timestamp half up to the nearest second."""
    offset_micros = (
        f"{_MICROS // 2} - ({_micros_of_minute(column)} + {_MICROS // 2}) % {_MICROS}"
    )
    return f"({column} + ({offset_micros}) * INTERVAL '0.000001' SECOND)"


def month_start(column: str) -> str:
    return f"trunc(CAST({column} AS date), 'MONTH')"


def month_index(column: str) -> str:
    """Convert a date to a sequential month index, so that month offsets are integer arithmetic."""
    date_expr = f"CAST({column} AS date)"
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_from_index(index: str) -> str:
    """Convert a `month_index` to the first day of that month."""
    return f"make_date(CAST({index} DIV 12 AS int), {index} % 12 + 1, 1)"


def time_bucket(column: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return f"(CAST({column} - {literal(datetime.min)} AS bigint) DIV {bucket_seconds})"


def timestamp_mismatches_parts(timestamp: str, date_expr: str, time_expr: str) -> str:
    """Test whether a whole-second timestamp differs from the given date and HH:mm:ss string; null if any is null."""
    micros = _micros_of_minute(timestamp)
    fields = (f"hour({timestamp})", f"minute({timestamp})", f"{micros} DIV {_MICROS}")
    formatted_time = " || ':' || ".join(
        f"lpad(CAST({field} AS string), 2, '0')" for field in fields
    )
    parts_match = f"CAST({timestamp} AS date) = {date_expr} AND {micros} % {_MICROS} = 0 AND {time_expr} = {formatted_time}"
    # Casting dates and timestamps to strings is slow, so only do it for the few rows that fail the fast check.
    return f"if({parts_match}, false, concat(CAST({date_expr} AS string), ' ', {time_expr}) <> CAST({timestamp} AS string))"


def to_ordinal_micros(timestamp: datetime) -> int:
    """Return the microseconds since `datetime.min`, a non-negative value that preserves time order."""
    return (timestamp - datetime.min) // timedelta(microseconds=1)


def _micros_of_minute(column: str) -> str:
    """Extract the microseconds within the minute as an integer, using an interval to avoid decimal arithmetic."""
    return f"CAST(make_dt_interval(0, 0, 0, extract(SECOND FROM {column})) * {_MICROS} AS bigint)"
