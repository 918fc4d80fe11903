"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values that represent UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert these timestamps to the session
time zone, which shifts values around daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklens.functions.columns import ColumnOrName, as_column, floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
HOURS_PER_DAY = 24

_EPOCH = datetime(1970, 1, 1)
_SATURDAY = 5


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal, which supports predicate pushdown in Parquet scans."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` whole hours."""
    return F.make_dt_interval(hours=F.lit(count))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(to_calendar_date(timestamp)) >= _SATURDAY


def epoch_hours(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch; consecutive clock hours differ by one."""
    return F.unix_date(to_calendar_date(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def from_epoch_hours(epoch_hour: ColumnOrName) -> Column:
    """Convert an :func:`epoch_hours` value to the timestamp at the start of that hour."""
    return timestamp_ntz_literal(_EPOCH) + hours(as_column(epoch_hour))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. As with any time window, rows with a null timestamp are dropped."""
    return F.window(timestamp, "1 hour")["start"]


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return floor_divide(epoch_micros(timestamp), MICROS_PER_SECOND)


def format_timestamp_micros(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    text = as_column(timestamp).cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
