"""Business rules for deriving a station's health status from dock counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health statuses, their occupancy thresholds (percent), and their map colours.
EMPTY = "Critical Empty"
NORMAL = "Normal"
FULL = "Critical Full"
STATUSES = (EMPTY, NORMAL, FULL)
EMPTY_THRESHOLD = 10
FULL_THRESHOLD = 90
COLORS = {EMPTY: "#FF0000", NORMAL: "#32CD32", FULL: "#1E90FF"}
UNKNOWN_COLOR = "#808080"


def percent_of_capacity(col_name: str) -> Column:
    """Return a column as an unclamped percentage of ``capacity``, or 0 if capacity is null or not positive.

    Rounds half away from zero to two decimals. Avoids Spark's ``round``, which converts every double to a string.
    """
    scaled = f"({col_name} / capacity * 100 * 100)"
    rounded = f"if(abs({scaled} - rint({scaled})) = 0.5, {scaled} + sign({col_name}) / 2, rint({scaled}) + 0)"
    return F.expr(f"if(capacity > 0, {rounded} / 100, 0)")


def classify_occupancy(rate_col: str) -> Column:
    """Map an occupancy rate to a health status. Null rates are classified as normal so they do not raise alerts."""
    return F.expr(
        f"if({rate_col} <= {EMPTY_THRESHOLD}, '{EMPTY}', if({rate_col} >= {FULL_THRESHOLD}, '{FULL}', '{NORMAL}'))"
    )


def point_color(status_col: str) -> Column:
    """Return the map colour for a health status."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{color}'" for status, color in COLORS.items()
    )
    return F.expr(f"CASE {status_col} {when_clauses} ELSE '{UNKNOWN_COLOR}' END")


def station_hour_key() -> Column:
    """Build the station-hour surrogate key: the MD5 of ``<station_id>|YYYY-MM-DD HH:00:00``."""
    return F.expr("md5(station_id || '|' || cast(hour_ts AS string))")


def has_status(status: str) -> Column:
    """Match report rows with the given health status."""
    return F.col("station_status") == status


def has_measured_rate() -> Column:
    """Match report rows whose occupancy rate was measured, rather than defaulted or unknown."""
    return F.expr("capacity > 0 AND available_docks IS NOT NULL")


def is_critical() -> Column:
    """Match report rows that were measured as critically empty or full."""
    return has_measured_rate() & ~has_status(NORMAL)
