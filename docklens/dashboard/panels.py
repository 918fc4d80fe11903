"""Dashboard panels. A *selection* is the report filtered to one hour and, optionally, one status."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docklens.functions.clock import to_calendar_date, timestamp_ntz_literal
from docklens.functions.columns import sum_or_zero
from docklens.functions.geo import is_located
from docklens.functions.occupancy import STATUSES, has_status
from docklens.operators.ranking import with_row_numbers
from docklens.plans.models import (
    build_hourly_fact,
    build_station_dimension,
    build_station_report,
)
from docklens.sources.datasets import read_info, read_status
from docklens.sources.tables import DailyTable

_METRIC_COLUMNS = ("capacity", "available_bikes", "occupancy", "occupancy_rate")
_MAP_POINT_COLUMNS = ("lat", "lon", "capacity", "station_status", "point_color")


@dataclass(frozen=True)
class BoundingBox:
    """A map viewport with inclusive bounds in degrees. If ``west > east``, it crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def holds(self) -> Column:
        """Return a predicate matching points inside the bounding box."""
        lon = F.col("lon")
        in_wrapped_range = (lon >= self.west) | (lon <= self.east)
        in_lon_range = (
            lon.between(self.west, self.east)
            if self.west <= self.east
            else in_wrapped_range
        )
        return F.col("lat").between(self.south, self.north) & in_lon_range


def station_table_sort_order() -> list[Column]:
    """Return the sort order for the station table: lowest occupancy rate first."""
    return [F.col("occupancy_rate").asc_nulls_last(), F.col("station_id")]


def map_sort_order() -> list[Column]:
    """Return the sort order used to prioritise stations on the map: highest capacity first."""
    return [F.col("capacity").desc_nulls_last(), F.col("station_id")]


def select_from_report(
    report: DailyTable, hour: datetime | None = None, status: str | None = None
) -> DataFrame:
    """Read a selection from the stored report, defaulting to the latest hour. Scans a single partition."""
    hour = hour or report.high_water_mark()
    partition_df = report.read_partitions([hour.date().isoformat()] if hour else [])
    return filter_by_status(_filter_to_hour(partition_df, "hour_ts", hour), status)


def select_from_sources(
    info_df: DataFrame,
    status_df: DataFrame,
    hour: datetime | None = None,
    status: str | None = None,
) -> DataFrame:
    """Compute a selection directly from the source tables, aggregating only the selected hour's rows."""
    hour = hour or status_df.agg(F.max("fetched_at")).first()[0]
    hourly_fact = build_hourly_fact(_filter_to_hour(status_df, "fetched_at", hour))
    report = build_station_report(
        hourly_fact, build_station_dimension(info_df), also=["region_id"]
    )
    return filter_by_status(report, status)


def read_selection(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    status: str | None = None,
) -> DataFrame:
    """Read the source tables in a data directory and apply :func:`select_from_sources`."""
    return select_from_sources(
        read_info(spark, data_dir), read_status(spark, data_dir), hour, status
    )


def _filter_to_hour(
    df: DataFrame, time_column: str, hour: datetime | None
) -> DataFrame:
    if hour is None:
        return df.filter(F.lit(False))
    start = hour.replace(minute=0, second=0, microsecond=0)
    return df.filter(
        (F.col(time_column) >= timestamp_ntz_literal(start))
        & (F.col(time_column) < timestamp_ntz_literal(start + timedelta(hours=1)))
    )


def filter_by_status(report: DataFrame, status: str | None) -> DataFrame:
    """Filter the report to one station status, or return all rows if ``status`` is None."""
    if status is None:
        return report
    if status not in STATUSES:
        raise ValueError(f"status must be one of {STATUSES}, got {status!r}")
    return report.filter(has_status(status))


def build_time_selector(station_hours: DataFrame) -> DataFrame:
    """Return the station count for each hour in the fact table or report, flagging the latest hour.

    The unpartitioned window holds only one row per hour, regardless of the number of stations.
    """
    hourly_counts = station_hours.groupBy("hour_ts").agg(F.count("*").alias("stations"))
    return hourly_counts.select(
        "hour_ts",
        to_calendar_date("hour_ts").alias("report_date"),
        F.hour("hour_ts").alias("hour_of_day"),
        "stations",
        (F.col("hour_ts") == F.max("hour_ts").over(Window.partitionBy())).alias(
            "is_latest"
        ),
    )


def count_by_status(selection: DataFrame) -> DataFrame:
    """Count stations by status."""
    return selection.groupBy("hour_ts", "station_status").agg(
        F.count("*").alias("stations")
    )


def compute_network_totals(selection: DataFrame) -> DataFrame:
    """Compute the total available bikes and the number of reporting stations."""
    return selection.groupBy("hour_ts").agg(
        sum_or_zero("available_bikes").alias("active_bikes"),
        F.count("*").alias("reporting_stations"),
    )


def build_station_breakdown(selection: DataFrame) -> DataFrame:
    """Build the station table, with rows numbered by ascending occupancy rate."""
    stations = selection.select("station_id", "station_name", *_METRIC_COLUMNS)
    ranked_stations = with_row_numbers(
        stations, [], station_table_sort_order(), "row_no"
    )
    return ranked_stations.select("row_no", *stations.columns)


def build_stations_with_totals(selection: DataFrame) -> DataFrame:
    """Return the table and map columns for each selected station, with the selection totals on every row."""
    return selection.select(
        "station_id",
        "station_name",
        "lat",
        "lon",
        *_METRIC_COLUMNS,
        "point_color",
        selection.select(F.count("*")).scalar().alias("selected_stations"),
        selection.select(sum_or_zero("available_bikes"))
        .scalar()
        .alias("selected_bikes"),
    )


def build_map_points(selection: DataFrame) -> DataFrame:
    """Return one map point per station with valid coordinates, sized by capacity and coloured by status."""
    return selection.filter(is_located()).select(
        "station_id", "station_name", *_MAP_POINT_COLUMNS
    )


def build_map_viewport(selection: DataFrame, box: BoundingBox, limit: int) -> DataFrame:
    """Return the top ``limit`` stations by capacity inside ``box``, so dense viewports can still be rendered."""
    top_stations = selection.filter(box.holds()).orderBy(*map_sort_order()).limit(limit)
    return top_stations.select(
        F.row_number().over(Window.orderBy(*map_sort_order())).alias("row_no"),
        "station_id",
        *_MAP_POINT_COLUMNS,
    )
