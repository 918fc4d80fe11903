"""Named dashboard queries over a data directory. Panels default to the latest hour."""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.dashboard import panels
from docklens.dashboard.panels import BoundingBox, read_selection
from docklens.dashboard.stored import union_panels, dashboard_panels
from docklens.functions.occupancy import EMPTY, FULL
from docklens.plans.marts import Sources, build_report_from_sources
from docklens.plans.models import build_hourly_fact, build_regional_report
from docklens.plans.storage import Storage
from docklens.runtime import run_concurrently
from docklens.sources.datasets import read_info, read_status

# Initial map viewport and the maximum number of points to render.
DEFAULT_VIEWPORT = BoundingBox(south=45.99, north=46.05, west=-30.01, east=-29.40)
MAX_VIEWPORT_POINTS = 50

# Default hour for the historical view: a Monday morning rush hour.
PAST_HOUR = datetime(2025, 6, 16, 8)


def dash_time_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every selectable date and hour, flagging the latest."""
    return panels.build_time_selector(build_hourly_fact(read_status(spark, data_dir)))


def dash_status_counts(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the number of critically empty, normal and critically full stations."""
    return panels.count_by_status(read_selection(spark, data_dir, hour))


def dash_network_totals(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return network-wide totals of active bikes and reporting stations."""
    return panels.compute_network_totals(read_selection(spark, data_dir, hour))


def dash_station_breakdown(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the station table, ranked by ascending occupancy rate."""
    return panels.build_station_breakdown(read_selection(spark, data_dir, hour))


def dash_map_points(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return one map point per station with valid coordinates."""
    return panels.build_map_points(read_selection(spark, data_dir, hour))


def dash_status_cross_filter(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    status: str = EMPTY,
) -> DataFrame:
    """Return the table, map and totals data cross-filtered by one status."""
    return panels.build_stations_with_totals(
        read_selection(spark, data_dir, hour, status)
    )


def dash_map_viewport(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    box: BoundingBox = DEFAULT_VIEWPORT,
    limit: int = MAX_VIEWPORT_POINTS,
) -> DataFrame:
    """Return the highest-capacity stations inside a map viewport."""
    return panels.build_map_viewport(read_selection(spark, data_dir, hour), box, limit)


def dashboard_from_stored_report(
    spark: SparkSession, data_dir: str, past_hour: datetime = PAST_HOUR
) -> DataFrame:
    """Return all panels from the stored report for the latest hour, its full stations and a past hour's viewport."""
    report = Storage.scratch(spark).report
    build_report_from_sources(
        report, Sources(read_info(spark, data_dir), read_status(spark, data_dir))
    )
    requests = [
        {},
        {"status": FULL},
        {"hour": past_hour, "box": DEFAULT_VIEWPORT, "limit": MAX_VIEWPORT_POINTS},
    ]
    results = run_concurrently(
        spark,
        *(
            functools.partial(dashboard_panels, report, **request)
            for request in requests
        ),
    )
    result_dfs = (
        union_panels(result).select(F.lit(i).alias("request_no"), "*")
        for i, result in enumerate(results, 1)
    )
    return functools.reduce(DataFrame.unionByName, result_dfs)
