"""Named queries that analyse availability in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklens.analytics import network, stations, timelines
from docklens.plans.models import (
    build_hourly_fact,
    build_regional_report,
    build_station_dimension,
)
from docklens.plans.storage import Storage
from docklens.sources.datasets import read_info, read_status


def network_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly share of critical stations, its 24-hour rolling mean and its value one week earlier."""
    return network.compute_health_trend(build_regional_report(spark, data_dir))


def region_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service levels by region and day, with subtotals and a grand total."""
    return network.region_day_rollup(build_regional_report(spark, data_dir))


def chronic_critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five stations by critically empty hours and by critically full hours."""
    return network.rank_critical_stations(build_regional_report(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station status transition probabilities between consecutive hours, by hour of day."""
    return network.status_transitions(build_regional_report(spark, data_dir))


def vehicle_type_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle availability by region, hour and vehicle type."""
    return network.aggregate_fleet_by_vehicle_type(
        read_status(spark, data_dir),
        build_station_dimension(read_info(spark, data_dir)),
    )


def critical_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive hours in which a station stayed critically empty or full."""
    return stations.critical_episodes(build_regional_report(spark, data_dir))


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's occupancy profile by day of week and hour."""
    return stations.compute_weekly_profile(build_regional_report(spark, data_dir))


def station_occupancy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear trend per station to identify gradually rising or falling occupancy."""
    return stations.compute_occupancy_trend(build_regional_report(spark, data_dir))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hours whose bike count is an outlier for that station and hour of day."""
    return stations.detect_anomalies(build_hourly_fact(read_status(spark, data_dir)))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly series per station, forward-filling the bike count across missed polls."""
    return stations.forward_fill_gaps(build_hourly_fact(read_status(spark, data_dir)))


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bike inflow and outflow per station."""
    return timelines.compute_daily_flows(read_status(spark, data_dir))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-weighted hourly availability, including the seconds a station had no bikes or no docks."""
    return timelines.time_weighted_availability(read_status(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station was not installed, not renting or not accepting returns."""
    return timelines.service_outages(read_status(spark, data_dir))
