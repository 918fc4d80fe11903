"""Named rebalancing queries over the stations in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklens.dashboard.panels import read_selection
from docklens.plans.models import build_regional_report, build_station_dimension
from docklens.rebalancing import transfers
from docklens.rebalancing.depots import select_depot_sites
from docklens.rebalancing.fleet import plan_fleet_routes
from docklens.rebalancing.routes import plan_truck_routes
from docklens.rebalancing.targets import compute_target_levels
from docklens.rebalancing.visits import detect_truck_visits
from docklens.sources.datasets import read_info, read_status, read_trucks


def rebalancing_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bikes to deliver or collect per critical station and hour, ranked by priority."""
    return transfers.build_dispatch_list(build_regional_report(spark, data_dir))


def nearest_full_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest full donor stations for each critically empty station and hour."""
    return transfers.find_nearest_donors(build_regional_report(spark, data_dir))


def rebalancing_pair_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match critically full and critically empty stations one to one for each hour, closest first."""
    return transfers.pair_stations(build_regional_report(spark, data_dir))


def rebalancing_min_cost_plan(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the transfers that move the most bikes over the least distance for ``hour`` (default: latest)."""
    return transfers.build_transfer_plan(read_selection(spark, data_dir, hour))


def rebalancing_truck_routes(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return each region's truck routes for the pick-ups and drop-offs of ``hour`` (default: latest)."""
    return plan_truck_routes(read_selection(spark, data_dir, hour))


def rebalancing_fleet_routes(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return one round trip per listed truck, starting at its depot and respecting its capacity and stop limit."""
    return plan_fleet_routes(
        read_selection(spark, data_dir, hour), read_trucks(spark, data_dir)
    )


def depot_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten stations as crew depots, greedily maximising coverage of critical hours."""
    return select_depot_sites(
        build_station_dimension(read_info(spark, data_dir)),
        build_regional_report(spark, data_dir),
    )


def station_target_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midnight bike count that minimises failed trips per station, for weekdays and weekends."""
    return compute_target_levels(
        read_status(spark, data_dir),
        build_station_dimension(read_info(spark, data_dir)),
    )


def rebalancing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck visits inferred from sudden bike count changes, with the occupancy class before and after."""
    return detect_truck_visits(
        read_status(spark, data_dir),
        build_station_dimension(read_info(spark, data_dir)),
    )
