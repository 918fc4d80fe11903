"""Named queries on walking distances between the stations in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docklens.plans.models import build_regional_report, build_station_dimension
from docklens.sources.datasets import read_info
from docklens.spatial import walking


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stations within 500 m of each other."""
    return walking.neighbour_pairs(build_station_dimension(read_info(spark, data_dir)))


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a bike or free dock is available within 500 m for each critical station-hour."""
    return walking.alternatives(build_regional_report(spark, data_dir, by_day=True))


def walkable_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations connected by walks of up to 500 m. Each isolated station forms its own group."""
    return walking.walkable_groups(build_station_dimension(read_info(spark, data_dir)))


def empty_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected zones of neighbouring, critically empty stations for each hour."""
    return walking.empty_zones(build_regional_report(spark, data_dir))
