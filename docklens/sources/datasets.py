"""Read the source tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

All timestamps are timezone-naive UTC. ``record_id`` is the load order: rows with a higher ID were
inserted later, and rows with the same ID are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATUS_SCHEMA = """
    record_id bigint, station_id string, num_bikes_available bigint, num_docks_available bigint,
    num_bikes_disabled bigint, is_installed bigint, is_renting bigint, is_returning bigint,
    last_reported bigint, vehicle_types_available string, fetched_at timestamp_ntz, staged_at timestamp_ntz
"""

INFO_SCHEMA = """
    record_id bigint, station_id string, name string, short_name string, region_id string, lat double,
    lon double, capacity bigint, rental_methods string, station_type string, external_id string,
    eightd_has_key_dispenser boolean, electric_bike_surcharge_waiver boolean, has_kiosk boolean
"""

TRUCK_SCHEMA = """
    truck_id bigint, region_id string, bike_capacity bigint, max_stops bigint, depot_lat double, depot_lon double
"""


def status_path(data_dir: str) -> str:
    """Return the path of the status table in a data directory."""
    return f"{data_dir}/raw_station_status.parquet"


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """``raw_station_status``: the staged status records, appended poll after poll."""
    return spark.read.schema(STATUS_SCHEMA).parquet(status_path(data_dir))


def read_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_station_info``: the current station snapshot, which may contain duplicate stations."""
    return spark.read.schema(INFO_SCHEMA).parquet(
        f"{data_dir}/raw_station_info.parquet"
    )


def read_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``station_info_history``: past snapshots by ``snapshot_at``, with their original nested fields."""
    return spark.read.parquet(f"{data_dir}/station_info_history.parquet")


def read_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``rebalancing_trucks``: each truck's region, depot, bike capacity and stop limit."""
    return spark.read.schema(TRUCK_SCHEMA).parquet(
        f"{data_dir}/rebalancing_trucks.parquet"
    )
