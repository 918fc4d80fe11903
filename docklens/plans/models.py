"""The three models as pure transformations: station dimension, hourly fact and station report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import truncate_to_hour
from docklens.functions.occupancy import (
    classify_occupancy,
    percent_of_capacity,
    point_color,
    station_hour_key,
)
from docklens.operators.grouping import keep_last
from docklens.operators.normalize import normalize_text
from docklens.operators.shares import BUCKET_COLUMN, bucket_by_day
from docklens.operators.skew import broadcast_if_small
from docklens.sources.datasets import read_info, read_status

STATION_COLUMNS = (
    "station_id",
    "name",
    "short_name",
    "region_id",
    "lat",
    "lon",
    "capacity",
    "rental_methods",
    "station_type",
    "external_id",
    "eightd_has_key_dispenser",
    "electric_bike_surcharge_waiver",
)

# Dimension columns included in the report.
LISTING_COLUMNS = ("station_id", "name", "short_name", "lat", "lon", "capacity")

HOUR_KEY = "station_id_hour_ts"
FACT_COLUMNS = (
    "station_id",
    "hour_ts",
    "avg_bikes_available",
    "avg_docks_available",
    "last_reported_ts",
    HOUR_KEY,
)
REPORT_COLUMNS = (
    "station_id",
    "hour_ts",
    HOUR_KEY,
    "station_name",
    "short_name",
    "lat",
    "lon",
    "capacity",
    "available_bikes",
    "available_docks",
    "occupancy",
    "occupancy_rate",
    "last_reported_ts",
    "station_status",
    "point_color",
)

_REPORT_COLUMN_RENAMES = {
    "name": "station_name",
    "avg_bikes_available": "available_bikes",
    "avg_docks_available": "available_docks",
}


def load_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row and its insertion order: ``record_id``, else poll ID and list index."""
    return ["record_id"] if "record_id" in df.columns else ["poll_id", "list_index"]


def build_station_dimension(
    listings: DataFrame, columns: Sequence[str] = STATION_COLUMNS
) -> DataFrame:
    """Return the last inserted listing for each station, with missing strings replaced by ``''``."""
    stations = keep_last(
        _cast_station_id_to_string(listings),
        ["station_id"],
        load_order_columns(listings),
    ).selectExpr(*columns)
    return normalize_text(stations, except_for=["station_id"])


def build_hourly_fact(status: DataFrame, by_day: bool = False) -> DataFrame:
    """Average the available bikes and docks per station and hour, without deduplicating rows.

    With ``by_day``, the input is sized eagerly and the result is partitioned for a daily table.
    """
    df = _cast_station_id_to_string(status).withColumn(
        "hour_ts", truncate_to_hour("fetched_at")
    )
    keys = ["station_id", "hour_ts"]
    grouped = (
        bucket_by_day(df, *keys).groupBy(BUCKET_COLUMN, *keys)
        if by_day
        else df.groupBy(*keys)
    )
    return (
        grouped.agg(*hourly_measures())
        .drop(BUCKET_COLUMN)
        .withColumn(HOUR_KEY, station_hour_key())
    )


def hourly_measures() -> list[Column]:
    """Return the fact table's aggregate expressions over the status rows of one station-hour."""
    return [
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.max("last_reported").alias("last_reported_ts"),
    ]


def _cast_station_id_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("station_id", F.expr("cast(station_id AS string)"))


def build_station_report(
    fact: DataFrame,
    dimension: DataFrame,
    also: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Enrich each fact row with its station's listing, occupancy, status and map colour.

    Stations missing from the dimension are kept, with null listing columns. ``also`` lists extra
    columns to pass through from either input. ``within`` lists extra join keys by which both inputs
    are already partitioned.

    The dimension grows with the network, so the join has no broadcast hint: Spark broadcasts it if
    its measured size allows and otherwise uses a shuffle join. The shuffle cannot be skewed, since
    each station has one fact row per hour.
    """
    return (
        fact.join(dimension, [*within, "station_id"], "left")
        .withColumnsRenamed(_REPORT_COLUMN_RENAMES)
        .withColumn("occupancy", F.expr("capacity - available_docks"))
        .withColumn("occupancy_rate", percent_of_capacity("occupancy"))
        .withColumn("station_status", classify_occupancy("occupancy_rate"))
        .withColumn("point_color", point_color("station_status"))
        .selectExpr(*REPORT_COLUMNS, *also)
    )


def readings(status: DataFrame) -> DataFrame:
    """Deduplicate status rows by station and poll, keeping the last inserted row if a poll was restaged."""
    return keep_last(status, ["station_id", "fetched_at"], load_order_columns(status))


def with_regions(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add each station's ``region_id`` (``''`` if unknown), which the stored report does not include."""
    return df.join(
        dimension.select("station_id", "region_id"), "station_id", "left"
    ).fillna({"region_id": ""})


def build_regional_report(
    spark: SparkSession, data_dir: str, by_day: bool = False
) -> DataFrame:
    """Build the report for a data directory with ``region_id`` added (``''`` if unknown), without storing it.

    With ``by_day``, the daily partitioning from :func:`build_hourly_fact` is preserved as long as
    the listing can be broadcast.
    """
    dimension = build_station_dimension(read_info(spark, data_dir))
    if by_day:
        dimension = broadcast_if_small(dimension.select(*LISTING_COLUMNS, "region_id"))
    report = build_station_report(
        build_hourly_fact(read_status(spark, data_dir), by_day),
        dimension,
        also=["region_id"],
    )
    return report.fillna({"region_id": ""})
