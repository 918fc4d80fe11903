"""Station versions, change detection and point-in-time reports built from the listing history.

A *snapshot* is a distinct ``snapshot_at`` value across the whole history. If a station has several
rows in one snapshot, the last inserted row is used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.clock import truncate_to_hour, hours, timestamp_ntz_literal
from docklens.functions.columns import blank_if_missing
from docklens.functions.occupancy import classify_occupancy, percent_of_capacity
from docklens.operators.asof import join_as_of
from docklens.operators.grouping import keep_last
from docklens.operators.lookup import join_lookup
from docklens.operators.nested import encode_nested
from docklens.operators.sequences import BlockedTimeline, run_number
from docklens.sources.datasets import INFO_SCHEMA
from docklens.sources.tables import empty_dataframe

_VERSIONED_COLUMNS = ("name", "region_id", "lat", "lon", "capacity")
_COMPARED_COLUMNS = ("name", "short_name", "region_id", "lat", "lon", "capacity")


def get_listing_as_of(history: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest snapshot at or before ``as_of`` (default: latest overall) in the current listing schema."""
    candidates = (
        history
        if as_of is None
        else history.filter(F.col("snapshot_at") <= timestamp_ntz_literal(as_of))
    )
    snapshot = history.filter(
        F.col("snapshot_at") == candidates.select(F.max("snapshot_at")).scalar()
    )
    empty_listing = empty_dataframe(history.sparkSession, INFO_SCHEMA)
    listing = snapshot.select(
        *(name for name in history.columns if name in empty_listing.columns)
    )
    return empty_listing.unionByName(encode_nested(listing), allowMissingColumns=True)


def build_station_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, region, location and capacity.

    Each row covers consecutive snapshots with unchanged values. A version is valid from its first
    snapshot (inclusive) to the snapshot after its last (exclusive).
    """
    station_window = Window.partitionBy("station_id").orderBy("snapshot_at")
    tracked_values = F.struct(*_VERSIONED_COLUMNS)
    is_same_version = F.lag("next_snapshot_at").over(station_window).eqNullSafe(
        F.col("snapshot_at")
    ) & (F.lag(tracked_values).over(station_window).eqNullSafe(tracked_values))
    return (
        _with_next_snapshot(_deduplicate_listings(history), history)
        .withColumn("starts_version", ~is_same_version)
        .withColumn(
            "version_no",
            run_number(F.col("starts_version"), station_window).cast("int"),
        )
        .groupBy("station_id", "version_no", *_VERSIONED_COLUMNS)
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            F.max_by("next_snapshot_at", "snapshot_at").alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(
            "station_id",
            "version_no",
            "valid_from",
            "valid_to",
            "is_current",
            *_VERSIONED_COLUMNS,
        )
    )


def detect_listing_changes(history: DataFrame) -> DataFrame:
    """Return the stations added, removed or changed in each snapshot relative to the previous one."""
    listings = _deduplicate_listings(history).select(
        "station_id", "snapshot_at", F.struct(*_COMPARED_COLUMNS).alias("listing")
    )
    old_listings = (
        _with_next_snapshot(listings, history)
        .filter(F.col("next_snapshot_at").isNotNull())
        .selectExpr("station_id", "next_snapshot_at AS snapshot_at", "listing AS old")
    )
    first_snapshot = history.select(F.min("snapshot_at")).scalar()
    new_listings = listings.filter(
        F.col("snapshot_at") > first_snapshot
    ).withColumnRenamed("listing", "new")

    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS),
    )
    return (
        old_listings.join(new_listings, ["station_id", "snapshot_at"], "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "station_id",
            "snapshot_at",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(old.isNull() | new.isNull(), "")
            .otherwise(changed_columns)
            .alias("changed_columns"),
            old["capacity"].alias("old_capacity"),
            new["capacity"].alias("new_capacity"),
        )
    )


def build_point_in_time_report(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each station-hour's occupancy using the listing in effect at the start of the hour."""
    snapshot_hour = truncate_to_hour("snapshot_at")
    effective_hour = F.when(
        F.col("snapshot_at") == snapshot_hour, snapshot_hour
    ).otherwise(snapshot_hour + hours(1))
    effective_listings = keep_last(
        history.withColumn("hour_ts", effective_hour),
        ["station_id", "hour_ts"],
        ["snapshot_at", "record_id"],
    ).select(
        "station_id",
        "hour_ts",
        "snapshot_at",
        blank_if_missing("name").alias("station_name"),
        "capacity",
    )
    hourly_docks = fact.select(
        "station_id", "hour_ts", F.col("avg_docks_available").alias("available_docks")
    )
    return (
        join_as_of(hourly_docks, effective_listings, ["station_id"], "hour_ts")
        .withColumn("occupancy", F.col("capacity") - F.col("available_docks"))
        .select(
            *effective_listings.columns,
            "available_docks",
            percent_of_capacity("occupancy").alias("occupancy_rate"),
        )
        .withColumn("station_status", classify_occupancy("occupancy_rate"))
    )


def _deduplicate_listings(history: DataFrame) -> DataFrame:
    return keep_last(history, ["station_id", "snapshot_at"], ["record_id"])


def _with_next_snapshot(listings: DataFrame, history: DataFrame) -> DataFrame:
    snapshot_lookup = BlockedTimeline([], ["snapshot_at"]).with_next(
        history.select("snapshot_at").distinct(), "snapshot_at"
    )
    return join_lookup(listings, snapshot_lookup, "snapshot_at", salt_by="station_id")
