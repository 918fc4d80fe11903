"""Metrics derived from each station's consecutive readings.

A *reading* is the most recently inserted status row for a station and poll. The data can be heavily
skewed towards a single station, so every transform here runs through :func:`apply_with_timeline`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    to_calendar_date,
    epoch_micros,
    from_epoch_hours,
    hours,
)
from docklens.functions.columns import floor_divide
from docklens.operators.sequences import Timeline, apply_over_timelines
from docklens.plans.models import load_order_columns

# Readings older than this are considered stale.
MAX_READING_AGE_HOURS = 2

_IN_SERVICE = "in_service"


def apply_with_timeline(
    status_df: DataFrame, transform: Callable[[DataFrame, Timeline], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each station's deduplicated readings, using a timeline suited to its row count."""

    def deduplicate_and_transform(df: DataFrame, timeline: Timeline) -> DataFrame:
        return transform(
            timeline.latest_versions(df, *load_order_columns(df)), timeline
        )

    return apply_over_timelines(
        status_df, "station_id", "fetched_at", deduplicate_and_transform
    )


def compute_bike_deltas(
    readings: DataFrame, timeline: Timeline, *lag_columns: str
) -> DataFrame:
    """Compute the ``change`` in bike count between consecutive readings with valid counts.

    Rows whose previous reading is missing or stale are dropped. The previous reading's
    ``lag_columns`` are added as ``previous_<name>``.
    """
    valid_readings = readings.filter(F.col("num_bikes_available") >= 0)
    return (
        timeline.with_previous(
            valid_readings, "fetched_at", "num_bikes_available", *lag_columns
        )
        .filter(
            F.col("fetched_at")
            <= F.col("previous_fetched_at") + hours(MAX_READING_AGE_HOURS)
        )
        .withColumn(
            "change",
            F.col("num_bikes_available") - F.col("previous_num_bikes_available"),
        )
    )


def compute_daily_flows(status_df: DataFrame) -> DataFrame:
    """Estimate daily bike inflow and outflow per station from the deltas between readings."""
    return apply_with_timeline(status_df, _compute_daily_flows)


def _compute_daily_flows(readings: DataFrame, timeline: Timeline) -> DataFrame:
    delta = F.col("change")
    return (
        compute_bike_deltas(readings, timeline)
        .groupBy("station_id", to_calendar_date("fetched_at").alias("flow_date"))
        .agg(
            F.count("*").alias("step_count"),
            F.sum(F.greatest(delta, F.lit(0))).alias("bikes_in"),
            F.sum(F.greatest(-delta, F.lit(0))).alias("bikes_out"),
            F.sum(delta).alias("net_flow"),
            F.max(F.abs(delta)).alias("largest_jump"),
        )
    )


def time_weighted_availability(status_df: DataFrame) -> DataFrame:
    """Compute hourly availability, weighting each reading by its duration rather than equally per poll."""
    return apply_with_timeline(status_df, _compute_time_weighted_availability)


def _compute_time_weighted_availability(
    readings: DataFrame, timeline: Timeline
) -> DataFrame:
    bikes = F.col("num_bikes_available")
    docks = F.col("num_docks_available")
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    micros = F.col("micros")
    valid_readings = readings.filter((bikes >= 0) & (docks >= 0)).withColumn(
        "start", epoch_micros("fetched_at")
    )
    overlapping_hours = F.sequence(
        floor_divide(start, MICROS_PER_HOUR), floor_divide(end - 1, MICROS_PER_HOUR)
    )
    hourly_intervals = (
        timeline.with_next(valid_readings, "start")
        .withColumn(
            "end",
            F.least("next_start", start + MAX_READING_AGE_HOURS * MICROS_PER_HOUR),
        )
        .withColumn("hour", F.explode(overlapping_hours))
        .withColumn(
            "micros",
            F.least(end, (hour + 1) * MICROS_PER_HOUR)
            - F.greatest(start, hour * MICROS_PER_HOUR),
        )
    )
    return hourly_intervals.groupBy(
        "station_id", from_epoch_hours(hour).alias("hour_ts")
    ).agg(
        (F.sum(micros) / MICROS_PER_SECOND).alias("covered_seconds"),
        (F.sum(micros * bikes.cast("double")) / F.sum(micros)).alias("weighted_bikes"),
        (F.sum(micros * docks.cast("double")) / F.sum(micros)).alias("weighted_docks"),
        (F.sum(F.when(bikes == 0, micros).otherwise(0)) / MICROS_PER_SECOND).alias(
            "empty_seconds"
        ),
        (F.sum(F.when(docks == 0, micros).otherwise(0)) / MICROS_PER_SECOND).alias(
            "full_seconds"
        ),
    )


def service_outages(status_df: DataFrame) -> DataFrame:
    """Find runs of readings in which a station was not installed, closed, not renting or not accepting returns."""
    return apply_with_timeline(status_df, _find_service_outages)


def _find_service_outages(readings: DataFrame, timeline: Timeline) -> DataFrame:
    no_rentals = F.col("is_renting") == 0
    no_returns = F.col("is_returning") == 0
    outage_type = (
        F.when(F.col("is_installed") == 0, "not_installed")
        .when(no_rentals & no_returns, "closed")
        .when(no_rentals, "no_rentals")
        .when(no_returns, "no_returns")
        .otherwise(_IN_SERVICE)
    )
    runs = timeline.runs(readings.withColumn("outage_type", outage_type), "outage_type")
    return runs.filter(F.col("outage_type") != _IN_SERVICE).select(
        "station_id",
        "started_at",
        "ended_at",
        "outage_type",
        F.col("rows").alias("readings"),
    )
