"""Estimate rentals and returns lost because a station was empty or full.

Demand is only observable while a station can serve it: decreases in the bike count indicate rentals
and increases indicate returns. Rates estimated from those periods are applied to periods with no bikes
or docks. A rental and a return within one polling interval cancel out, so the estimates are lower
bounds. Intervals with a rebalancing truck visit do not reflect rider demand and are excluded from the rates.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.analytics.timelines import MAX_READING_AGE_HOURS, apply_with_timeline
from docklens.functions.clock import (
    MICROS_PER_HOUR,
    to_calendar_date,
    truncate_to_hour,
    is_weekend,
    micros_between,
)
from docklens.functions.columns import any_of, sum_or_zero
from docklens.operators.sequences import Timeline
from docklens.plans.models import with_regions
from docklens.quality.audits import SERVICE_FLAGS
from docklens.rebalancing.visits import VisitThresholds
from docklens.runtime import reliable_checkpoint

# Trip type -> (availability column, sign of the bike count change, station state that blocks the trip).
_TRIP_TYPES = {"rentals": ("bikes", -1, "empty"), "returns": ("docks", 1, "full")}

# When capacity is unknown, counts above this are treated as invalid.
MAX_STATION_CAPACITY = 200
# Prior weight: the observed hours a time slot needs to outweigh the network-wide prior.
_PRIOR_HOURS = 2.0

# There are only 48 time slots, so a table with one row per slot is always safe to broadcast.
_TIME_SLOT_COLUMNS = ["weekend", "hour_of_day"]


def estimate_lost_trips(
    status_df: DataFrame,
    station_dim_df: DataFrame,
    trucks: VisitThresholds = VisitThresholds(),
    largest_station: int = MAX_STATION_CAPACITY,
) -> DataFrame:
    """Compute observed, empty and full hours, observed trips and estimated lost trips per station and day.

    Demand is estimated per station and hour of day, separately for weekdays and weekends. Slots in which
    the station could rarely serve trips are shrunk towards the network rate, scaled to the station's volume.
    Counts above capacity, or above ``largest_station`` if capacity is unknown, are treated as invalid.
    """
    capacities = station_dim_df.select("station_id", "capacity")
    activity_df = apply_with_timeline(
        status_df,
        functools.partial(
            _aggregate_hourly_activity, capacities, trucks, largest_station
        ),
    )
    hourly_df = reliable_checkpoint(activity_df).withColumns(
        {"weekend": is_weekend("hour_ts"), "hour_of_day": F.hour("hour_ts")}
    )
    network_rates_df = hourly_df.groupBy(*_TIME_SLOT_COLUMNS).agg(
        *(
            _safe_divide(
                F.sum(f"free_{trip_type}"), F.sum(f"{trip_type}_open_hours")
            ).alias(f"network_{trip_type}")
            for trip_type in _TRIP_TYPES
        )
    )
    lost_trip_exprs = {
        f"lost_{trip_type}": _estimate_demand_rate(trip_type)
        * F.col(f"{blocking_state}_hours")
        for trip_type, (*_, blocking_state) in _TRIP_TYPES.items()
    }
    measure_cols = [
        "observed_hours",
        "empty_hours",
        "full_hours",
        "observed_rentals",
        "observed_returns",
        *lost_trip_exprs,
    ]
    daily_df = (
        hourly_df.join(F.broadcast(network_rates_df), _TIME_SLOT_COLUMNS)
        .withColumns(lost_trip_exprs)
        .groupBy("station_id", to_calendar_date("hour_ts").alias("trip_date"))
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )
    return with_regions(daily_df, station_dim_df).select(
        "station_id", "region_id", "trip_date", *measure_cols
    )


def _aggregate_hourly_activity(
    capacities: DataFrame,
    trucks: VisitThresholds,
    largest_station: int,
    readings: DataFrame,
    timeline: Timeline,
) -> DataFrame:
    """Aggregate intervals between valid, in-service readings by station and the hour of the interval midpoint."""
    known_capacity = F.when(F.col("capacity") > 0, F.col("capacity"))
    max_count = known_capacity.otherwise(largest_station)
    valid_df = (
        timeline.with_attributes(readings, capacities)
        .withColumnsRenamed(
            {"num_bikes_available": "bikes", "num_docks_available": "docks"}
        )
        .filter(
            F.col("bikes").between(0, max_count) & F.col("docks").between(0, max_count)
        )
        .withColumn(
            "closed", any_of(F.col(flag).eqNullSafe(0) for flag in SERVICE_FLAGS)
        )
    )
    interval_hours = F.col("length")
    intervals_df = (
        timeline.with_previous(valid_df, "fetched_at", "bikes", "docks", "closed")
        .withColumn(
            "length",
            micros_between("previous_fetched_at", "fetched_at") / MICROS_PER_HOUR,
        )
        .filter(
            (interval_hours <= MAX_READING_AGE_HOURS)
            & ~F.col("closed")
            & ~F.col("previous_closed")
        )
    )

    bike_delta = F.col("bikes") - F.col("previous_bikes")
    is_rider_activity = ~trucks.explains(
        bike_delta, known_capacity.otherwise(F.col("bikes") + F.col("docks"))
    )
    measures = {"observed_hours": interval_hours}
    for trip_type, (availability_col, sign, blocking_state) in _TRIP_TYPES.items():
        observed_trips = F.when(
            is_rider_activity, F.greatest(sign * bike_delta, F.lit(0))
        )
        num_blocked_endpoints = (F.col(availability_col) == 0).cast("int") + (
            F.col(f"previous_{availability_col}") == 0
        ).cast("int")
        measures |= {
            f"observed_{trip_type}": observed_trips,
            f"{blocking_state}_hours": interval_hours * num_blocked_endpoints / 2,
            f"free_{trip_type}": F.when(num_blocked_endpoints == 0, observed_trips),
            f"{trip_type}_open_hours": F.when(
                is_rider_activity & (num_blocked_endpoints == 0), interval_hours
            ),
        }
    midpoint = (
        F.col("previous_fetched_at")
        + (F.col("fetched_at") - F.col("previous_fetched_at")) / 2
    )
    return intervals_df.groupBy(
        "station_id", truncate_to_hour(midpoint).alias("hour_ts")
    ).agg(*(sum_or_zero(expr).alias(name) for name, expr in measures.items()))


def _estimate_demand_rate(trip_type: str) -> Column:
    """Estimate unconstrained demand, in trips per hour, for each row's station and time slot."""
    station_window = Window.partitionBy("station_id")
    slot_window = Window.partitionBy("station_id", *_TIME_SLOT_COLUMNS)
    trips = F.col(f"free_{trip_type}")
    open_hours = F.col(f"{trip_type}_open_hours")
    network_rate = F.col(f"network_{trip_type}")
    # Smooth the ratio with a pseudocount of one trip, except for stations with no observed trips.
    pseudocount = F.least(F.sum(f"observed_{trip_type}").over(station_window), F.lit(1))
    relative_volume = (F.sum(trips).over(station_window) + pseudocount) / (
        F.sum(network_rate * open_hours).over(station_window) + 1
    )
    prior_trips = _PRIOR_HOURS * relative_volume * network_rate
    return (prior_trips + F.sum(trips).over(slot_window)) / (
        _PRIOR_HOURS + F.sum(open_hours).over(slot_window)
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
