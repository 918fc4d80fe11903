"""Compute each station's target bike count at midnight by replaying its daily history.

A *segment* (the ``stretch`` column) summarises a sequence of bike count deltas in five fields. A start
level between ``low`` and ``high`` ends at ``start + shift`` bikes, with ``rentals`` and ``returns``
counting the unavoidable failures. Each bike below ``low`` adds a failed rental, and each above ``high``
a failed return. Consecutive segments compose into one segment, so one replay covers all start levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.analytics.timelines import apply_with_timeline, compute_bike_deltas
from docklens.functions.clock import to_calendar_date, is_weekend
from docklens.functions.columns import clamp, floor_divide
from docklens.operators.sequences import Timeline


def compute_target_levels(status: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Return the start level that minimises failed trips per station, for weekdays and for weekends.

    Each day's bike count deltas are replayed independently. Rentals fail below 0 and returns above
    capacity. Deltas of at least 40% of capacity are treated as truck visits and excluded, as are
    those of a station that was not installed. Ties go to the level nearest half full, then the lower.

    Deltas are aggregated by hour and then by day, to avoid collecting a busy station's day into one array.
    """
    capacity = F.col("capacity")
    change = F.col("change")
    level = F.col("level")
    day_keys = ["station_id", "capacity", "day"]

    def build_daily_segments(readings: DataFrame, timeline: Timeline) -> DataFrame:
        deltas = compute_bike_deltas(readings, timeline, "is_installed").filter(
            "previous_is_installed = 1"
        )
        deltas = timeline.with_attributes(
            deltas, station_dim.select("station_id", "capacity")
        )
        delta_segment = _stretch(
            _positive_part(-change),
            capacity - _positive_part(change),
            change,
            F.lit(0),
            F.lit(0),
        )
        return (
            deltas.filter(F.abs(change) * 2.5 < capacity)
            .withColumns(
                {"day": to_calendar_date("fetched_at"), "stretch": delta_segment}
            )
            .groupBy(*day_keys, F.hour("fetched_at").alias("hour"))
            .agg(_compose_segments_in_order("fetched_at"))
            .groupBy(*day_keys)
            .agg(_compose_segments_in_order("hour"))
        )

    segment = F.col("stretch")
    failures = F.col("failed_rentals") + F.col("failed_returns")
    outcome = F.struct(level.alias("target_bikes"), "failed_rentals", "failed_returns")
    return (
        apply_with_timeline(status, build_daily_segments)
        .withColumn(
            "day_type", F.when(is_weekend("day"), "weekend").otherwise("weekday")
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0).cast("bigint"), capacity)))
        .groupBy("station_id", "day_type", "capacity", "level")
        .agg(
            F.count("*").alias("observed_days"),
            F.sum(segment["rentals"] + _positive_part(segment["low"] - level)).alias(
                "failed_rentals"
            ),
            F.sum(segment["returns"] + _positive_part(level - segment["high"])).alias(
                "failed_returns"
            ),
        )
        .groupBy("station_id", "day_type", "capacity", "observed_days")
        .agg(
            F.min_by(
                outcome, F.struct(failures, F.abs(2 * level - capacity), level)
            ).alias("best"),
            F.max(F.when(level == floor_divide(capacity, 2), failures)).alias(
                "half_full_failures"
            ),
        )
        .select(
            "station_id",
            "day_type",
            "capacity",
            "observed_days",
            "best.*",
            "half_full_failures",
        )
    )


def _compose_segments_in_order(time_col: str) -> Column:
    """Return an aggregate expression that composes a group's segments into one, ordered by ``time_col``."""
    segments = F.sort_array(F.collect_list(F.struct(time_col, "stretch")))["stretch"]
    identity = _stretch(F.lit(0), F.col("capacity"), F.lit(0), F.lit(0), F.lit(0))
    return F.aggregate(segments, identity, _compose_segments).alias("stretch")


def _compose_segments(first: Column, second: Column) -> Column:
    low, high = (
        clamp(second[bound] - first["shift"], first["low"], first["high"])
        for bound in ("low", "high")
    )
    shortfall = _positive_part(second["low"] - first["shift"] - first["high"])
    excess = _positive_part(first["low"] + first["shift"] - second["high"])
    return _stretch(
        low,
        high,
        first["shift"] + second["shift"] + shortfall - excess,
        first["rentals"] + second["rentals"] + shortfall,
        first["returns"] + second["returns"] + excess,
    )


def _stretch(*fields: Column) -> Column:
    return F.struct(*fields).cast(
        "struct<low: bigint, high: bigint, shift: bigint, rentals: bigint, returns: bigint>"
    )


def _positive_part(amount: Column) -> Column:
    return F.greatest(amount, F.lit(0))
