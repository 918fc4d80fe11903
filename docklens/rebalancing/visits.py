"""Infer past rebalancing truck visits from changes in bike counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.analytics.timelines import apply_with_timeline, compute_bike_deltas
from docklens.functions.occupancy import classify_occupancy, percent_of_capacity
from docklens.operators.sequences import Timeline


@dataclass(frozen=True)
class VisitThresholds:
    """Truck visit thresholds: a change between readings must reach both ``min_bikes`` and ``min_share`` of capacity."""

    min_bikes: int = 5
    min_share: float = 0.4

    def explains(self, change: Column, capacity: Column) -> Column:
        """Return whether a bike count change is large enough to attribute to a truck."""
        return (F.abs(change) >= self.min_bikes) & (
            F.abs(change) >= self.min_share * capacity
        )


def detect_truck_visits(
    status: DataFrame,
    station_dim: DataFrame,
    thresholds: VisitThresholds = VisitThresholds(),
) -> DataFrame:
    """Return changes between readings too large to attribute to riders, with the occupancy class before and after.

    Counts above capacity are treated as data errors and excluded. Occupancy classes are based on
    available bikes as a percentage of capacity.
    """
    count_cols = {
        "before": "previous_num_bikes_available",
        "after": "num_bikes_available",
    }
    bikes_moved = F.abs("change")
    capacity = F.col("capacity")

    def find_large_deltas(readings: DataFrame, timeline: Timeline) -> DataFrame:
        deltas = compute_bike_deltas(readings, timeline).filter(
            bikes_moved >= thresholds.min_bikes
        )
        return timeline.with_attributes(
            deltas, station_dim.select("station_id", "region_id", "capacity")
        )

    return (
        apply_with_timeline(status, find_large_deltas)
        .filter(
            thresholds.explains(F.col("change"), capacity)
            & (F.greatest(*count_cols.values()) <= capacity)
        )
        .withColumns(
            {
                f"rate_{suffix}": percent_of_capacity(count_col)
                for suffix, count_col in count_cols.items()
            }
        )
        .select(
            "station_id",
            "region_id",
            F.col("previous_fetched_at").alias("earliest_at"),
            F.col("fetched_at").alias("latest_at"),
            F.when(F.col("change") > 0, "drop_off")
            .otherwise("pick_up")
            .alias("action"),
            bikes_moved.alias("bikes"),
            *(
                classify_occupancy(f"rate_{suffix}").alias(f"status_{suffix}")
                for suffix in count_cols
            ),
        )
    )
