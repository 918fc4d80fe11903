"""Turn one hour's transfers into routes for each region's trucks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.geo import AXES, EARTH_RADIUS_M, position_m
from docklens.operators.ranking import with_row_numbers
from docklens.operators.tiles import tile
from docklens.rebalancing.transfers import build_transfer_plan

_STOP_SCHEMA = """
    hour_ts timestamp_ntz, region_id string, truck_no int, stop_no int, station_id string, action string,
    bikes bigint, load_after bigint, leg_m double, route_m double
"""

# Transfers are assigned to trucks along east-west strips of this height in degrees (about 2 km).
_STRIP_DEGREES = 0.02


@dataclass(frozen=True)
class FleetLimits:
    """Per-truck limits on capacity, transfer count and transfer distance for one shift."""

    capacity: int = 30
    transfers_per_truck: int = 12
    transfer_m: float = 3_000.0

    def __post_init__(self) -> None:
        if min(self.capacity, self.transfers_per_truck, self.transfer_m) <= 0:
            raise ValueError(f"a fleet's limits must be positive, got {self}")


DEFAULT_FLEET_LIMITS = FleetLimits()


def plan_truck_routes(
    hour_report: DataFrame, limits: FleetLimits = DEFAULT_FLEET_LIMITS
) -> DataFrame:
    """Return each truck's stops in driving order, given one hour's report rows including ``region_id``.

    Transfers come from each region's minimum-cost plan. Neighbouring transfers are assigned
    to as many trucks as needed, so a large region gets more trucks rather than longer
    routes. Every truck starts and ends empty and never exceeds its capacity.
    """
    stations = hour_report.select("station_id", "hour_ts", "region_id", "lat", "lon")
    transfers = build_transfer_plan(
        hour_report, limits.transfer_m, within=["region_id"]
    ).join(
        stations.withColumnRenamed("station_id", "full_station_id"), "full_station_id"
    )
    load_by_station = F.create_map(
        "full_station_id", "bikes", "empty_station_id", -F.col("bikes")
    )
    stops = (
        _assign_trucks(transfers, limits)
        .select("truck_no", F.explode(load_by_station).alias("station_id", "to_load"))
        .groupBy("truck_no", "station_id")
        .agg(F.sum("to_load").alias("to_load"))
        .join(stations.withColumns(position_m()), "station_id")
    )
    return stops.groupBy("region_id", "truck_no").applyInPandas(
        lambda truck_stops: _find_best_route(truck_stops, limits.capacity), _STOP_SCHEMA
    )


def _assign_trucks(transfers: DataFrame, limits: FleetLimits) -> DataFrame:
    """Add ``truck_no``, numbered from 1 per region. Transfers starting in different tiles never share a truck."""
    strip = F.floor(F.col("lat") / _STRIP_DEGREES)
    serpentine_order = [
        strip,
        F.when(strip % 2 == 0, F.col("lon")).otherwise(-F.col("lon")),
    ]
    numbered_transfers = with_row_numbers(
        transfers.withColumn("area", tile("", limits.transfer_m)),
        ["region_id", "area"],
        [*serpentine_order, "full_station_id", "empty_station_id"],
        number_as="place",
        size_as="transfers",
    )
    trucks_needed = F.ceil(F.col("transfers") / limits.transfers_per_truck)
    preceding_areas_window = (
        Window.partitionBy("region_id")
        .orderBy("area")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    area_offsets = numbered_transfers.where(F.col("place") == 1).select(
        "region_id",
        "area",
        F.coalesce(F.sum(trucks_needed).over(preceding_areas_window), F.lit(0)).alias(
            "trucks_before"
        ),
    )
    truck_index = F.floor((F.col("place") - 1) * trucks_needed / F.col("transfers"))
    return numbered_transfers.join(area_offsets, ["region_id", "area"]).withColumn(
        "truck_no", F.col("trucks_before") + truck_index + 1
    )


def _find_best_route(stops: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Return one truck's shortest nearest-neighbour tour, trying each pick-up as the starting point."""
    stops = stops.sort_values("station_id", ignore_index=True)
    positions = stops[list(AXES)].to_numpy()
    chord_lengths = np.linalg.norm(positions[:, None] - positions, axis=2)
    distances = 2 * EARTH_RADIUS_M * np.arcsin(chord_lengths / (2 * EARTH_RADIUS_M))
    to_load = stops["to_load"].to_numpy()

    tours = [
        _nearest_neighbor_tour(start, to_load, distances, capacity)
        for start in np.flatnonzero(to_load > 0)
    ]
    order, load_deltas = min(
        tours, key=lambda tour: distances[tour[0][:-1], tour[0][1:]].sum()
    )
    leg_distances = np.r_[0.0, distances[order[:-1], order[1:]]]
    return stops.loc[order, ["hour_ts", "region_id", "truck_no", "station_id"]].assign(
        stop_no=np.arange(len(order)) + 1,
        action=np.where(load_deltas > 0, "pick_up", "drop_off"),
        bikes=np.abs(load_deltas),
        load_after=load_deltas.cumsum(),
        leg_m=leg_distances,
        route_m=leg_distances.cumsum(),
    )


def _nearest_neighbor_tour(
    start: int, to_load: np.ndarray, distances: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tour by visiting the nearest fully serviceable stop, or else the nearest partly serviceable one."""
    remaining = to_load.copy()
    current_stop = start
    current_load = 0
    order, load_deltas = [], []
    while remaining.any():
        feasible_deltas = np.clip(remaining, -current_load, capacity - current_load)
        candidates = np.flatnonzero(
            (feasible_deltas != 0) & (feasible_deltas == remaining)
        )
        if not len(candidates):
            candidates = np.flatnonzero(feasible_deltas)
        current_stop = candidates[distances[current_stop, candidates].argmin()]
        remaining[current_stop] -= feasible_deltas[current_stop]
        current_load += feasible_deltas[current_stop]
        order.append(current_stop)
        load_deltas.append(feasible_deltas[current_stop])
    return np.array(order), np.array(load_deltas)
