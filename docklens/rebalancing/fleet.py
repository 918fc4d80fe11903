"""Plan round trips for each region's actual fleet, which can rarely cover the whole transfer plan."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.columns import floor_divide
from docklens.functions.geo import EARTH_RADIUS_M, is_located, position_m
from docklens.operators.ranking import top_per_group, with_row_numbers
from docklens.rebalancing.transfers import build_transfer_plan

_STOP_SCHEMA = """
    hour_ts timestamp_ntz, region_id string, truck_id bigint, stop_no int, station_id string, action string,
    bikes bigint, load_after bigint, leg_m double, route_m double
"""

# A station ID (None for the depot) and the number of bikes loaded there (negative for a drop-off).
Stop = tuple[str | None, int]


def plan_fleet_routes(hour_report: DataFrame, trucks: DataFrame) -> DataFrame:
    """Return each truck's stops in driving order, ending with its ``return`` to the depot.

    ``hour_report`` holds one hour's report rows, including ``region_id``. Each region's minimum-cost
    plan is sorted south to north and split evenly across its trucks, ordered by depot latitude.
    Each truck takes its ``max_stops // 2`` largest transfers, capped at its capacity, and routes them
    by cheapest insertion. Trucks with no capacity, a stop limit below two, an unknown depot or no
    assigned transfer are omitted.
    """
    depots = trucks.withColumnsRenamed({"depot_lat": "lat", "depot_lon": "lon"})
    eligible_trucks = depots.where(
        is_located()
        & F.expr("bike_capacity > 0 AND max_stops >= 2 AND region_id IS NOT NULL")
    )
    position = F.array(*position_m().values())
    fleet = with_row_numbers(
        eligible_trucks.withColumn("depot", position),
        ["region_id"],
        ["lat", "truck_id"],
        "turn",
        "trucks",
    )

    stations = hour_report.select(
        "station_id", "hour_ts", "region_id", "lat", position.alias("position")
    )
    transfers = (
        build_transfer_plan(hour_report, within=["region_id"])
        .join(
            stations.withColumnRenamed("station_id", "full_station_id"),
            "full_station_id",
        )
        .join(
            stations.selectExpr(
                "station_id AS empty_station_id", "position AS destination"
            ),
            "empty_station_id",
        )
    )
    transfer_keys = ["full_station_id", "empty_station_id"]
    assigned_transfers = (
        with_row_numbers(
            transfers, ["region_id"], ["lat", *transfer_keys], "place", "transfers"
        )
        .join(fleet.where("turn = 1").select("region_id", "trucks"), "region_id")
        .withColumn("turn", F.expr("(place - 1) * trucks div transfers + 1"))
        .join(
            fleet.select(
                "region_id", "turn", "truck_id", "bike_capacity", "max_stops", "depot"
            ),
            ["region_id", "turn"],
        )
    )
    fleet_max_stops = fleet.agg(F.max("max_stops")).first()[0] or 2
    top_transfers = top_per_group(
        assigned_transfers,
        ["truck_id"],
        [F.desc("bikes"), "distance_m", *transfer_keys],
        fleet_max_stops // 2,
        "rank",
    )
    selected_transfers = top_transfers.where(
        F.col("rank") <= floor_divide(F.col("max_stops"), 2)
    )
    return selected_transfers.groupBy("truck_id").applyInPandas(
        _plan_round_trip, _STOP_SCHEMA
    )


def _plan_round_trip(transfers: pd.DataFrame) -> pd.DataFrame:
    """Build one truck's route by cheapest insertion of each pick-up and drop-off pair, subject to its capacity."""
    truck = transfers.iloc[0]
    positions = {None: truck.depot}

    def compute_leg_distances(stops: list[Stop]) -> np.ndarray:
        waypoints = np.array(
            [truck.depot, *(positions[station] for station, _ in stops)]
        )
        return (
            2
            * EARTH_RADIUS_M
            * np.arcsin(
                np.linalg.norm(np.diff(waypoints, axis=0), axis=1)
                / (2 * EARTH_RADIUS_M)
            )
        )

    def is_within_capacity(stops: list[Stop]) -> bool:
        return (
            max(itertools.accumulate(bikes for _, bikes in stops))
            <= truck.bike_capacity
        )

    route: list[Stop] = [(None, 0)]
    for transfer in transfers.sort_values("rank").itertuples():
        positions |= {
            transfer.full_station_id: transfer.position,
            transfer.empty_station_id: transfer.destination,
        }
        bikes = min(transfer.bikes, truck.bike_capacity)
        pick_up, drop_off = (transfer.full_station_id, bikes), (
            transfer.empty_station_id,
            -bikes,
        )
        insertion_points = itertools.combinations_with_replacement(
            reversed(range(len(route))), 2
        )
        candidate_routes = (
            [
                *route[:pick_idx],
                pick_up,
                *route[pick_idx:drop_idx],
                drop_off,
                *route[drop_idx:],
            ]
            for drop_idx, pick_idx in insertion_points
        )
        route = min(
            filter(is_within_capacity, candidate_routes),
            key=lambda stops: round(compute_leg_distances(stops).sum(), 3),
        )

    route = [
        (station, sum(bikes for _, bikes in visits))
        for station, visits in itertools.groupby(route, lambda stop: stop[0])
    ]
    stops = pd.DataFrame(route, columns=["station_id", "loaded"])
    return stops.assign(
        **truck[["hour_ts", "region_id", "truck_id"]],
        stop_no=stops.index + 1,
        action=np.select(
            [stops.loaded > 0, stops.loaded < 0], ["pick_up", "drop_off"], "return"
        ),
        bikes=stops.loaded.abs(),
        load_after=stops.loaded.cumsum(),
        leg_m=compute_leg_distances(route),
        route_m=compute_leg_distances(route).cumsum(),
    ).drop(columns="loaded")
