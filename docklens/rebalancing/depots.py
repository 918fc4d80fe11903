"""Select depot locations for rebalancing crews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.geo import distance_m, is_located
from docklens.functions.occupancy import is_critical
from docklens.operators.proximity import OTHER_PREFIX, join_within
from docklens.runtime import cached, create_small_dataframe

DEPOT_COVERAGE_RADIUS_M = 1_000.0


def select_depot_sites(
    station_dim: DataFrame,
    report: DataFrame,
    max_depots: int = 10,
    radius_m: float = DEPOT_COVERAGE_RADIUS_M,
) -> DataFrame:
    """Greedily select depot stations, each covering the most critical station-hours not yet covered.

    Selection stops early once nothing is left to cover. Coverage pairs are computed once, partitioned
    by candidate and cached, so each iteration is one shuffle-free job that returns a single row.
    """
    critical_hours = (
        report.filter(is_critical())
        .groupBy("station_id")
        .agg(F.count("*").alias("hours"))
    )
    locations = (
        station_dim.filter(is_located() & (F.col("capacity") > 0))
        .join(critical_hours, "station_id", "left")
        .groupBy("lat", "lon")
        .agg(
            F.min("station_id").alias("station_id"),
            F.count("*").alias("stations"),
            F.sum("hours").alias("hours"),
        )
    )
    selected_sites = []
    with cached(
        join_within(locations, locations.drop("station_id"), radius_m).repartition(
            "station_id"
        )
    ) as uncovered:
        for pick_no in range(1, max_depots + 1):
            best = (
                uncovered.groupBy("station_id", "lat", "lon")
                .agg(
                    F.sum("other_stations").alias("new_stations"),
                    F.sum("other_hours").alias("new_hours"),
                )
                .orderBy(F.desc("new_hours"), "station_id")
                .first()
            )
            if best is None or not best.new_hours:
                break
            selected_sites.append(
                (pick_no, best.station_id, best.new_stations, best.new_hours)
            )
            depot_coords = {"depot_lat": F.lit(best.lat), "depot_lon": F.lit(best.lon)}
            uncovered = uncovered.withColumns(depot_coords).filter(
                distance_m("depot_", OTHER_PREFIX) > radius_m
            )
    return create_small_dataframe(
        station_dim.sparkSession,
        selected_sites,
        "pick_no int, station_id string, new_stations bigint, new_critical_hours bigint",
    )
