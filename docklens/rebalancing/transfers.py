"""Find stations with a bike surplus or deficit and plan transfers between them.

Stations that share coordinates form a *location*. A feed can place any number of stations at a default
position, so these planners avoid a cross join between the stations of two locations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions.columns import clamp
from docklens.functions.geo import is_located
from docklens.functions.occupancy import EMPTY, FULL, has_status, is_critical
from docklens.operators.allocation import allocate_fifo
from docklens.operators.matching import greedy_matching
from docklens.operators.proximity import OTHER_PREFIX, join_within
from docklens.operators.ranking import top_per_group, with_row_numbers
from docklens.operators.transport import solve_min_cost_transport
from docklens.runtime import reliable_checkpoint

# Maximum distance a crew moves bikes between two stations.
MAX_TRANSFER_DISTANCE_M = 2_000.0

# Locations with at most this many stations are not worth pruning candidate pairs for.
_SMALL_COLOCATED_GROUP_SIZE = 8

_LOCATION_HOUR_KEYS = ("hour_ts", "lat", "lon")


def bikes_to_move() -> Column:
    """Return the whole number of bikes needed to reach half full: positive to deliver, negative to collect."""
    capacity = F.col("capacity")
    return (clamp("available_docks", 0, capacity) - capacity / 2).cast("bigint")


def build_dispatch_list(report: DataFrame) -> DataFrame:
    """Return the bikes to move per critical station-hour, ranked by magnitude within region, hour and status."""
    imbalances = report.filter(is_critical()).select(
        "station_id",
        "hour_ts",
        "region_id",
        "station_status",
        bikes_to_move().alias("bikes_to_move"),
    )
    order_by = [F.abs("bikes_to_move").desc(), "station_id"]
    ranked = with_row_numbers(
        imbalances, ["hour_ts", "region_id", "station_status"], order_by, "priority_no"
    )
    return ranked.withColumn("priority_no", F.col("priority_no").cast("int"))


def find_nearest_donors(
    report: DataFrame, max_donors: int = 3, radius_m: float = MAX_TRANSFER_DISTANCE_M
) -> DataFrame:
    """Return the nearest critically full stations in the same hour for each critically empty station-hour."""
    full, empty = _split_full_and_empty(
        reliable_checkpoint(_select_critical_points(report, "available_bikes"))
    )
    # Co-located donors tie on distance, so only the lowest IDs at each location can make the ranking.
    full = top_per_group(
        full, _LOCATION_HOUR_KEYS, ["station_id"], max_donors, "place_on_spot"
    )
    pairs = join_within(empty, full, radius_m, on=["hour_ts"])
    nearest = top_per_group(
        pairs,
        ["station_id", "hour_ts"],
        ["distance_m", "other_station_id"],
        max_donors,
        "donor_rank",
    )
    return nearest.select(
        "station_id",
        "hour_ts",
        "donor_rank",
        F.col("other_station_id").alias("donor_station_id"),
        "distance_m",
        F.col("other_available_bikes").alias("donor_bikes"),
    )


def pair_stations(
    report: DataFrame, radius_m: float = MAX_TRANSFER_DISTANCE_M
) -> DataFrame:
    """Greedily match full and empty stations one to one per hour, by ascending distance rounded to whole metres."""
    points = reliable_checkpoint(_select_critical_points(report))
    if (
        points.groupBy(*_LOCATION_HOUR_KEYS)
        .count()
        .filter(F.col("count") > _SMALL_COLOCATED_GROUP_SIZE)
        .isEmpty()
    ):
        candidates = join_within(
            *_split_full_and_empty(points), radius_m, on=["hour_ts"]
        )
    else:
        candidates = find_pruned_candidate_pairs(points, radius_m)
    candidates = candidates.withColumn("distance_m", F.floor(F.col("distance_m") + 0.5))
    return greedy_matching(
        candidates, "hour_ts", "station_id", "distance_m", radius_m
    ).select(
        "hour_ts",
        F.col("station_id").alias("full_station_id"),
        F.col("other_station_id").alias("empty_station_id"),
        "distance_m",
    )


def find_pruned_candidate_pairs(points: DataFrame, radius_m: float) -> DataFrame:
    """Return full-empty station pairs within ``radius_m``, pruning those that greedy matching cannot select.

    Ties are broken by ID, so each location's stations are matched in ID order. The row numbers of a
    matched pair therefore differ only by the stations matched to other locations. This limits the
    candidates to a band around the diagonal, whose width is the station count of those other locations.
    """
    numbered_points = with_row_numbers(
        points,
        [*_LOCATION_HOUR_KEYS, "station_status"],
        ["station_id"],
        "place",
        size_as="size",
    )
    full, empty = _split_full_and_empty(numbered_points)
    locations = (
        side.filter(F.col("place") == 1).select(*_LOCATION_HOUR_KEYS, "size")
        for side in (full, empty)
    )
    other_location_keys = ["hour_ts", "other_lat", "other_lon"]
    location_pairs = join_within(*locations, radius_m, on=["hour_ts"]).withColumns(
        {
            "most_ahead": F.sum("other_size").over(
                Window.partitionBy(*_LOCATION_HOUR_KEYS)
            )
            - F.col("other_size"),
            "most_behind": F.sum("size").over(Window.partitionBy(*other_location_keys))
            - F.col("size"),
        }
    )
    band_start = F.greatest(F.col("place") - F.col("most_ahead"), F.lit(1))
    band_end = F.least(F.col("place") + F.col("most_behind"), "other_size")
    prefixed_empty = empty.withColumnsRenamed(
        {name: OTHER_PREFIX + name for name in empty.columns if name != "hour_ts"}
    )
    return (
        full.join(location_pairs, list(_LOCATION_HOUR_KEYS))
        .withColumn(
            "other_place",
            F.explode(F.when(band_start <= band_end, F.sequence(band_start, band_end))),
        )
        .join(prefixed_empty, [*other_location_keys, "other_place"])
        .select(
            "station_id",
            *_LOCATION_HOUR_KEYS,
            "other_station_id",
            "other_lat",
            "other_lon",
            "distance_m",
        )
    )


def build_transfer_plan(
    hour_report: DataFrame,
    radius_m: float = MAX_TRANSFER_DISTANCE_M,
    within: Sequence[str] = (),
) -> DataFrame:
    """Plan the transfers that move the most bikes over the least distance, given one hour's report rows.

    No station sends or receives more than it takes to reach half full. ``within`` lists columns, such as
    the region, on which source and destination must match. Co-located stations are interchangeable,
    so flows are solved between locations and then allocated to their stations.
    """
    location_keys = [*within, "station_status", "lat", "lon"]
    stations = reliable_checkpoint(
        _select_critical_points(
            hour_report, F.abs(bikes_to_move()).alias("bikes"), *within
        )
        .filter(F.col("bikes") > 0)
        .withColumn("node", F.md5(F.to_json(F.struct(*location_keys))))
    )
    locations = stations.groupBy("node", *location_keys).agg(
        F.sum("bikes").alias("amount")
    )
    flows = reliable_checkpoint(
        solve_min_cost_transport(*_split_full_and_empty(locations), radius_m, on=within)
    )

    plan = flows.select(
        "node", "other_node", "distance_m", F.col("flow").alias("bikes")
    )
    for node_col, station_col in (
        ("node", "full_station_id"),
        ("other_node", "empty_station_id"),
    ):
        node_stations = stations.select(
            F.col("node").alias(node_col),
            F.col("station_id").alias(station_col),
            "bikes",
        )
        plan = allocate_fifo(plan, node_stations, node_col, "bikes")
    return plan.select("full_station_id", "empty_station_id", "bikes", "distance_m")


def _select_critical_points(report: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return report.filter(is_critical() & is_located()).select(
        "station_id", "station_status", *_LOCATION_HOUR_KEYS, *extra_cols
    )


def _split_full_and_empty(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    full, empty = (
        points.filter(has_status(status)).drop("station_status")
        for status in (FULL, EMPTY)
    )
    return full, empty
