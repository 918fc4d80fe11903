"""Proximity analysis of stations within walking distance of each other.

Where it does not affect the result, stations with identical coordinates are collapsed into one location
before a distance join. This prevents a join explosion when many stations share a default position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.clock import (
    HOURS_PER_DAY,
    to_calendar_date,
    from_epoch_hours,
    epoch_hours,
)
from docklens.functions.columns import sum_or_zero
from docklens.functions.geo import AXES, cube, distance_m, is_located, position_m
from docklens.functions.occupancy import EMPTY, NORMAL, has_status, has_measured_rate
from docklens.operators.components import connected_components
from docklens.operators.grouping import with_group_totals
from docklens.operators.proximity import OTHER_PREFIX, join_within
from docklens.operators.tiles import tile
from docklens.runtime import reliable_checkpoint

WALK_M = 500.0

# The point count above which a grid cube is dense, and the number of salt buckets for joining dense cubes.
_CROWD, _CROWD_PARTS = 32, 16

_CUBE_KEYS = ("graph", "node")
_LINK_COLUMNS = (*_CUBE_KEYS, "other_node", "lat", "lon")


def neighbour_pairs(dimension_df: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """Return one row per unordered pair of stations within the radius."""
    stations_df = dimension_df.filter(is_located()).select("station_id", "lat", "lon")
    return (
        join_within(stations_df, stations_df, radius_m)
        .filter(F.col("station_id") < F.col("other_station_id"))
        .select(
            F.col("station_id").alias("station_a"),
            F.col("other_station_id").alias("station_b"),
            "distance_m",
        )
    )


def alternatives(report: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """For each critical station-hour, count the neighbours within the radius and those with a different status.

    The distance join runs at daily grain. Each station row has a bitmask of the hours spent in one
    status, and each location row has an array of hourly station counts.
    """
    location_keys = ["day", "lat", "lon", "station_status"]
    station_days_df = reliable_checkpoint(
        report.filter(has_measured_rate() & is_located())
        .withColumn("day", F.unix_date(to_calendar_date("hour_ts")))
        .groupBy("station_id", *location_keys)
        .agg(F.expr("bit_or(shiftleft(1, hour(hour_ts)))").alias("hours"))
    )
    hours = range(HOURS_PER_DAY)
    locations_df = station_days_df.groupBy(*location_keys).agg(
        F.array(*(F.sum(F.getbit("hours", F.lit(hour))) for hour in hours)).alias(
            "counts"
        )
    )
    status_differs = F.col("other_station_status") != F.col("station_status")
    hour_ts = from_epoch_hours(F.col("day") * HOURS_PER_DAY + F.col("hour")).alias(
        "hour_ts"
    )
    return (
        join_within(
            station_days_df.filter(~has_status(NORMAL)),
            locations_df,
            radius_m,
            on=["day"],
        )
        .withColumn("hour", F.explode(F.lit(list(hours))))
        .withColumn("other_stations", F.get("other_counts", "hour"))
        .filter("getbit(hours, hour) = 1 AND other_stations > 0")
        .groupBy("station_id", hour_ts, "station_status")
        .agg(
            (F.sum("other_stations") - 1).alias("neighbours"),
            sum_or_zero(F.when(status_differs, F.col("other_stations"))).alias(
                "alternatives"
            ),
            F.min(F.when(status_differs, F.col("distance_m"))).alias(
                "nearest_alternative_m"
            ),
        )
        .withColumn("stranded", F.col("alternatives") == 0)
    )


def walkable_groups(dimension_df: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """Assign each station with valid coordinates to a connected component, linking stations within the radius."""
    stations_df = dimension_df.filter(is_located()).select(
        "station_id", "lat", "lon", "capacity", F.lit(0).alias("graph")
    )
    return with_group_totals(
        _with_components(stations_df, radius_m),
        ["component"],
        salt_by="station_id",
        group_id=(F.min, "station_id"),
        group_stations=(F.sum, F.lit(1)),
        group_capacity=(F.sum, F.greatest("capacity", F.lit(0))),
    ).select("station_id", "group_id", "group_stations", "group_capacity")


def empty_zones(report: DataFrame, radius_m: float = WALK_M) -> DataFrame:
    """Return hourly zones of two or more critically empty stations connected by walks within the radius."""
    empty_stations_df = report.filter(
        has_measured_rate() & has_status(EMPTY) & is_located()
    ).select(
        "station_id", "lat", "lon", "capacity", epoch_hours("hour_ts").alias("graph")
    )
    return (
        _with_components(empty_stations_df, radius_m)
        .groupBy(from_epoch_hours("graph").alias("hour_ts"), "component")
        .agg(
            F.min("station_id").alias("zone_id"),
            F.count("*").alias("stations"),
            F.sum("capacity").alias("total_capacity"),
        )
        .filter(F.col("stations") > 1)
        .drop("component")
    )


def _with_components(points: DataFrame, radius_m: float) -> DataFrame:
    """Add a connected ``component`` ID within each ``graph``, linking points that are within the radius.

    Points in the same cube of side ``radius_m / 2`` are always connected, so cubes are used as the nodes.
    This bounds the number of nodes and edges in an area regardless of point density.
    """
    points = reliable_checkpoint(
        points.withColumns(
            {"node": cube(radius_m / 2), "graph": F.col("graph").cast("bigint")}
        )
    )
    locations_df = points.select(*_CUBE_KEYS, "lat", "lon").distinct()
    dense_cubes_df = (
        points.groupBy(*_CUBE_KEYS)
        .count()
        .filter(F.col("count") > _CROWD)
        .select(*_CUBE_KEYS)
    )
    if dense_cubes_df.isEmpty():
        links_df = (
            join_within(locations_df, locations_df, radius_m, on=["graph"])
            .filter("node < other_node")
            .select(*_LINK_COLUMNS)
        )
    else:
        dense_cubes_df = reliable_checkpoint(dense_cubes_df)
        sparse_locations_df = locations_df.join(
            dense_cubes_df, list(_CUBE_KEYS), "left_anti"
        )
        links_df = (
            join_within(sparse_locations_df, locations_df, radius_m, on=["graph"])
            .filter("node != other_node")
            .select(*_LINK_COLUMNS)
        )
        links_df = links_df.union(
            _links_between_dense_cubes(
                locations_df.join(dense_cubes_df, list(_CUBE_KEYS), "left_semi"),
                radius_m,
            )
        )
    edges_df = links_df.select(
        "graph", "node", "other_node", tile("", 4 * radius_m)
    ).distinct()
    components_df = connected_components(
        edges_df.toDF("graph", "source", "target", "locality")
    )
    return points.join(components_df, list(_CUBE_KEYS), "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _links_between_dense_cubes(locations_df: DataFrame, radius_m: float) -> DataFrame:
    """Find pairs of dense cubes with locations within the radius, without generating all location pairs.

    Most cube pairs are resolved by comparing one representative location from each. The rest use a salted
    semi join, which stops at the first match, on locations within the radius of the other cube's bounding box.
    """
    locations_df = reliable_checkpoint(locations_df.withColumns(position_m()))
    bbox_exprs = [
        agg_func(axis).alias(f"{agg_func.__name__}_{axis}")
        for axis in AXES
        for agg_func in (F.min, F.max)
    ]
    cubes_df = (
        locations_df.groupBy(*_CUBE_KEYS)
        .agg(F.min(F.struct("lat", "lon")).alias("spot"), *bbox_exprs)
        .select("*", "spot.*")
    )
    # Locations in the same cube are less than one radius apart, so 3x the radius covers every candidate pair.
    cube_pairs_df = reliable_checkpoint(
        join_within(cubes_df, cubes_df, 3 * radius_m, on=["graph"]).filter(
            "node != other_node"
        )
    )

    axis_gaps = (
        f"greatest(other_min_{axis} - {axis}, {axis} - other_max_{axis}, 0)"
        for axis in AXES
    )
    candidates_df = locations_df.join(
        cube_pairs_df.filter(F.col("distance_m") > radius_m).drop("lat", "lon"),
        list(_CUBE_KEYS),
    ).filter(
        F.expr(" + ".join(f"pow({gap}, 2)" for gap in axis_gaps))
        <= (radius_m + 0.001) ** 2
    )
    salted_df = candidates_df.filter("node < other_node").withColumn(
        "part", F.pmod(F.hash("lat", "lon"), F.lit(_CROWD_PARTS))
    )
    replicated_df = candidates_df.filter("node > other_node").select(
        F.struct(
            "graph",
            F.col("other_node").alias("node"),
            F.col("node").alias("other_node"),
        ).alias("pair"),
        F.col("lat").alias("other_lat"),
        F.col("lon").alias("other_lon"),
        F.explode(F.lit(list(range(_CROWD_PARTS)))).alias("other_part"),
    )
    join_condition = F.expr(
        "struct(graph, node, other_node) = pair AND part = other_part"
    ) & (distance_m("", OTHER_PREFIX) <= radius_m)
    matched_df = salted_df.select(*_LINK_COLUMNS, "part").join(
        replicated_df, join_condition, "left_semi"
    )
    return (
        cube_pairs_df.filter(F.col("distance_m") <= radius_m)
        .select(*_LINK_COLUMNS)
        .union(matched_df.select(*_LINK_COLUMNS))
    )
