"""Solve the transportation problem between nearby points: maximize flow, then minimize cost.

Only points are shuffled, never candidate pairs, so a dense area costs no more to shuffle than a
sparse one. A plan is a table of *allocations*: units sent from a supplier to a receiver, or
unmatched supply or demand. Each task takes a subset of the allocations and returns the optimal
plan for their units, which can only improve the overall plan. The quality of every returned plan
is certified by a dual bound.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docklens.functions.columns import sum_or_zero
from docklens.functions.geo import SMALLEST_CUBE_M, cube, distance_m, neighbour_offsets
from docklens.operators.components import connected_components
from docklens.operators.flows import min_cost_flows_within_radius
from docklens.operators.grouping import with_group_totals
from docklens.operators.proximity import OTHER_PREFIX
from docklens.operators.tiles import tile
from docklens.operators.transport_bounds import Guarantee, prove_guarantee
from docklens.runtime import reliable_checkpoint
from docklens.session import Limit

_LOG = logging.getLogger(__name__)

POINTS_PER_TASK = Limit("spark.docklens.pointsPerTask", 20_000)
DEFAULT_GUARANTEE = Guarantee(units=0.95, cost=1.1)

_POINT_COLUMNS = ["node", "lat", "lon"]
_ALLOCATION_SCHEMA = """
    component bigint, node string, lat double, lon double, other_node string, other_lat double, other_lon double,
    flow bigint
"""

# Try to certify the plan once a round improves both units and cost by less than this fraction.
_MIN_RELATIVE_GAIN = 0.01
# Subproblem sizes, as multiples of the task size, used before each certification attempt.
_SUBPROBLEM_SIZES = (1, 2, 4, 8)


class UnprovenPlanError(Exception):
    """Raised when no plan can be proven to meet the required guarantee within the task size limit."""


def solve_min_cost_transport(
    suppliers_df: DataFrame,
    receivers_df: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    points_per_task: int | None = None,
    guarantee: Guarantee = DEFAULT_GUARANTEE,
) -> DataFrame:
    """Return transfers, each an integer ``flow`` from a ``node`` to an ``other_node`` over ``distance_m``.

    Both inputs have a string ``node``, an ``amount``, ``lat`` and ``lon``. The endpoints of a transfer
    are at most ``radius_m`` apart and match on the join keys ``on``.

    Clusters with no pairs within range of each other are independent. A cluster of up to
    ``points_per_task`` points is solved to proven optimality, however many pairs it has. A larger one is
    split into subproblems of that size, with different boundaries in each pass, until dual prices prove
    that its plan meets ``guarantee``. If that fails even with subproblems eight times the size, this raises
    :class:`UnprovenPlanError`. ``points_per_task`` defaults to the session's limit.
    """
    points_per_task = points_per_task or POINTS_PER_TASK.of(suppliers_df.sparkSession)
    points_df = suppliers_df.withColumn("gives", F.lit(True)).unionByName(
        receivers_df.withColumn("gives", F.lit(False))
    )
    clustered_df = reliable_checkpoint(_with_clusters(points_df, radius_m, on))
    endpoint_cols = [
        F.when(F.col("gives") == (not prefix), F.col(name)).alias(prefix + name)
        for prefix in ("", OTHER_PREFIX)
        for name in _POINT_COLUMNS
    ]
    allocations_df = clustered_df.select(
        "component", *endpoint_cols, F.col("amount").alias("flow"), "points"
    )

    fits_in_task = F.col("points") <= points_per_task
    plan_df = _reoptimize(
        allocations_df.where(fits_in_task).withColumn("piece", F.lit(0)), radius_m
    )
    if not allocations_df.where(~fits_in_task).isEmpty():
        oversized_df = allocations_df.where(~fits_in_task).drop("points")
        plan_df = plan_df.unionByName(
            _improve_until_proven(oversized_df, radius_m, points_per_task, guarantee)
        )
    return plan_df.dropna().select(
        "node", "other_node", "flow", distance_m("", OTHER_PREFIX).alias("distance_m")
    )


def _with_clusters(
    points_df: DataFrame, radius_m: float, on: Sequence[str]
) -> DataFrame:
    """Add each point's connected ``component`` of adjacent grid cubes, and the component's size as ``points``."""
    gridded_df = reliable_checkpoint(
        points_df.withColumns(
            {
                "graph": F.xxhash64(F.lit(0), *on),
                "cube": cube(radius_m + SMALLEST_CUBE_M),
            }
        )
    )
    cubes_df = gridded_df.groupBy("graph", F.col("cube").alias("source")).agg(
        F.min(tile("", 8 * radius_m)).alias("locality")
    )
    neighbours_df = cubes_df.withColumn(
        "step", F.explode(neighbour_offsets())
    ).withColumn("target", F.expr("source + step"))
    edges_df = neighbours_df.join(
        cubes_df.selectExpr("graph", "source AS target"), ["graph", "target"]
    )
    labelled_df = gridded_df.join(
        connected_components(edges_df).withColumnRenamed("node", "cube"),
        ["graph", "cube"],
    )
    labelled_df = labelled_df.withColumn("component", F.xxhash64("graph", "component"))
    return with_group_totals(
        labelled_df, ["component"], salt_by="node", points=(F.sum, F.lit(1))
    )


def _improve_until_proven(
    allocations_df: DataFrame,
    radius_m: float,
    points_per_task: int,
    required: Guarantee,
) -> DataFrame:
    pass_numbers = itertools.count()
    for size_factor in _SUBPROBLEM_SIZES:
        previous = None
        current = _compute_plan_totals(allocations_df)
        while previous is None or _has_improved(previous, current):
            allocations_df = _run_improvement_round(
                allocations_df, radius_m, size_factor * points_per_task, pass_numbers
            )
            previous = current
            current = _compute_plan_totals(allocations_df)
        proven = prove_guarantee(allocations_df, radius_m, required, points_per_task)
        _LOG.info(
            "pieces of %d shares: %d units over %.0f m, proven %s",
            size_factor * points_per_task,
            *current,
            proven,
        )
        if proven.meets(required):
            return allocations_df
    raise UnprovenPlanError(
        f"wanted {required} but could only prove {proven}; raise {POINTS_PER_TASK.key}"
    )


def _run_improvement_round(
    allocations_df: DataFrame,
    radius_m: float,
    allocations_per_task: int,
    pass_numbers: Iterator[int],
) -> DataFrame:
    """Reoptimize the plan under several partitioning schemes.

    Tiles make local improvements. Strips span a whole cluster, so they capture the long chains of
    transfers that connect supply on one side to demand on the other. Random partitions bring together
    suppliers and receivers that lie in different areas.
    """
    all_rows = F.lit(True)
    is_unmatched = ~_is_transfer()
    sort_key_fns: list[Callable[[int], Column]] = [
        _strip_sort_key,
        _tiles,
        _strip_sort_key,
        _random_sort_key,
        _strip_sort_key,
        _strip_sort_key,
        _tiles,
    ]
    for predicate, sort_key_fn in [
        (is_unmatched, _random_sort_key),
        *((all_rows, sort_key_fn) for sort_key_fn in sort_key_fns),
    ]:
        num_partitions = (
            allocations_df.where(predicate).count() // allocations_per_task + 1
        )
        range_cols = [
            "component",
            sort_key_fn(next(pass_numbers)),
            "node",
            "other_node",
        ]
        partitioned_df = (
            allocations_df.where(predicate)
            .repartitionByRange(num_partitions, *range_cols)
            .withColumn("piece", F.spark_partition_id())
        )
        improved_df = _reoptimize(partitioned_df, radius_m).unionByName(
            allocations_df.where(~predicate)
        )
        allocations_df = reliable_checkpoint(
            improved_df.groupBy(*allocations_df.drop("flow").columns).agg(
                F.sum("flow").alias("flow")
            )
        )
    return allocations_df


def _is_transfer() -> Column:
    return F.col("node").isNotNull() & F.col("other_node").isNotNull()


def _compute_plan_totals(allocations_df: DataFrame) -> Row:
    cost = F.col("flow") * distance_m("", OTHER_PREFIX)
    transfers_df = allocations_df.where(_is_transfer())
    return transfers_df.agg(
        sum_or_zero(F.col("flow")).alias("units"), sum_or_zero(cost).alias("cost")
    ).first()


def _has_improved(previous: Row, current: Row) -> bool:
    return (
        current.units > (1 + _MIN_RELATIVE_GAIN) * previous.units
        or current.cost < (1 - _MIN_RELATIVE_GAIN) * previous.cost
    )


def _random_sort_key(pass_no: int) -> Column:
    return F.xxhash64("node", "other_node", F.lit(pass_no))


def _strip_sort_key(pass_no: int) -> Column:
    return _rotated_midpoint(pass_no)[0]


def _tiles(pass_no: int) -> Column:
    """Return a Z-order sort key. Parsing binary digits as base 4 spreads the bits so the two axes can be interleaved."""
    x_bits, y_bits = (
        F.conv(F.bin(axis), 4, 10).cast("bigint") for axis in _rotated_midpoint(pass_no)
    )
    return 2 * x_bits + y_bits


def _rotated_midpoint(pass_no: int) -> list[Column]:
    """Return an allocation's midpoint, quantized to about a metre, on axes rotated by the golden angle in each pass."""
    lat, lon = (
        (F.coalesce(axis, OTHER_PREFIX + axis) + F.coalesce(OTHER_PREFIX + axis, axis))
        / 2
        for axis in ("lat", "lon")
    )
    sine, cosine = (
        trig_fn(pass_no * math.pi * (3 - math.sqrt(5)))
        for trig_fn in (math.sin, math.cos)
    )
    return [
        F.floor((degrees + 360) * 100_000)
        for degrees in (lat * cosine + lon * sine, lon * cosine - lat * sine)
    ]


def _reoptimize(allocations_df: DataFrame, radius_m: float) -> DataFrame:
    # Subproblems are small in bytes but expensive to solve, so Spark must not coalesce their partitions.
    num_partitions = int(
        allocations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    subproblems = allocations_df.repartition(
        num_partitions, "component", "piece"
    ).groupBy("component", "piece")
    return subproblems.applyInPandas(
        lambda pdf: _solve_subproblem(pdf, radius_m), _ALLOCATION_SCHEMA
    )


def _solve_subproblem(allocations_pdf: pd.DataFrame, radius_m: float) -> pd.DataFrame:
    sides = [
        allocations_pdf.groupby(
            [prefix + name for name in _POINT_COLUMNS], as_index=False
        )["flow"].sum()
        for prefix in ("", OTHER_PREFIX)
    ]
    coordinates = [side.iloc[:, 1:3].to_numpy(float) for side in sides]
    amounts = [side["flow"].to_numpy() for side in sides]
    *endpoint_indices, flow = min_cost_flows_within_radius(
        *coordinates, *amounts, radius_m
    )

    matched = [
        side.iloc[indices, :3].reset_index(drop=True)
        for side, indices in zip(sides, endpoint_indices)
    ]
    unmatched = [
        side.assign(flow=side["flow"] - np.bincount(indices, flow, len(side)))
        for side, indices in zip(sides, endpoint_indices)
    ]
    plan_pdf = pd.concat(
        [
            part
            for part in (pd.concat(matched, axis=1).assign(flow=flow), *unmatched)
            if len(part)
        ]
    )
    plan_pdf = plan_pdf.reindex(
        columns=[
            *(
                prefix + name
                for prefix in ("", OTHER_PREFIX)
                for name in _POINT_COLUMNS
            ),
            "flow",
        ]
    )
    dtypes = {"node": "string", "other_node": "string", "flow": np.int64}
    return (
        plan_pdf[plan_pdf["flow"] > 0]
        .astype(dtypes)
        .assign(component=allocations_pdf["component"].iloc[0])
    )
