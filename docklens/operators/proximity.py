"""Distance join, which Spark does not provide natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.geo import (
    AXES,
    SMALLEST_CUBE_M,
    block_offsets,
    cube,
    distance_m,
    position_m,
)

OTHER_PREFIX = "other_"

# Floating-point tolerance for the prefilters; only the final distance filter uses the exact radius.
_TOLERANCE_M = 0.001


def join_within(
    points: DataFrame, others: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every row of ``others`` within ``radius_m`` that matches on the join keys ``on``.

    Both sides need valid ``lat`` and ``lon``. The result has the columns of ``points``, those of
    ``others`` prefixed with ``other_``, and ``distance_m``.

    Implemented as an equi-join on grid cubes twice the radius wide: all matches for a point lie
    in one block of eight cubes. The cost scales with the number of nearby pairs rather than the
    full cross product, and no pair is missed or duplicated.
    """
    padded_radius_m = radius_m + _TOLERANCE_M
    cube_size_m = max(2 * padded_radius_m, SMALLEST_CUBE_M)
    left_df = (
        points.withColumns(position_m() | {"_corner": cube(cube_size_m, shift=-0.5)})
        .withColumn("_offset", F.explode(block_offsets()))
        .withColumn("_cube", F.expr("_corner + _offset"))
    )
    rename_map = {
        name: OTHER_PREFIX + name for name in others.columns if name not in on
    }
    right_df = others.withColumnsRenamed(rename_map).withColumns(
        position_m(OTHER_PREFIX) | {"_cube": cube(cube_size_m, prefix=OTHER_PREFIX)}
    )
    squared_chord = " + ".join(
        f"({axis} - {OTHER_PREFIX}{axis}) * ({axis} - {OTHER_PREFIX}{axis})"
        for axis in AXES
    )
    return (
        left_df.join(right_df, [*on, "_cube"])
        .withColumn("distance_m", distance_m("", OTHER_PREFIX))
        .filter(f"{squared_chord} <= {padded_radius_m**2} AND distance_m <= {radius_m}")
        .select(*points.columns, *rename_map.values(), "distance_m")
    )
