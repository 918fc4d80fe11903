"""Spatially partition a graph of short edges into tiles that tasks can solve independently.

A tile is a cube in the global grid. Successive passes shift the grid diagonally through four
offsets. On each axis, a segment shorter than a quarter of a tile crosses a boundary at no more than
one offset, so any such segment lies entirely inside a tile at least once in four passes.
"""

from __future__ import annotations

from pyspark.sql import Column

from docklens.functions.geo import cube

GRID_POSITIONS = 4

# Tile width as a multiple of the maximum edge length.
LINKS_PER_TILE = 16


def tile(prefix: str, max_edge_m: float, pass_no: int = 0) -> Column:
    """Return the tile containing the point at ``<prefix>lat`` and ``<prefix>lon`` for the given pass."""
    # Opposite offsets come first, because they are the least likely to split the same cluster twice.
    shift = (0.125, 0.625, 0.375, 0.875)[pass_no % GRID_POSITIONS]
    return cube(LINKS_PER_TILE * max_edge_m, shift, prefix)
