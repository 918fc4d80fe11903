"""Distributed greedy one-to-one matching of nearby points, with the same result as the sequential algorithm."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.operators.proximity import OTHER_PREFIX
from docklens.operators.tiles import tile
from docklens.runtime import reliable_checkpoint

_REJECTED, _MATCHED, _UNDECIDED, _FREE = range(4)


def greedy_matching(
    candidates: DataFrame, graph_col: str, node_col: str, cost_col: str, radius_m: float
) -> DataFrame:
    """Greedily match candidate pairs in order of ``cost_col``, breaking ties by both node IDs.

    ``candidates`` comes from :func:`docklens.operators.proximity.join_within` with radius
    ``radius_m``. ``node_col`` is the ID column and ``graph_col`` separates independent
    problems. A candidate is matched unless it shares a node with an earlier match.

    Each tile streams its candidates in order and resolves those that do not depend on a candidate
    crossing its boundary. The rest are deferred to the next pass, which shifts the tile boundaries.
    """
    id_cols = (node_col, OTHER_PREFIX + node_col)
    matches = []
    for pass_no in itertools.count():
        tiles = F.array_distinct(
            F.array(tile("", radius_m, pass_no), tile(OTHER_PREFIX, radius_m, pass_no))
        )
        partitioned = (
            candidates.withColumn("_tiles", tiles)
            .withColumn("_tile", F.explode_outer("_tiles"))
            .withColumn(
                "_verdict",
                F.when(F.array_size("_tiles") == 1, _MATCHED).otherwise(_UNDECIDED),
            )
            .drop("_tiles")
            .repartition(graph_col, "_tile")
            .sortWithinPartitions(graph_col, "_tile", cost_col, *id_cols)
        )
        keyed = partitioned.withColumns(
            {"_block": F.xxhash64(graph_col, "_tile")}
            | {
                side: F.xxhash64(graph_col, "_tile", id_col)
                for side, id_col in zip(("_left", "_right"), id_cols, strict=True)
            }
        )
        evaluated = reliable_checkpoint(keyed.mapInArrow(_match_batches, keyed.schema))
        matched = evaluated.filter(F.col("_verdict") == _MATCHED).select(
            *candidates.columns
        )
        matches.append(matched)
        candidates = evaluated.filter(F.col("_verdict") == _UNDECIDED).select(
            *candidates.columns
        )
        if candidates.isEmpty():
            break
        for id_col in id_cols:
            candidates = candidates.join(
                matched.select(graph_col, id_col), [graph_col, id_col], "left_anti"
            )
        candidates = candidates.distinct()
    return functools.reduce(DataFrame.unionByName, matches)


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted candidates batch by batch, keeping state only for the last tile's matched or undecided nodes."""
    blocks = nodes = states = np.empty(0, np.int64)
    for batch in filter(len, batches):
        block, left, right, verdicts = (
            batch[name].to_numpy() for name in ("_block", "_left", "_right", "_verdict")
        )
        nodes, first_idx, inverse = np.unique(
            np.r_[left, right, nodes], return_index=True, return_inverse=True
        )
        left, right, prev_idx = np.split(inverse, [len(batch), 2 * len(batch)])
        prev_states = states
        states = np.full(len(nodes), _FREE)
        states[prev_idx] = prev_states
        verdicts = _resolve_candidates(left, right, verdicts == _UNDECIDED, states)

        blocks = np.r_[block, block, blocks][first_idx]
        carry_over = (blocks == block[-1]) & (states != _FREE)
        blocks = blocks[carry_over]
        nodes = nodes[carry_over]
        states = states[carry_over]
        evaluated = batch.set_column(
            batch.schema.get_field_index("_verdict"),
            "_verdict",
            pa.array(verdicts, pa.int32()),
        )
        yield evaluated.filter(verdicts != _REJECTED)


def _resolve_candidates(
    left: np.ndarray,
    right: np.ndarray,
    crosses_boundary: np.ndarray,
    states: np.ndarray,
) -> np.ndarray:
    """Iteratively resolve all candidates that rank first at both endpoints and reject those that conflict.

    Each node's state is set in place to the verdict of its first candidate. An undecided node does not
    block later candidates, since they are all undecided too unless their other endpoint is matched.
    """
    verdicts = np.full(len(left), _REJECTED)
    pending = np.arange(len(left))
    while len(
        pending := pending[
            (states[left[pending]] != _MATCHED) & (states[right[pending]] != _MATCHED)
        ]
    ):
        endpoints = np.stack([left[pending], right[pending]])
        first_candidate = np.full(len(states), len(left))
        np.minimum.at(first_candidate, endpoints.ravel(), np.tile(pending, 2))
        is_undecided = states[endpoints] == _UNDECIDED
        ready = (is_undecided | (first_candidate[endpoints] == pending)).all(axis=0)
        new_verdicts = np.where(
            crosses_boundary[pending] | is_undecided.any(axis=0), _UNDECIDED, _MATCHED
        )[ready]
        verdicts[pending[ready]] = states[endpoints[:, ready]] = new_verdicts
        pending = pending[~ready]
    return verdicts
