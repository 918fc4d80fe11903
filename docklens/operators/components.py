"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.runtime import reliable_checkpoint

# Number of Arrow batches of edges merged at a time, which bounds task memory.
_BATCHES_PER_MERGE = 100
_STAR_SCHEMA = "graph bigint, node bigint, centre bigint, priority bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in ``edges`` with its ``component``, identified by one of its member nodes.

    ``edges`` has the bigint columns ``graph``, ``source``, ``target`` and ``locality``; the result
    has ``graph``, ``node`` and ``component``. Different ``graph`` values are separate graphs.

    Each pass runs star contraction within every partition. Only nodes that belong to several stars
    produce edges for the next pass, so the graph shrinks until no edges remain. ``locality`` is a
    partitioning hint that never affects the result: if nearby edges share a value, the first pass
    does nearly all the work.
    """
    labels_by_pass = []
    for pass_no in itertools.count():
        # Sort so that batches are deterministic across task retries.
        partitioned = edges.repartition("graph", "locality").sortWithinPartitions(
            "graph", "locality", "source", "target"
        )
        stars = partitioned.mapInPandas(
            functools.partial(_merge_into_stars, pass_no), _STAR_SCHEMA
        )
        label = F.min_by("centre", "priority").over(Window.partitionBy("graph", "node"))
        memberships = reliable_checkpoint(
            stars.select("graph", "node", "centre", label.alias("component")).distinct()
        )
        labels_by_pass.append(
            memberships.where(F.col("centre") == F.col("component")).drop("centre")
        )
        edges = memberships.where(F.col("centre") != F.col("component")).select(
            "graph",
            F.col("centre").alias("source"),
            F.col("component").alias("target"),
            F.col("centre").alias("locality"),
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    labels = labels_by_pass.pop()
    for earlier_labels in reversed(labels_by_pass):
        later_labels = labels.toDF("graph", "component", "final")
        labels = earlier_labels.join(
            later_labels, ["graph", "component"], "left"
        ).select("graph", "node", F.coalesce("final", "component").alias("component"))
    return labels


def _merge_into_stars(
    pass_no: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_MERGE)):
        yield _contract_to_stars(pd.concat(chunk), pass_no)


def _contract_to_stars(edges: pd.DataFrame, pass_no: int) -> pd.DataFrame:
    """Map each node to its local component's centre, the member with the lowest random priority in this pass."""
    endpoints = pd.DataFrame(
        {
            "graph": np.tile(edges["graph"], 2),
            "node": np.r_[edges["source"], edges["target"]],
        }
    )
    endpoints["priority"] = pd.util.hash_array(
        endpoints["node"].to_numpy() + pass_no
    ).view(np.int64)
    by_priority = endpoints.groupby(["graph", "priority"], as_index=False)
    nodes = by_priority.first()
    source, target = np.split(by_priority.ngroup().to_numpy(), 2)

    parent = np.arange(len(nodes))
    while (parent[source] != parent[target]).any():
        source_root = parent[source]
        target_root = parent[target]
        np.minimum.at(
            parent,
            np.maximum(source_root, target_root),
            np.minimum(source_root, target_root),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return nodes.assign(
        centre=nodes["node"].to_numpy()[parent],
        priority=nodes["priority"].to_numpy()[parent],
    )
