"""Change the number or capacities of a corpus's shards with minimal data movement.

A layout maps Parquet files to shards. Resharding computes the sizes of blocks of consecutive rows,
solves a minimum-cost flow from the old shard sizes to the new capacities, assigns blocks to the
resulting transfers and rewrites only the files with a block to move. Text is never shuffled, and
existing files are never modified or deleted: the result is a new layout that shares its unchanged
files with the old one. The driver holds only a few numbers per file and shard.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.functions.columns import floor_divide
from docklens.llm.frames import (
    attach,
    scratch_tables,
    text_or_empty,
    unique_column_name,
)
from docklens.llm.min_cost_flow import min_cost_flow
from docklens.runtime import create_small_dataframe

ROW_OVERHEAD_BYTES = 8
BLOCKS_PER_SHARD = 1_000


class ShardFile(NamedTuple):
    """A file in a shard layout, identified by its URI."""

    shard: int
    path: str
    rows: int


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new one. No data moves if ``source`` equals ``target``."""

    source: int
    target: int
    size: int


@dataclass(frozen=True)
class ShardLayout:
    """The files of a sharded table, in read order."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Build a layout from an unpartitioned Parquet table, with one shard per non-empty file."""
        df = spark.read.parquet(path)
        return cls(
            df.schema,
            tuple(
                ShardFile(shard, *file)
                for shard, file in enumerate(_count_rows_per_file(df))
            ),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a contiguous zero-based index within the shard."""
        row_counts, offsets = Counter(), []
        for file in self.files:
            offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        df, origin_col = _scan(spark, self.schema, self.files)
        offsets_df = create_small_dataframe(
            spark, offsets, "path string, shard int, slot bigint"
        )
        with_offsets = attach(
            df, F.col(origin_col)["path"], offsets_df, salt_by=origin_col
        )
        return with_offsets.withColumn(
            "slot", F.col("slot") + F.col(origin_col)["row"]
        ).drop(origin_col)


def row_size_bytes() -> Column:
    """Return a document's size for shard balancing: the UTF-8 byte length of its text plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def plan_transfers(
    shard_sizes: Mapping[int, int],
    weights: Sequence[float],
    get_zone: Callable[[int], Hashable] = lambda shard: None,
) -> list[Transfer]:
    """Plan the minimum-cost transfers that fill new shards 0, 1, ... in proportion to ``weights``.

    A byte costs 0 to keep in place, 1 to move within its zone (such as a rack or region) and 2 to move
    across zones. Moves are routed through one hub per zone, so the network has only a few arcs per shard.
    """
    if not weights or min(weights) < 0 or not any(weights):
        raise ValueError("shares must not be negative, and one must be positive")
    total_bytes = sum(shard_sizes.values())
    cum_weights = list(accumulate(map(Fraction, weights), initial=0))
    capacities = [
        total_bytes * high // cum_weights[-1] - total_bytes * low // cum_weights[-1]
        for low, high in pairwise(cum_weights)
    ]

    arcs = []
    for shard, size in sorted(shard_sizes.items()):
        old_node = ("old", shard)
        zone = ("zone", get_zone(shard))
        arcs += [
            (("source",), old_node, size, 0),
            (old_node, ("new", shard), size, 0),
            (old_node, zone, size, 1),
        ]
        arcs.append((zone, ("network",), size, 1))
    for shard, capacity in enumerate(capacities):
        new_node = ("new", shard)
        zone = ("zone", get_zone(shard))
        arcs += [
            (("network",), zone, capacity, 0),
            (zone, new_node, capacity, 0),
            (new_node, ("sink",), capacity, 0),
        ]

    outflows = defaultdict(list)
    for (tail, head, _, _), flow in zip(
        arcs, min_cost_flow(arcs, ("source",), ("sink",)), strict=True
    ):
        if flow:
            outflows[tail].append((head, flow))

    # Decompose the flow into paths from the source, each through one old shard and one new shard.
    transfer_sizes = Counter()
    while outflows[("source",)]:
        path = [("source",)]
        while path[-1][0] != "new":
            path.append(outflows[path[-1]][-1][0])
        size = min(outflows[node][-1][1] for node in path)
        for node in path:
            head, flow = outflows[node].pop()
            if flow > size:
                outflows[node].append((head, flow - size))
        transfer_sizes[path[1][1], path[-1][1]] += size
    return sorted(
        Transfer(*shard_pair, size) for shard_pair, size in transfer_sizes.items()
    )


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    weights: Sequence[float],
    output_dir: str,
    get_zone: Callable[[int], Hashable] = lambda shard: None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> ShardLayout:
    """Redistribute rows into shards with byte sizes proportional to ``weights`` and return the layout.

    Rewritten files go to ``output_dir``, which must not exist. A shard deviates from its capacity by
    at most one block per incoming transfer. Rows are never split, so a very long text can push its
    shard over capacity. A null text counts only as the row overhead. Duplicate rows and ids are
    preserved but may land in different shards, since blocks are defined by row position. All columns
    are written unchanged.
    """
    rows_per_block = max(
        sum(file.rows for file in layout.files) // (len(weights) * blocks_per_shard), 1
    )

    def block_key(origin_col: str) -> Column:
        return F.struct(
            F.col(f"{origin_col}.path"),
            floor_divide(F.col(f"{origin_col}.row"), rows_per_block).alias("number"),
        )

    with scratch_tables(spark) as materialize:
        df, origin_col = _scan(spark, layout.schema, layout.files)
        blocks = materialize(
            df.groupBy(block_key(origin_col).alias("block")).agg(
                F.sum(row_size_bytes()).alias("size")
            )
        )
        file_sizes = dict(blocks.groupBy("block.path").agg(F.sum("size")).collect())
        shard_sizes = Counter()
        for file in layout.files:
            shard_sizes[file.shard] += file_sizes[file.path]

        routes = _plan_file_routes(
            layout.files, file_sizes, plan_transfers(shard_sizes, weights, get_zone)
        )
        assignments = materialize(_assign_blocks(blocks, routes))
        affected_paths = {
            row.path
            for row in assignments.where("target != source")
            .select("block.path")
            .distinct()
            .collect()
        }
        if not affected_paths:
            return layout

        df, origin_col = _scan(
            spark,
            layout.schema,
            [file for file in layout.files if file.path in affected_paths],
        )
        shard_col = unique_column_name(df, "shard")
        routed = attach(
            df,
            block_key(origin_col),
            assignments.select("block", F.col("target").alias(shard_col)),
        )
        routed.sortWithinPartitions(shard_col, origin_col).drop(
            origin_col
        ).write.partitionBy(shard_col).parquet(output_dir)

    new_files = [
        ShardFile(
            int(unquote(path).rsplit("/", 2)[1].removeprefix(f"{shard_col}=")),
            path,
            row_count,
        )
        for path, row_count in _count_rows_per_file(
            spark.read.schema(layout.schema).parquet(output_dir)
        )
    ]
    unchanged_files = [file for file in layout.files if file.path not in affected_paths]
    return ShardLayout(
        layout.schema,
        tuple(sorted(unchanged_files + new_files, key=lambda file: file.shard)),
    )


def _plan_file_routes(
    files: Sequence[ShardFile],
    file_sizes: Mapping[str, int],
    transfers: Sequence[Transfer],
) -> list[tuple]:
    """Return ``(path, source shard, parts)`` for each file, where ``parts`` lists the bytes per target shard.

    Bytes that stay in place are taken from a shard's first files, to minimize the number of files rewritten.
    """
    pending = defaultdict(list)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.target == transfer.source
    ):
        pending[transfer.source].append(transfer)
    routes = []
    for file in files:
        parts, remaining_bytes = [], file_sizes[file.path]
        while remaining_bytes:
            transfer = pending[file.shard].pop()
            if transfer.size > remaining_bytes:
                pending[file.shard].append(
                    transfer._replace(size=transfer.size - remaining_bytes)
                )
            parts.append(
                {"target": transfer.target, "size": min(transfer.size, remaining_bytes)}
            )
            remaining_bytes -= parts[-1]["size"]
        routes.append((file.path, file.shard, parts))
    return routes


def _assign_blocks(blocks: DataFrame, routes: list[tuple]) -> DataFrame:
    """Return the ``source`` shard and assigned ``target`` shard of each block."""
    route_schema = (
        "path string, source int, parts array<struct<target int, size bigint>>"
    )
    routes_by_file = create_small_dataframe(
        blocks.sparkSession, routes, route_schema
    ).groupBy("path")
    cogrouped = blocks.select("block.*", "size").groupBy("path").cogroup(routes_by_file)
    assignments = cogrouped.applyInPandas(
        _assign_file_blocks,
        "path string, number bigint, size bigint, source int, target int",
    )
    return assignments.select(
        F.struct("path", "number").alias("block"), "source", "target"
    )


def _assign_file_blocks(blocks: pd.DataFrame, route: pd.DataFrame) -> pd.DataFrame:
    """Greedily assign each block of a file to the target with the most remaining capacity.

    Blocks are processed largest first so that the small ones even out any imbalance.
    """
    blocks = blocks.sort_values(["size", "number"], ascending=False)
    capacity_heap = sorted((-part["size"], part["target"]) for part in route.parts[0])
    targets = []
    for size in blocks["size"]:
        neg_capacity, target = capacity_heap[0]
        heapq.heapreplace(capacity_heap, (neg_capacity + size, target))
        targets.append(target)
    return blocks.assign(source=route.source[0], target=targets)


def _scan(
    spark: SparkSession, schema: StructType, files: Sequence[ShardFile]
) -> tuple[DataFrame, str]:
    """Read ``files`` and return the DataFrame with the name of an added struct of file ``path`` and ``row`` index."""
    if files:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.path)) for file in files
        ]
        df = spark.read.schema(schema).parquet(*escaped_paths)
        path, row_index = (
            df.metadataColumn("_metadata")[name] for name in ("file_path", "row_index")
        )
    else:
        df, path, row_index = (
            spark.createDataFrame([], schema),
            F.lit(""),
            F.lit(0).cast("bigint"),
        )
    origin_col = unique_column_name(df, "origin")
    return (
        df.withColumn(origin_col, F.struct(path.alias("path"), row_index.alias("row"))),
        origin_col,
    )


def _count_rows_per_file(df: DataFrame) -> list[tuple[str, int]]:
    paths = df.select(df.metadataColumn("_metadata")["file_path"].alias("path"))
    return sorted(map(tuple, paths.groupBy("path").count().collect()))
