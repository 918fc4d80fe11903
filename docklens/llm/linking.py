"""Find connected components of matches within groups without materializing all pairs.

Each task compares the members of a group, skips pairs that are already connected, and emits one edge
per connected member. A group too large for one task is split into overlapping slices, which connects
a large cluster of near duplicates in linear time. Members outside the group's largest component are
then compared against every slice, so no match is missed.

Texts can also be linked without groups. They are range-partitioned into slices by length, and each
pair of slices with compatible lengths is compared in one task.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm import words as W
from docklens.llm.alignment import max_edit_distance, is_similar, may_be_similar
from docklens.llm.edit_candidates import candidates
from docklens.llm.frames import Materializer, attach
from docklens.operators.components import connected_components
from docklens.runtime import create_small_dataframe
from docklens.session import ROWS_PER_TASK, Limit

# A matcher takes a table of members and returns a vectorized predicate over pairs of row indices.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table], PairPredicate]

SLICE_BYTES = Limit("spark.docklens.sliceBytes", 2 << 20)

# Overhead added to each member's text size. This also caps the number of members per slice.
_MEMBER_OVERHEAD_BYTES = 512
# Group sizes are estimated by sampling this many members per full slice.
_PROBES_PER_SLICE = 32
# One in this many members of a sliced group is replicated to a second slice.
_CROSS_SLICE_SAMPLING_FACTOR = 4
# Per-text overhead and sizing limits for length-based slices. Larger slices are cheaper overall, so
# they grow to several times the configured size as long as each core still gets a few.
_TEXT_BYTES = 64
_MOST_GROWTH = 8
_SLICES_PER_CORE = 3
# Each pass processes one slice pair per this many slices, or enough pairs to keep all cores busy.
_SLICES_PER_PAIRING = 4
# Number of candidate pairs aligned per batch.
_BATCH_PAIRS = 2048


def link_within_groups(
    members: DataFrame, matcher: Matcher, size_ratio: float, materialize: Materializer
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that matches another node in one of its groups.

    ``members`` must contain ``group`` and ``node`` (bigint), ``size`` (int) and the columns the
    matcher reads, of which only ``text`` may be large. A pair is skipped if the ratio of its smaller
    size to its larger size is below ``size_ratio``.
    """
    capacity = SLICE_BYTES.of(members.sparkSession)
    weight = (
        F.octet_length("text") if "text" in members.columns else F.lit(0)
    ) + _MEMBER_OVERHEAD_BYTES
    find_edges = functools.partial(_link_tiles, matcher=matcher, size_ratio=size_ratio)
    payload_cols = [name for name in members.columns if name != "group"]

    skewed_groups_df = materialize(_find_skewed_groups(members, weight, capacity))
    if skewed_groups_df.isEmpty():
        return _find_components(
            materialize(find_edges(members.withColumnRenamed("group", "tile"))),
            materialize,
        )

    annotated_df = attach(members, F.col("group"), skewed_groups_df, salt_by="node")
    primary_tile, secondary_tile = (
        F.xxhash64("group", _node_hash_bucket(seed, F.col("slices"))) for seed in (1, 2)
    )
    tiles = F.when(F.col("slices").isNull(), F.array("group")).when(
        _node_hash_bucket(3, _CROSS_SLICE_SAMPLING_FACTOR) == 0,
        F.array(primary_tile, secondary_tile),
    )
    sliced_df = annotated_df.select(
        F.explode(tiles.otherwise(F.array(primary_tile))).alias("tile"), *payload_cols
    )
    components_df = _find_components(materialize(find_edges(sliced_df)), materialize)

    skewed_members_df = attach(
        annotated_df.filter(F.col("slices").isNotNull()), F.col("node"), components_df
    )
    pair_tiles_df = _build_slice_pair_tiles(
        materialize(
            skewed_members_df.withColumn("component", F.coalesce("component", "node"))
        ),
        weight,
        capacity,
        materialize,
    )
    cross_slice_edges_df = materialize(
        find_edges(
            pair_tiles_df.withColumn("node", F.col("component")).select(
                "tile", *payload_cols
            )
        )
    )
    return _find_components(cross_slice_edges_df.union(components_df), materialize)


def link_similar_texts(
    members: DataFrame,
    known_components_df: DataFrame,
    similarity: float,
    materialize: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for members whose ``text`` matches another at the given edit similarity.

    ``known_components_df`` holds the components found so far; pairs within them are not realigned.
    The search is exhaustive, so its cost is quadratic in the number of texts of similar length.
    Slice pairs are processed in passes, each of which shuffles about half of a large table and then
    frees its shuffle files.
    """
    labeled_df = attach(members, F.col("node"), known_components_df).select(
        F.coalesce("component", "node").alias("node"), "text"
    )
    texts_df = materialize(labeled_df.withColumn("size", F.length("text")))
    weights_df = materialize(
        texts_df.groupBy("size").agg(
            F.sum(F.octet_length("text") + _TEXT_BYTES).alias("weight")
        )
    )
    total_bytes = weights_df.agg(F.sum("weight")).first()[0]
    if total_bytes is None:
        return known_components_df

    base_capacity = SLICE_BYTES.of(members.sparkSession)
    num_cores = members.sparkSession.sparkContext.defaultParallelism
    capacity = min(
        max(total_bytes // (_SLICES_PER_CORE * num_cores), base_capacity),
        _MOST_GROWTH * base_capacity,
    )
    assign_slices = functools.partial(
        _assign_size_slices, capacity=capacity, similarity=similarity
    )
    layout_schema = (
        "size int, weight bigint, start bigint, lowest bigint, highest bigint"
    )
    layout_df = materialize(
        weights_df.coalesce(1).mapInArrow(assign_slices, layout_schema)
    )
    spanned_slices = F.sequence(
        F.floor(F.col("start") / capacity),
        F.floor((F.col("start") + F.col("weight") - 1) / capacity),
    )
    slice_ranges = sorted(
        layout_df.select(F.explode(spanned_slices).alias("slice"), "highest")
        .groupBy("slice")
        .max("highest")
        .collect()
    )
    slice_pairs = (
        (low, high) for low, highest in slice_ranges for high in range(low, highest + 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            for start, end in itertools.pairwise(
                W.run_offsets(tiles["tile"].to_numpy())
            ):
                yield _find_similarity_edges(tiles[start:end], similarity)

    slice_id = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("text"), F.col("weight"))) / capacity
    )
    sliced_df = attach(texts_df, F.col("size"), layout_df).withColumn("slice", slice_id)
    edges_df = known_components_df.toDF("source", "target")
    while pair_batch := list(
        itertools.islice(
            slice_pairs,
            max(len(slice_ranges) // _SLICES_PER_PAIRING, _SLICES_PER_CORE * num_cores),
        )
    ):
        tiled_df = (
            _assign_tile_sides(sliced_df, pair_batch)
            .repartitionById(len(pair_batch), "tile")
            .sortWithinPartitions("tile")
        )
        edges_df = edges_df.union(
            materialize(tiled_df.mapInArrow(find_edges, "source bigint, target bigint"))
        )
    return _find_components(edges_df, materialize)


def _assign_tile_sides(
    sliced_df: DataFrame, slice_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Build a ``tile`` per (lower, higher) slice pair from the texts on each side that could match the other."""
    assignments = [
        (pair[side], pair[1 - side], side, tile)
        for tile, pair in enumerate(slice_pairs)
        for side in (0, 1)
    ]
    assignments_df = create_small_dataframe(
        sliced_df.sparkSession,
        assignments,
        "slice bigint, partner bigint, side int, tile int",
    )
    tiled_df = sliced_df.join(F.broadcast(assignments_df), "slice").filter(
        "partner between lowest and highest"
    )
    return tiled_df.select("side", "tile", "node", "text", "size")


def _assign_size_slices(
    batches: Iterator[pa.RecordBatch], capacity: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Compute each text size's cumulative weight offset and the range of slices it can match."""
    weights = pa.Table.from_batches(list(batches)).sort_by("size")
    sizes = weights["size"].to_numpy()
    bounds = W.sizes_to_offsets(weights["weight"].to_numpy())
    min_match_sizes = np.array(
        [size - max_edit_distance(size, similarity) for size in sizes.tolist()]
    )
    yield from pa.table(
        {
            "size": sizes,
            "weight": weights["weight"],
            "start": bounds[:-1],
            "lowest": bounds[np.searchsorted(sizes, min_match_sizes)] // capacity,
            "highest": (
                bounds[np.searchsorted(min_match_sizes, sizes, side="right")] - 1
            )
            // capacity,
        }
    ).to_batches()


def _find_similarity_edges(tile: pa.Table, similarity: float) -> pa.RecordBatch:
    """Return edges connecting texts on ``side`` 1 to similar texts of equal or shorter length on ``side`` 0."""
    tile = tile.sort_by([("side", "ascending"), ("size", "ascending")])
    texts = tile["text"].to_pylist()
    labels = tile["node"].to_numpy().copy()
    edges = []
    split = np.searchsorted(tile["side"].to_numpy(), 1)
    unlinked_pairs = (
        (split + i, j)
        for i, candidate_indices in candidates(texts[split:], texts[:split], similarity)
        for j in candidate_indices[
            labels[candidate_indices] != labels[split + i]
        ].tolist()
    )
    while pairs := list(itertools.islice(unlinked_pairs, _BATCH_PAIRS)):
        longer, shorter = ([texts[index] for index in side] for side in zip(*pairs))
        for left, right in itertools.compress(
            pairs, may_be_similar(longer, shorter, similarity)
        ):
            if labels[left] != labels[right] and is_similar(
                texts[left], texts[right], similarity
            ):
                edges.append((labels[left], labels[right]))
                labels[labels == labels[left]] = labels[right]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _node_hash_bucket(seed: int, choices: Column | int) -> Column:
    """Hash ``node`` into a bucket in the range ``[0, choices)``."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(choices))


def _find_skewed_groups(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Return the groups estimated to need multiple ``slices``. The estimate only affects partitioning."""
    bytes_per_sample = max(capacity // _PROBES_PER_SLICE, 1)
    num_slices = F.ceil(F.sum(F.greatest(weight, F.lit(bytes_per_sample))) / capacity)
    return (
        members.filter(_node_hash_bucket(0, bytes_per_sample) < weight)
        .groupBy("group")
        .agg(num_slices.alias("slices"))
        .filter("slices > 1")
    )


def _build_slice_pair_tiles(
    skewed_members_df: DataFrame,
    weight: Column,
    capacity: int,
    materialize: Materializer,
) -> DataFrame:
    """Build a ``tile`` for each pair of a group's slices where at least one is outside its largest component."""
    component_weights_df = skewed_members_df.groupBy("group", "component").agg(
        F.sum(weight).alias("mass")
    )
    layouts_df = component_weights_df.groupBy("group").agg(
        F.max(F.struct("mass", "component"))["component"].alias("largest"),
        F.ceil(F.max("mass") / capacity).alias("main_slices"),
        F.ceil((F.sum("mass") - F.max("mass")) / capacity).alias("stray_slices"),
    )
    num_residual_slices = F.col("stray_slices")
    num_main_slices = F.col("main_slices")
    is_residual = F.col("component") != F.col("largest")
    slice_id = F.when(is_residual, _node_hash_bucket(1, num_residual_slices)).otherwise(
        num_residual_slices + _node_hash_bucket(1, num_main_slices)
    )
    partner_slices = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_residual, num_residual_slices + num_main_slices).otherwise(
                num_residual_slices
            )
            - 1,
        ),
        slice_id,
    )
    annotated_df = attach(
        skewed_members_df,
        F.col("group"),
        materialize(layouts_df.filter(num_residual_slices > 0)),
        "inner",
        salt_by="node",
    )
    return annotated_df.withColumn("partner", F.explode(partner_slices)).withColumn(
        "tile",
        F.xxhash64(
            "group", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
        ),
    )


def _link_tiles(members: DataFrame, matcher: Matcher, size_ratio: float) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(tiles, matcher, size_ratio)
            for tiles in _rebatch_by_tile(batches)
        )

    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "source bigint, target bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``tile`` so that no tile is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or buffered and buffered[-1]["tile"][0].as_py() != tiles[-1]:
            yield pa.Table.from_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_spanning_edges(
    members: pa.Table, matcher: Matcher, size_ratio: float
) -> pa.RecordBatch:
    """Return spanning edges for the matches by sorting each tile by size and comparing rows at increasing offsets."""
    bounds = W.run_offsets(members["tile"].to_numpy())
    tiles = W.offsets_to_group_ids(bounds)
    sizes = members["size"].to_numpy()
    non_singleton_rows = np.flatnonzero(np.diff(bounds)[tiles] > 1)
    order = non_singleton_rows[
        np.lexsort((sizes[non_singleton_rows], tiles[non_singleton_rows]))
    ]
    members = members.take(order)
    tiles = tiles[order]
    sizes = sizes[order]
    max_match_sizes = np.minimum(np.ceil(sizes / size_ratio), 2**32 - 1).astype(
        np.int64
    )
    window_sizes = np.searchsorted(
        tiles << 32 | sizes, tiles << 32 | max_match_sizes, side="right"
    ) - np.arange(len(order))

    nodes, labels = np.unique(members["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(order))
    is_match = matcher(members)
    for offset in itertools.count(1):
        rows = rows[window_sizes[rows] > offset]
        if not len(rows):
            break
        unlinked_rows = rows[labels[rows] != labels[rows + offset]]
        matched_rows = unlinked_rows[is_match(unlinked_rows, unlinked_rows + offset)]
        if len(matched_rows):
            roots = _union_sets(
                roots, labels[matched_rows], labels[matched_rows + offset]
            )
            labels = roots[labels]
            active_tiles = tiles[1:][
                (labels[1:] != labels[:-1]) & (tiles[1:] == tiles[:-1])
            ]
            rows = rows[np.isin(tiles[rows], active_tiles, kind="table")]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
    )


def _find_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Compute connected components in one task if the edges fit, otherwise by distributed graph contraction."""
    max_rows = ROWS_PER_TASK.of(edges_df.sparkSession)
    if edges_df.count() > max_rows:
        edges_df = materialize(edges_df.distinct())
        if edges_df.count() > max_rows:
            graph_df = edges_df.withColumns(
                {"graph": F.lit(0).cast("bigint"), "locality": F.col("target")}
            )
            return materialize(
                connected_components(graph_df).select("node", "component")
            )
    return materialize(
        edges_df.coalesce(1).mapInArrow(_label_nodes, "node bigint, component bigint")
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = _union_sets(np.arange(len(nodes)), *node_indices.reshape(endpoints.shape))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _union_sets(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each element's root, the smallest member of its set."""
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def all_of(*predicates: PairPredicate) -> PairPredicate:
    """Combine matcher predicates with AND, evaluating each only on the pairs that passed the previous ones."""

    def matches_all(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        remaining = np.arange(len(left))
        for predicate in predicates:
            remaining = remaining[
                np.asarray(predicate(left[remaining], right[remaining]), np.bool_)
            ]
        return W.ngram_coverage_mask(remaining, 1, len(left))

    return matches_all


def make_pairwise_xor(
    members: pa.Table, columns: list[str]
) -> Callable[[np.ndarray, np.ndarray], list[np.ndarray]]:
    """Return a matcher helper that XORs pairs of rows in each of the given bigint columns."""
    values = [members[name].to_numpy().view(np.uint64) for name in columns]
    return lambda left, right: [column[left] ^ column[right] for column in values]
