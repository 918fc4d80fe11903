"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern search.

The patterns are sliding windows of words (n-grams) from the benchmark items. A shift table maps the
block of words at a cursor to how far the cursor can advance without passing the end of any window.
When the shift is zero, the block's hash selects a bucket of windows, which is filtered by prefix
hash. The remaining candidates are verified against the document byte by byte.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docklens.llm import words as W
from docklens.llm.frames import (
    add_arrow_columns,
    attach,
    document_key,
    store,
    text_or_empty,
    unique_column_name,
)
from docklens.runtime import new_workspace

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES_PER_PASS = 4 << 20

_BLOCK_WORDS = 3
# The search is vectorized over many cursors per batch, each scanning a lane of this many words.
_LANE_WORDS = 128
_MATCH_COLUMNS = ("hit_words", "item_ids")

# A task's last shard is rarely full but still costs a scan, so build several shards per task.
_SHARDS_PER_TASK = 8
# Shard storage format: the item ids, the item words, and each table's arrays serialized as bytes.
_ARRAY_DTYPES = {
    "shifts": "u1",
    "keys": "<u8",
    "firsts": "<i8",
    "item_bounds": "<i8",
    "items": "<i4",
}
_SHARD_SCHEMA = pa.schema(
    {
        "names": pa.list_(pa.string()),
        "data": pa.binary(),
        **dict.fromkeys(("starts", "ends", "bounds"), pa.list_(pa.int64())),
        "tables": pa.list_(
            pa.struct(
                {"length": pa.int32(), **dict.fromkeys(_ARRAY_DTYPES, pa.binary())}
            )
        ),
    }
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = MAX_BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each row of ``documents``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every run of
    ``window`` consecutive words in an item is a search window; a shorter item is a single window.
    ``hit_words`` holds the zero-based positions of the words covered by a matching window.
    ``item_ids`` holds the ids of the matching items, as sorted strings.

    Executors build the search tables and write them to the shared workspace. Each scan task loads
    one shard, built from at most ``pass_bytes`` of items or from a single larger item. A benchmark within
    that limit needs one scan and no shuffle; a larger one needs a scan per shard and gives the same result.

    Null and empty texts have no words and never match. Texts are never truncated.
    Duplicate documents each keep their row, while item ids are deduplicated. An item
    with a null id contributes to ``hit_words`` but is omitted from ``item_ids``.
    """
    keyed_df = documents.select(document_key().alias("document"), "text")
    *prior_paths, last_path = _write_benchmark_shards(benchmark, window, pass_bytes)
    match_dfs = (
        _search_shard(keyed_df, path).where(F.size("hit_words") > 0)
        for path in prior_paths
    )
    prior_match_dfs = [
        store(df.select("document", *_MATCH_COLUMNS)) for df in match_dfs
    ]
    result_df = _search_shard(documents, last_path)
    return (
        _merge_matches(result_df, functools.reduce(DataFrame.union, prior_match_dfs))
        if prior_match_dfs
        else result_df
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the remaining rows unchanged."""
    packed_df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_benchmark_passages(packed_df, benchmark, window)
        .where(F.size("hit_words") == 0)
        .select("row.*")
    )


def _write_benchmark_shards(
    benchmark: DataFrame, window: int, max_bytes: int
) -> list[str]:
    """Write one Parquet file per shard and return the paths. An empty benchmark produces one file with no rows."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard(items, window)
            for items in _split_into_shards(batches, max_bytes)
        )

    item_id = F.col("item_id").cast("string")
    item_bytes = F.octet_length(F.concat_ws(" ", item_id, text_or_empty())) + 1
    items_df = benchmark.select(
        item_id, text_or_empty().alias("text"), item_bytes.alias("size")
    )
    num_partitions = (items_df.agg(F.sum("size")).first()[0] or 0) // max(
        _SHARDS_PER_TASK * max_bytes, 1
    ) + 1
    shards_df = (
        items_df.repartition(num_partitions)
        if num_partitions > 1
        else items_df.coalesce(1)
    ).mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
    output_dir = new_workspace(benchmark.sparkSession, "benchmark")
    shards_df.write.option("maxRecordsPerFile", 1).parquet(output_dir)
    return sorted(
        benchmark.sparkSession.read.schema(shards_df.schema)
        .parquet(output_dir)
        .inputFiles()
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield lists of items totaling at most ``max_bytes``. An oversized item gets its own list."""
    items, total_bytes = [], 0
    for batch in batches:
        for item_id, text, item_bytes in zip(*batch.to_pydict().values()):
            if items and total_bytes + item_bytes > max_bytes:
                yield items
                items, total_bytes = [], 0
            items.append((item_id, text))
            total_bytes += item_bytes
    if items:
        yield items


def _merge_matches(result_df: DataFrame, prior_matches_df: DataFrame) -> DataFrame:
    prior_col = unique_column_name(result_df, "before")
    matches_agg = F.struct(
        *(F.flatten(F.collect_set(name)).alias(name) for name in _MATCH_COLUMNS)
    )
    joined_df = attach(
        result_df,
        document_key(),
        store(prior_matches_df.groupBy("document").agg(matches_agg.alias(prior_col))),
    )
    merged_cols = {
        name: F.coalesce(F.sort_array(F.array_union(name, f"{prior_col}.{name}")), name)
        for name in _MATCH_COLUMNS
    }
    return joined_df.withColumns(merged_cols).drop(prior_col)


def _build_shard(items: list[tuple[str | None, str]], window: int) -> pa.RecordBatch:
    item_ids = sorted({item_id for item_id, _ in items if item_id is not None})
    index_by_id = {item_id: i for i, item_id in enumerate(item_ids)}
    id_indices = np.array(
        [index_by_id.get(item_id, -1) for item_id, _ in items], np.int32
    )
    words = _words(pa.array([text for _, text in items], pa.string()))
    hashes = words.hashes()
    window_lengths = np.minimum(np.diff(words.bounds), window)

    # Build one table per window length so that short items don't reduce the shifts for longer ones.
    tables = []
    for length in np.unique(window_lengths[window_lengths > 0]).tolist():
        item_indices, starts = W.ngram_starts(words.bounds, length)
        length_mask = window_lengths[item_indices] == length
        table = _WindowTable.build(
            hashes, starts[length_mask], id_indices[item_indices[length_mask]], length
        )
        arrays = {
            name: getattr(table, name).astype(dtype).tobytes()
            for name, dtype in _ARRAY_DTYPES.items()
        }
        tables.append({"length": length, **arrays})
    return pa.RecordBatch.from_pylist(
        [{"names": item_ids, **vars(words), "tables": tables}], _SHARD_SCHEMA
    )


def _load_shard(shard_table: pa.Table) -> tuple[list[_WindowTable], W.Spans, pa.Array]:
    shard = shard_table if len(shard_table) else _build_shard([], WINDOW_WORDS)
    tables = [
        _WindowTable(
            table["length"],
            **{
                name: np.frombuffer(table[name], dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            },
        )
        for table in shard["tables"][0].as_py()
    ]
    spans = (shard[name][0].values.to_numpy() for name in ("starts", "ends", "bounds"))
    return tables, W.Spans(shard["data"][0].as_py(), *spans), shard["names"][0].values


def _make_shard_reader(spark: SparkSession, path: str) -> Callable[[], pa.Table]:
    """Return a shard reader for tasks. If PyArrow can't open the path, read it with Spark and ship it in the closure."""
    try:
        pq.read_metadata(path)
    except (OSError, pa.ArrowException):
        shard_table = spark.read.parquet(path).toArrow()
        return lambda: shard_table
    return lambda: pq.ParquetFile(path).read(use_threads=False)


def _search_shard(documents: DataFrame, path: str) -> DataFrame:
    read_shard = _make_shard_reader(documents.sparkSession, path)
    cached_shard = []

    def search_texts(texts: pa.Array) -> tuple:
        if not cached_shard:
            cached_shard.extend(_load_shard(read_shard()))
        return _search_batch(*cached_shard, texts)

    return add_arrow_columns(
        documents,
        search_texts,
        "n_words bigint, hit_words array<int>, item_ids array<string>",
        text_or_empty(),
    )


def _words(texts: pa.Array) -> W.Spans:
    return W.TextBatch(pc.ascii_lower(texts)).words(W.ALPHANUMERIC)


def _search_batch(
    tables: list[_WindowTable], item_words: W.Spans, item_ids: pa.Array, texts: pa.Array
) -> tuple:
    words = _words(texts)
    hashes = words.hashes()
    word_to_text = words.owners()
    is_hit = np.zeros(len(hashes), np.bool_)
    matches = [np.empty((2, 0), np.int64)]
    for table in tables:
        starts, window_indices = table.candidates(hashes)
        is_match = word_to_text[starts] == word_to_text[starts + table.length - 1]
        for offset in range(table.length):
            is_match &= words.equal(
                starts + offset, item_words, table.firsts[window_indices] + offset
            )
        is_hit |= W.ngram_coverage_mask(starts[is_match], table.length, len(hashes))
        matches.append(
            table.items_seen(word_to_text[starts[is_match]], window_indices[is_match])
        )

    hits = np.flatnonzero(is_hit)
    text_indices, id_indices = np.unique(np.hstack(matches), axis=1)
    return (
        np.diff(words.bounds),
        W.to_list_array(
            hits - words.bounds[word_to_text[hits]], word_to_text[hits], len(texts)
        ),
        W.to_list_array(
            item_ids.take(id_indices[id_indices >= 0]),
            text_indices[id_indices >= 0],
            len(texts),
        ),
    )


@dataclass(frozen=True)
class _WindowTable:
    """A Wu-Manber index of the distinct windows of one length, sorted by ``keys`` (suffix hash, then prefix hash)."""

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> _WindowTable:
        """Build the table for the windows that begin at word positions ``starts`` and belong to ``items``."""
        block_size = min(_BLOCK_WORDS, length)
        shifts = np.full(
            1 << max(16, (8 * len(starts)).bit_length()),
            min(length - block_size + 1, 255),
            np.uint8,
        )
        # Later blocks overwrite earlier ones, so each slot ends up with its minimum shift, which is always safe.
        for offset in range(length - block_size + 1):
            slots = W.hash_ngrams(hashes, starts + offset, block_size) & (
                len(shifts) - 1
            )
            shifts[slots] = min(length - block_size - offset, 255)

        keys = _bucket_keys(hashes, starts, length)
        window_hashes = W.hash_ngrams(hashes, starts, length)
        order = np.lexsort((window_hashes, keys))
        item_bounds = W.run_offsets(window_hashes[order])
        distinct_indices = order[item_bounds[:-1]]
        return cls(
            length,
            shifts,
            keys[distinct_indices],
            starts[distinct_indices],
            item_bounds,
            items[order],
        )

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate matches as parallel arrays of starting word positions and window indices."""
        block_size = min(_BLOCK_WORDS, self.length)
        num_positions = len(hashes) - self.length + 1
        cursors = np.arange(0, num_positions, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, num_positions)
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            suffix_hashes = W.hash_ngrams(
                hashes, cursors + self.length - block_size, block_size
            )
            shifts = self.shifts[suffix_hashes & (len(self.shifts) - 1)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )

        starts = np.concatenate(zero_shift_positions)
        keys = _bucket_keys(hashes, starts, self.length)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, side="right")
        start_indices, offsets = W.ragged_indices(W.sizes_to_offsets(high - low))
        return starts[start_indices], low[start_indices] + offsets

    def items_seen(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> np.ndarray:
        """Expand (text, window) matches into (text, item) index pairs, returned as a two-row array."""
        text_indices, window_indices = np.divmod(
            np.unique(text_indices * len(self.keys) + window_indices), len(self.keys)
        )
        match_indices, offsets = W.ragged_indices(
            W.sizes_to_offsets(
                self.item_bounds[window_indices + 1] - self.item_bounds[window_indices]
            )
        )
        return np.stack(
            [
                text_indices[match_indices],
                self.items[self.item_bounds[window_indices[match_indices]] + offsets],
            ]
        )


def _bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = min(_BLOCK_WORDS, length)
    return (
        W.hash_ngrams(hashes, starts + length - block_size, block_size) << 32
        | W.hash_ngrams(hashes, starts, block_size) >> 32
    )
