"""Remove exact and near-duplicate lines across a corpus.

Lines are linked by edit similarity alone, and one occurrence per connected component is kept. The
first pass clusters very similar lines in linear time. The second finds all remaining links by
aligning every pair that ``edit_candidates`` cannot rule out.

The first pass computes a 384-bit SimHash of each normalized line and buckets it by each of its 12
blocks. By the pigeonhole principle, fingerprints that differ in fewer than 12 bits share a bucket.

Each block is computed from its own sample of the vocabulary, and the sampling rate is halved as long
as enough of the line's words remain. Changing a few words therefore leaves some blocks unchanged, so
near duplicates still collide with 32-bit blocks, which are wide enough to keep buckets small across
billions of lines. If a line is too short to subsample, every fourth word is skipped instead,
starting at a block-specific offset.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm import words as W
from docklens.llm.alignment import is_similar
from docklens.llm.frames import (
    Materializer,
    add_arrow_columns,
    attach,
    document_key,
    scratch_tables,
    store,
    text_or_empty,
    unique_column_name,
)
from docklens.llm.linking import (
    PairPredicate,
    all_of,
    make_pairwise_xor,
    link_similar_texts,
    link_within_groups,
)
from docklens.runtime import configured

MIN_SIMILARITY = 0.8

# Intermediate tables hold a copy of every distinct line, which the default codec compresses poorly.
_INTERMEDIATE_CODEC_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Each fingerprint column holds two blocks. The first two columns are shuffled to the buckets as a
# prefilter that rejects a pair if more than a quarter of those bits differ.
_FINGERPRINT_COLUMNS = [f"simhash_{part}" for part in range(6)]
_NUM_BLOCKS = 2 * len(_FINGERPRINT_COLUMNS)
_LEADING = _FINGERPRINT_COLUMNS[:2]
_MOST_DIFFERING_BITS = 32
# Minimum number of a line's words that must remain in a block's sample at each subsampling level.
_MIN_WORDS_PER_BLOCK = np.array([4, 5, 5, 5, 5])
# Short-line fallback: the stride for skipping words, a mask of every fourth block, and the minimum words remaining.
_TURNS = 4
_EVERY_FOURTH_BLOCK = 0x111
_FEWEST_LEFT = 3

# Matches scripts written without spaces (one token per character) and non-ASCII punctuation.
_TOKEN_BOUNDARY_PATTERN = r"([\x{e00}-\x{e7f}\x{3040}-\x{9fff}])|[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{ff01}-\x{ff0f}]"
_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_STARTS_WORD_CHARACTER = W.byte_class(rb"[0-9a-z\xc0-\xff]")

_LOW_32_MASK = 0xFFFFFFFF
_HALF_MASKS = np.array([0, _LOW_32_MASK, _LOW_32_MASK << 32, (1 << 64) - 1], np.uint64)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)


def dedup_lines(documents: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and list their line numbers in ``removed_lines``.

    Lines are split on line feeds and numbered from 0. They are compared after lowercasing, stripping
    punctuation and collapsing whitespace, and linked if their edit similarity is at least
    ``similarity``. The search is exhaustive, so it takes quadratic time in the number of distinct
    lines. The first occurrence in each connected component is kept, ordered by ``doc_id`` (nulls
    last), then text hash, then line number.

    Lines without a letter or digit are always kept, and lines are never truncated for comparison.
    Null and empty texts are returned unchanged. Rows with the same id and text are treated as one
    document and get the same result.
    """
    texts_df = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    with configured(documents.sparkSession, _INTERMEDIATE_CODEC_CONF), scratch_tables(
        documents.sparkSession
    ) as materialize:
        lines_df = materialize(_fingerprint_lines(texts_df))
        first_occurrence = F.min(
            F.struct("document", "line_no", "size", *_FINGERPRINT_COLUMNS)
        ).alias("first")
        nodes_df = materialize(
            lines_df.groupBy("node").agg(first_occurrence).select("node", "first.*")
        )

        position_cols = ["document", "line_no"]
        clustered_df = attach(
            nodes_df,
            F.col("node"),
            _cluster_similar_lines(
                _deduplicate_documents(texts_df, materialize),
                nodes_df,
                similarity,
                materialize,
            ),
        )
        representatives_df = (
            clustered_df.filter("component is not null")
            .groupBy("component")
            .agg(F.min(F.struct(*position_cols)).alias("first"))
        )
        retained_df = (
            clustered_df.filter("component is null")
            .select(*position_cols)
            .union(representatives_df.select("first.*"))
        )
        removed_df = _flatten_line_positions(lines_df).join(
            _flatten_line_positions(retained_df), ["place", "line_no"], "left_anti"
        )
        removed_df = store(
            removed_df.groupBy("document").agg(
                F.collect_set("line_no").alias("removed_lines")
            )
        )
    return _remove_lines(attach(documents, document_key(), removed_df))


def drop_duplicate_lines(
    documents: DataFrame, similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Apply ``dedup_lines`` to ``text`` and drop documents that are left blank by removing lines."""
    packed_df = documents.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped_df = dedup_lines(packed_df, similarity).filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _flatten_line_positions(lines_df: DataFrame) -> DataFrame:
    """Hash each line's position into the join key ``place``, which partitions and sorts better than the document key."""
    return lines_df.select(
        F.xxhash64("document", "line_no").alias("place"), "line_no", "document"
    )


def _fingerprint_lines(texts_df: DataFrame) -> DataFrame:
    fields = ", ".join(
        [
            "line_no int",
            "node bigint",
            "size int",
            *(f"{name} bigint" for name in _FINGERPRINT_COLUMNS),
        ]
    )
    fingerprinted_df = add_arrow_columns(
        texts_df, _fingerprint_batch, f"lines array<struct<{fields}>>", "text"
    )
    return fingerprinted_df.select("document", F.inline("lines"))


def _deduplicate_documents(texts_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per ``document``, shuffling only the texts of duplicated documents."""
    duplicate_counts_df = materialize(
        texts_df.groupBy("document").count().filter("count > 1")
    )
    if duplicate_counts_df.isEmpty():
        return texts_df
    counted_df = attach(texts_df, F.col("document"), duplicate_counts_df)
    unique_df, duplicates_df = (
        counted_df.filter(f"count {condition}").drop("count")
        for condition in ("is null", "is not null")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["document"]))


def _cluster_similar_lines(
    texts_df: DataFrame,
    nodes_df: DataFrame,
    similarity: float,
    materialize: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct line that has a near duplicate."""
    known_components_df = _cluster_by_fingerprint(
        texts_df, nodes_df, similarity, materialize
    )
    lines_df = _join_line_texts(
        texts_df, nodes_df.select("document", "line_no", "node"), materialize
    )
    normalized_df = add_arrow_columns(
        lines_df, lambda batch: (_normalize_lines(batch),), "text string", "text"
    )
    return link_similar_texts(
        normalized_df, known_components_df, similarity, materialize
    )


def _cluster_by_fingerprint(
    texts_df: DataFrame,
    nodes_df: DataFrame,
    similarity: float,
    materialize: Materializer,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct line with a near duplicate among its SimHash candidates."""
    halves = [
        half
        for name in _FINGERPRINT_COLUMNS
        for half in (F.col(name), F.shiftright(name, 32))
    ]
    bucket_keys = [
        half.bitwiseAND(_LOW_32_MASK) + (block_index << 32)
        for block_index, half in enumerate(halves)
    ]
    buckets_df = nodes_df.select(
        F.stack(F.lit(_NUM_BLOCKS), *bucket_keys).alias("group"),
        "node",
        "size",
        *_LEADING,
    )
    candidate_clusters_df = link_within_groups(
        buckets_df, _make_fingerprint_predicate, similarity, materialize
    )

    candidates_df = attach(
        nodes_df, F.col("node"), candidate_clusters_df, "inner"
    ).withColumnRenamed("component", "group")
    matcher = functools.partial(_make_similarity_predicate, similarity)
    return link_within_groups(
        materialize(_join_line_texts(texts_df, candidates_df, materialize)),
        matcher,
        similarity,
        materialize,
    )


def _join_line_texts(
    texts_df: DataFrame, nodes_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Replace each node's ``document`` and ``line_no`` with the ``text`` of that line."""
    line_struct = F.struct(*nodes_df.drop("document").columns)
    lines_by_document_df = materialize(
        nodes_df.groupBy("document").agg(F.collect_list(line_struct).alias("wanted"))
    )
    return (
        attach(texts_df, F.col("document"), lines_by_document_df, "inner")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select(F.inline("wanted"), "lines")
        .withColumn("text", F.get("lines", "line_no"))
        .drop("lines", "line_no")
    )


def _remove_lines(documents: DataFrame) -> DataFrame:
    lines_col = unique_column_name(documents, "lines")
    new_text_col = unique_column_name(documents, "rest")
    is_changed = F.col("removed_lines").isNotNull()
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), "removed_lines"
    )
    rebuilt_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    # Wrapping the expression in explode ensures the text is rebuilt only once, even if a filter reads it.
    return (
        documents.withColumn(lines_col, F.when(is_changed, F.split("text", "\n")))
        .withColumn(
            new_text_col,
            F.explode(
                F.array(F.when(is_changed, rebuilt_text).otherwise(F.col("text")))
            ),
        )
        .withColumns(
            {
                "text": F.col(new_text_col),
                "removed_lines": F.sort_array(F.coalesce("removed_lines", F.array())),
            }
        )
        .drop(lines_col, new_text_col)
    )


def _preprocess_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _TOKEN_BOUNDARY_PATTERN, r" \1 "
    )


def _normalize_lines(lines: pa.Array) -> list[str]:
    return [
        " ".join(_WORD.findall(line)) for line in _preprocess_texts(lines).to_pylist()
    ]


def _fingerprint_batch(batch: pa.Array) -> tuple[pa.Array]:
    """Return the line number, normalized text hash and length, and SimHash of each line containing a word."""
    texts = W.TextBatch(_preprocess_texts(batch))
    words = texts.words(W.ALPHANUMERIC)
    lines = texts.lines()
    hashes = words.hashes()
    nonempty_lines, word_bounds = lines.holding(words)
    doc_indices = lines.owners()[nonempty_lines]
    char_counts = W.group_sums(
        texts.marks(_STARTS_WORD_CHARACTER),
        np.r_[lines.starts[nonempty_lines], len(texts.data)],
    )
    fields = {
        "line_no": (nonempty_lines - lines.bounds[doc_indices]).astype(np.int32),
        "node": W.hash_sequences(hashes, word_bounds).view(np.int64),
        "size": (char_counts + np.diff(word_bounds) - 1).astype(np.int32),
        **dict(
            zip(
                _FINGERPRINT_COLUMNS,
                _compute_simhashes(hashes, word_bounds),
                strict=True,
            )
        ),
    }
    return (
        W.to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)),
            doc_indices,
            len(batch),
        ),
    )


def _compute_simhashes(hashes: np.ndarray, word_bounds: np.ndarray) -> list[np.ndarray]:
    """Compute each line's SimHash by bitwise majority vote over the hashes of each block's distinct sampled words."""
    line_ids, positions = (
        indices.view(np.uint64) for indices in W.ragged_indices(word_bounds)
    )
    packed = np.sort((line_ids << 32 | hashes >> 32) << 2 | positions & _TURNS - 1)
    packed = packed[W.run_offsets(packed >> 2)[:-1]]
    word_hashes = W.mix64(packed >> 2 & _LOW_32_MASK)
    bounds = W.run_offsets(packed >> 34)
    block_masks, sample_sizes = _sample_block_words(
        word_hashes, packed.view(np.int64) & _TURNS - 1, bounds
    )

    parts = []
    for part, multiplier in enumerate(W.hash_multipliers(len(_FINGERPRINT_COLUMNS))):
        votes = word_hashes * multiplier
        votes ^= votes >> 32
        votes &= _HALF_MASKS[block_masks >> 2 * part & 3]
        bit_counts = _count_set_bits(votes, bounds).reshape(-1, 2, 32)
        parts.append(
            np.packbits(
                bit_counts > sample_sizes[:, 2 * part : 2 * part + 2, None] // 2
            ).view(np.int64)
        )
    return parts


def _sample_block_words(
    word_hashes: np.ndarray, stride_offsets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmask of the blocks that sample each word, and the sample size per line and block.

    A word's hash has one bit per subsampling level and block, which determines whether the word stays
    in the sample. Blocks that cannot be subsampled skip words by stride offset (position in the line
    modulo four) instead.
    """
    word_counts = np.diff(bounds)
    num_levels = len(_MIN_WORDS_PER_BLOCK)
    sampled_bits = word_hashes
    for _ in range(1, num_levels):
        sampled_bits = word_hashes & (
            sampled_bits << _NUM_BLOCKS | (1 << _NUM_BLOCKS) - 1
        )
    level_counts = _count_set_bits(sampled_bits, bounds)[
        :, : num_levels * _NUM_BLOCKS
    ].reshape(-1, num_levels, _NUM_BLOCKS)
    below_minimum = level_counts < _MIN_WORDS_PER_BLOCK[:, None]
    sample_sizes = np.where(
        below_minimum, word_counts[:, None, None].astype(np.int32), level_counts
    ).min(axis=1)

    skipped_levels = np.packbits(
        below_minimum.reshape(-1, num_levels * _NUM_BLOCKS), axis=1, bitorder="little"
    ).view(np.int64)
    level_masks = word_hashes.view(np.int64) | np.repeat(skipped_levels, word_counts)
    block_masks = functools.reduce(
        np.bitwise_and,
        (level_masks >> _NUM_BLOCKS * level for level in range(num_levels)),
    )

    skipped_counts = np.bincount(
        W.offsets_to_group_ids(bounds) * _TURNS + stride_offsets,
        minlength=len(word_counts) * _TURNS,
    ).reshape(-1, _TURNS)
    fallback_sizes = np.tile(
        word_counts[:, None] - skipped_counts, _NUM_BLOCKS // _TURNS
    ).astype(np.int32)
    use_fallback = below_minimum[:, 0] & (fallback_sizes >= _FEWEST_LEFT)
    block_masks &= ~(
        np.repeat(use_fallback @ (1 << np.arange(_NUM_BLOCKS)), word_counts)
        & _EVERY_FOURTH_BLOCK << stride_offsets
    )
    return block_masks, np.where(use_fallback, fallback_sizes, sample_sizes)


def _count_set_bits(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set bits at each of the 64 bit positions for each group of values.

    Each addition updates eight one-byte counters, so groups are summed in chunks of 255 to avoid overflow.
    """
    group_ids, chunk_indices = W.ragged_indices(
        W.sizes_to_offsets((np.diff(bounds) + 254) // 255)
    )
    starts = bounds[group_ids] + 255 * chunk_indices
    counts = np.empty((8 * len(starts), 8), np.uint8)
    for bit in range(8):
        counts[:, bit] = np.add.reduceat(values >> bit & _BYTE_LSB_MASK, starts).view(
            np.uint8
        )
    counts = counts.reshape(-1, 64)
    totals = counts[chunk_indices == 0].astype(np.int32)
    np.add.at(
        totals, group_ids[chunk_indices > 0], counts[chunk_indices > 0].astype(np.int32)
    )
    return totals


def _make_fingerprint_predicate(members: pa.Table) -> PairPredicate:
    pairwise_xor = make_pairwise_xor(members, _LEADING)
    return (
        lambda left, right: sum(map(np.bitwise_count, pairwise_xor(left, right)))
        <= _MOST_DIFFERING_BITS
    )


def _make_similarity_predicate(similarity: float, members: pa.Table) -> PairPredicate:
    blocks = np.column_stack([members[name] for name in _FINGERPRINT_COLUMNS]).view(
        np.int32
    )
    lines = _normalize_lines(members["text"])
    return all_of(
        _make_fingerprint_predicate(members),
        lambda left, right: (blocks[left] == blocks[right]).any(axis=1),
        lambda left, right: [
            is_similar(lines[i], lines[j], similarity) for i, j in zip(left, right)
        ],
    )
