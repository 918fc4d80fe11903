"""Near-duplicate detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each text is represented as a sequence of shingles, labelled with their occurrence index. A sketch
holds the few labelled shingles with the lowest hash values, in text order, so it is sensitive to
both the frequency and the order of passages. Texts that share a sketch become candidate pairs,
which are verified with a banded alignment of their shingles.

For most of the corpus, only the sketches and a 32-byte signature are shuffled. Full text is
shuffled only for candidates, once per group of exact duplicates.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm import words as W
from docklens.llm.alignment import max_edit_distance, is_within_edit_distance
from docklens.llm.frames import (
    add_arrow_columns,
    attach,
    document_key,
    scratch_tables,
    store,
    text_or_empty,
)
from docklens.llm.linking import (
    PairPredicate,
    all_of,
    make_pairwise_xor,
    link_within_groups,
)
from docklens.operators.lookup import join_lookup

# The signature packs two bits from each of 128 standard MinHash values: all first bits, then all second bits.
_SIGNATURE_COLUMNS = [f"signature_{i}" for i in range(4)]
_NUM_SIGNATURE_HASHES = 128
_CONSUMED_MASK = np.uint64(0xFFFFFFFF << 32)


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts whose shingle sequences have an edit similarity of at least ``similarity``.

    Each text gets ``sketches`` sketches of ``sketch_shingles`` shingles each. With the defaults, the
    false negative rate is about 1e-3 at the threshold and 1e-8 at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    sketch_shingles: int = 4

    def sketch_batch(self, texts: pa.Array) -> tuple:
        """Return each text's node id (shared by exact duplicates), shingle count, sketches and signature."""
        shingles = _Shingles(texts, self.shingle_words)
        starts = shingles.bounds[:-1]
        # A sort key holds the shingle's hash in its high 32 bits and its position in the low 32 bits.
        high_bits = shingles.labelled & _CONSUMED_MASK
        positions = np.arange(len(shingles.labelled), dtype=np.uint64)
        sampled_positions = np.empty(
            (len(texts), self.sketches, self.sketch_shingles), np.int64
        )
        for sketch_idx, multiplier in enumerate(W.hash_multipliers(self.sketches)):
            sort_keys = high_bits * multiplier
            sort_keys |= positions
            for rank in range(self.sketch_shingles):
                sampled_positions[:, sketch_idx, rank] = min_positions = (
                    np.minimum.reduceat(sort_keys, starts) & ~_CONSUMED_MASK
                )
                sort_keys[min_positions] |= _CONSUMED_MASK
        ordered_shingles = shingles.labelled[np.sort(sampled_positions).ravel()]
        sketches = W.hash_sequences(
            ordered_shingles,
            np.arange(0, sampled_positions.size + 1, self.sketch_shingles),
        )
        return (
            W.hash_sequences(shingles.plain, shingles.bounds).view(np.int64),
            np.diff(shingles.bounds),
            W.to_list_array(
                sketches.view(np.int64),
                np.arange(len(sketches)) // self.sketches,
                len(texts),
            ),
            *_compute_signatures(shingles),
        )

    def plausible(self, members: pa.Table) -> PairPredicate:
        """Build a prefilter that compares signatures.

        It rejects pairs whose distance is over four standard errors above that expected at the threshold.
        """
        xor_signatures = make_pairwise_xor(members, _SIGNATURE_COLUMNS)
        mismatch_prob = 0.75 * (1 - self.similarity / (2 - self.similarity))
        max_mismatches = _NUM_SIGNATURE_HASHES * mismatch_prob + 4 * math.sqrt(
            _NUM_SIGNATURE_HASHES * mismatch_prob * (1 - mismatch_prob)
        )

        def has_similar_signature(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            xor_0, xor_1, xor_2, xor_3 = xor_signatures(left, right)
            return np.bitwise_count(xor_0 | xor_2) + np.bitwise_count(
                xor_1 | xor_3
            ) <= int(max_mismatches)

        return has_similar_signature

    def verified(self, members: pa.Table) -> PairPredicate:
        """Build a predicate that checks the edit distance of pairs that pass the prefilter and share a sketch.

        Pairs with too few shingles in common to reach the threshold are rejected without an alignment.
        """
        sketches = (
            members["sketches"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.sketches)
        )
        shingles = _Shingles(members["text"].combine_chunks(), self.shingle_words)
        row_slices = list(
            map(slice, shingles.bounds.tolist(), shingles.bounds[1:].tolist())
        )
        get_shingle_set = functools.cache(
            lambda row: frozenset(shingles.labelled[row_slices[row]].tolist())
        )

        def is_near_duplicate(left_row: int, right_row: int) -> bool:
            max_length = max(
                len(get_shingle_set(left_row)), len(get_shingle_set(right_row))
            )
            max_edits = max_edit_distance(max_length, self.similarity)
            if (
                len(get_shingle_set(left_row) & get_shingle_set(right_row))
                < max_length - max_edits
            ):
                return False
            return is_within_edit_distance(
                shingles.plain[row_slices[left_row]].tolist(),
                shingles.plain[row_slices[right_row]].tolist(),
                max_edits,
            )

        return all_of(
            self.plausible(members),
            lambda left, right: (sketches[left] == sketches[right]).any(axis=1),
            lambda left, right: list(
                map(is_near_duplicate, left.tolist(), right.tolist())
            ),
        )


def find_duplicate_clusters(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``documents``.

    A cluster is a connected component of matching documents, and ``class_id`` is its smallest
    ``doc_id``. Exactly one row per cluster is ``kept``: the one with that id, with ties broken by
    text hash. Null ids sort last.

    Texts are compared in full, ignoring case and ASCII punctuation. A text shorter than one shingle
    counts as a single shingle. A text with no words matches only its exact duplicates, so null and
    empty texts form one cluster. Identical rows are treated like any other duplicates.
    """
    return _assign_clusters(documents, minhash).select(
        "document.doc_id",
        F.col("keeper.document.doc_id").alias("class_id"),
        "class_size",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the row that ``find_duplicate_clusters`` keeps from each cluster, with all its columns."""
    duplicates = _assign_clusters(documents, minhash).filter("not kept")
    duplicates = store(
        duplicates.select(
            "document", F.expr("document = keeper.document").alias("is_repeat")
        ).distinct()
    )
    packed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    flagged = attach(packed, F.col("document"), duplicates)
    deduplicated = flagged.filter("is_repeat is null")
    if not duplicates.filter("is_repeat").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_repeat").dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _assign_clusters(documents: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each row's ``document`` key, cluster representative (``keeper``), ``class_size`` and ``kept`` flag."""
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    sketch_schema = "node bigint, size int, sketches array<bigint>, " + ", ".join(
        f"{name} bigint" for name in _SIGNATURE_COLUMNS
    )
    with scratch_tables(documents.sparkSession) as materialize:
        sketched = add_arrow_columns(
            texts, minhash.sketch_batch, sketch_schema, "text"
        ).drop("text")
        rows = materialize(sketched.withColumn("row", F.monotonically_increasing_id()))
        first_row = F.min(
            F.struct("document", "row", "size", "sketches", *_SIGNATURE_COLUMNS)
        ).alias("first")
        nodes = materialize(
            rows.groupBy("node")
            .agg(first_row, F.count("*").alias("rows"))
            .select("node", "rows", "first.*")
        )

        buckets = nodes.select(
            F.explode(F.array_distinct("sketches")).alias("group"),
            "node",
            "size",
            *_SIGNATURE_COLUMNS,
        )
        candidate_components = link_within_groups(
            buckets, minhash.plausible, minhash.similarity, materialize
        )
        candidate_nodes = attach(
            nodes, F.col("node"), candidate_components, "inner"
        ).select(
            "document",
            F.col("component").alias("group"),
            "node",
            "size",
            "sketches",
            *_SIGNATURE_COLUMNS,
        )
        candidates = attach(
            texts, F.col("document"), materialize(candidate_nodes), "inner"
        ).dropDuplicates(["node"])
        verified_components = link_within_groups(
            materialize(candidates.drop("document")),
            minhash.verified,
            minhash.similarity,
            materialize,
        )

        component = F.coalesce("component", "node").alias("component")
        clustered_nodes = attach(nodes, F.col("node"), verified_components).select(
            "node", "rows", "document", "row", component
        )
        clusters = clustered_nodes.groupBy("component").agg(
            F.min(F.struct("document", "row")).alias("keeper"),
            F.sum("rows").alias("class_size"),
        )
        has_duplicates = F.col("class_size") > 1
        members = join_lookup(
            clustered_nodes.select("node", "component"),
            clusters.filter(has_duplicates),
            "component",
            "node",
        )
        clustered_rows = join_lookup(
            rows, members.filter(has_duplicates).drop("component"), "node", "row"
        )
        representative = F.coalesce("keeper", F.struct("document", "row"))
        return store(
            clustered_rows.select(
                "document",
                representative.alias("keeper"),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                (representative["row"] == F.col("row")).alias("kept"),
            )
        )


class _Shingles:
    """Shingle hashes for a batch, in text order. Every text has at least one shingle.

    ``plain`` holds the raw hashes, and ``labelled`` holds them salted with their occurrence index.
    """

    def __init__(self, batch: pa.Array, length: int) -> None:
        texts = W.TextBatch(pc.utf8_lower(batch))
        words = texts.words(W.ALPHANUMERIC)
        word_hashes = words.hashes()
        word_counts = np.diff(words.bounds)
        self.bounds = W.sizes_to_offsets(np.maximum(word_counts - length + 1, 1))
        text_ids = W.offsets_to_group_ids(self.bounds)

        self.plain = np.empty(len(text_ids), np.uint64)
        self.plain[(word_counts >= length)[text_ids]] = W.hash_ngrams(
            word_hashes, W.ngram_starts(words.bounds, length)[1], length
        )
        short_ids = np.flatnonzero(word_counts < length)
        wordless_ids = np.flatnonzero(word_counts == 0)
        short_text_hashes = word_hashes[np.repeat(word_counts < length, word_counts)]
        self.plain[self.bounds[short_ids]] = W.hash_sequences(
            short_text_hashes, W.sizes_to_offsets(word_counts[short_ids])
        )
        self.plain[self.bounds[wordless_ids]] = texts.whole(wordless_ids).hashes()
        self.labelled = W.salt_hashes(
            self.plain, W.count_prior_occurrences(W.salt_hashes(self.plain, text_ids))
        )


def _compute_signatures(shingles: _Shingles) -> np.ndarray:
    hashes = shingles.labelled.astype(np.uint32)
    multipliers = W.hash_multipliers(_NUM_SIGNATURE_HASHES).astype(np.uint32)
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, shingles.bounds[:-1])
            for multiplier in multipliers
        ]
    )
    mixed_hashes = W.mix64(min_hashes.astype(np.uint64))
    return (
        np.packbits(np.hstack([mixed_hashes & 1, mixed_hashes & 2]) > 0, axis=1)
        .view(np.int64)
        .T.copy()
    )
