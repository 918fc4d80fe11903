"""Quality filtering that keeps documents consisting mostly of content rather than boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate, based on the line's
features and the labels of adjacent lines. Documents are then filtered on the fraction of their
characters in content lines. Two fixed rules, on length and repetition, take precedence.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm import words as W
from docklens.llm.crf import LinearChainCRF, fit_crf
from docklens.llm.frames import add_arrow_columns, text_or_empty

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPETITION_WINDOW = 5
MIN_CONTENT_SHARE = 0.5

SAMPLE_DOCUMENTS = 4_000
SAMPLE_LINES = 20_000

FEATURES = (
    "bias",
    "words",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "words_ending_in_a_sign",
    "words_said_twice",
    "words_in_repeated_windows",
    "ends_a_sentence",
    "repeats_a_line",
)

# Labels are per document, so training sequences concatenate short runs of lines from different
# documents. This simulates the label transitions found in mixed documents.
_RUN_LINES, _CHAIN_LINES = 4, 32

_SYMBOL = W.byte_class(rb"[#*$%&|<>]")
_CAPITAL = W.byte_class(rb"[A-Z]")
_DIGIT = W.byte_class(rb"[0-9]")
_PUNCTUATION = W.byte_class(rb"[!-/:-@\[-`{-~]")
_SYMBOL_BYTES = W.byte_class(rb"[!#-&*+/<=>@\\^_{-~]")
_SENTENCE_END_BYTES = W.byte_class(rb"[.?!\"]")
_CHAR_START_BYTES = W.byte_class(rb"[^\x20\x09-\x0d\x80-\xbf]")

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    boilerplate_lines array<int>, content_share double
"""


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> LinearChainCRF:
    """Train a CRF to distinguish lines of documents with ``quality`` 0 from those with ``quality`` 1.

    Training uses at most ``sample_lines`` lines from at most ``sample_documents`` labelled documents,
    both sampled by hash. Null labels and ids with conflicting labels are ignored. Unless the sample
    contains both classes, the model labels every line as content.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            (F.max("quality") == 0).alias("is_bad"),
            (F.min("quality") == F.max("quality")).alias("agreed"),
        )
        .filter("agreed")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_documents)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    lines = add_arrow_columns(
        examples, _extract_line_features, "lines array<array<double>>", text_or_empty()
    ).select(
        F.xxhash64("doc_id", "text").alias("document"),
        "is_bad",
        F.posexplode("lines").alias("line_no", "features"),
    )
    run_hash = F.xxhash64("document", F.floor(F.col("line_no") / _RUN_LINES))
    sample = (
        lines.orderBy(run_hash, "line_no")
        .limit(sample_lines)
        .select("is_bad", "features")
        .collect()
    )

    is_bad = np.array([row.is_bad for row in sample], np.bool_)
    if is_bad.all() or not is_bad.any():
        return LinearChainCRF(np.zeros(len(FEATURES)), 0.0)
    shape = (-(-len(sample) // _CHAIN_LINES), _CHAIN_LINES)
    return fit_crf(
        np.resize([row.features for row in sample], (*shape, len(FEATURES))),
        np.resize(is_bad, shape),
    )


def assess_quality(
    documents: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to ``documents`` in a single scan, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds.

    - ``n_words``, ``word_chars``: number of words and of code points in those words
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once in the text
    - ``boilerplate_lines``: zero-based indices of the lines labelled as boilerplate
    - ``content_share``: fraction of ``word_chars`` in the remaining lines
    - ``base_failed``: fewer than 10 words, or more than 20% of words in repeated 5-grams
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``

    Null and empty texts score 0 on every metric and are not kept. Long texts are never truncated.
    A line with tied label scores counts as content. Duplicate rows get identical results.
    """
    with_metrics = add_arrow_columns(
        documents,
        functools.partial(_compute_metrics, model),
        _METRICS_SCHEMA,
        text_or_empty(),
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    has_enough_content = F.col("content_share") >= min_content_share
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
    )


def drop_low_quality(
    documents: DataFrame,
    model: LinearChainCRF,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Filter ``documents`` to the rows that pass ``assess_quality``, leaving their columns unchanged."""
    packed = documents.select("text", F.struct("*").alias("row"))
    return (
        assess_quality(packed, model, min_content_share).filter("kept").select("row.*")
    )


class _LineStats:
    """Counts and features for the non-blank lines in a batch of texts."""

    def __init__(self, batch: pa.Array) -> None:
        self._texts = W.TextBatch(batch)
        self._words, lines = self._texts.words(W.NOT_SPACE), self._texts.lines()
        self._hashes = self._words.hashes()
        non_blank_indices, self._word_bounds = lines.holding(self._words)
        self._byte_bounds = np.r_[
            lines.starts[non_blank_indices], len(self._texts.data)
        ]

        self.owners = lines.owners()[non_blank_indices]
        self.numbers = non_blank_indices - lines.bounds[self.owners]
        self.bounds = np.searchsorted(non_blank_indices, lines.bounds)
        self.words = np.diff(self._word_bounds)
        self.characters = W.group_sums(
            self._texts.marks(_CHAR_START_BYTES), self._byte_bounds
        )
        self.symbols = self._count(_SYMBOL)
        self.is_copy = (
            W.count_prior_occurrences(
                W.salt_hashes(lines.hashes()[non_blank_indices], self.owners)
            )
            > 0
        )

        text_ids, starts = W.ngram_starts(self._words.bounds, REPETITION_WINDOW)
        is_repeated = W.duplicate_mask(
            W.salt_hashes(
                W.hash_ngrams(self._hashes, starts, REPETITION_WINDOW), text_ids
            )
        )
        self.repeat_words = W.group_sums(
            W.ngram_coverage_mask(
                starts[is_repeated], REPETITION_WINDOW, len(self._hashes)
            ),
            self._word_bounds,
        )

    def features(self) -> np.ndarray:
        """Return a matrix with one row of ``FEATURES`` per line, with all values in [0, 1]."""
        last_bytes = np.frombuffer(self._texts.data, np.uint8)[self._words.ends - 1]
        ends_with_symbol = np.frombuffer(_SYMBOL_BYTES, np.bool_)[last_bytes]
        repeats_previous = self._hashes == np.roll(self._hashes, 1)
        repeats_previous[self._word_bounds[:-1]] = False
        # Smooth the denominators (+1 word, +5 characters) to avoid extreme ratios on very short lines.
        smoothed_words = self.words + 1
        smoothed_chars = self.characters + 5
        columns = {
            "bias": np.ones(len(smoothed_words)),
            "words": np.minimum(np.log2(smoothed_words) / 6, 1),
            "word_length": np.minimum(smoothed_chars / smoothed_words / 20, 1),
            "symbols": np.sqrt(self.symbols / smoothed_chars),
            "capitals": self._count(_CAPITAL) / smoothed_chars,
            "digits": self._count(_DIGIT) / smoothed_chars,
            "punctuation": self._count(_PUNCTUATION) / smoothed_chars,
            "words_ending_in_a_sign": W.group_sums(ends_with_symbol, self._word_bounds)
            / smoothed_words,
            "words_said_twice": W.group_sums(repeats_previous, self._word_bounds)
            / smoothed_words,
            "words_in_repeated_windows": self.repeat_words / smoothed_words,
            "ends_a_sentence": np.frombuffer(_SENTENCE_END_BYTES, np.bool_)[
                last_bytes[self._word_bounds[1:] - 1]
            ],
            "repeats_a_line": self.is_copy,
        }
        return np.column_stack([columns[name] for name in FEATURES])

    def _count(self, byte_class: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self._texts.marks(byte_class)), self._byte_bounds
            )
        )


def _extract_line_features(texts: pa.Array) -> tuple:
    stats = _LineStats(texts)
    return (
        W.to_list_array(
            pa.array(stats.features().tolist(), pa.list_(pa.float64())),
            stats.owners,
            len(texts),
        ),
    )


def _compute_metrics(model: LinearChainCRF, texts: pa.Array) -> tuple:
    stats = _LineStats(texts)
    is_boilerplate = model.decode(stats.features(), stats.bounds)
    sum_per_text = functools.partial(W.group_sums, bounds=stats.bounds)
    return (
        *map(
            sum_per_text,
            (
                stats.words,
                stats.characters,
                stats.symbols,
                stats.is_copy,
                stats.repeat_words,
            ),
        ),
        W.to_list_array(
            stats.numbers[is_boilerplate], stats.owners[is_boilerplate], len(texts)
        ),
        sum_per_text(stats.characters * ~is_boilerplate)
        / np.maximum(sum_per_text(stats.characters), 1),
    )
