"""Edit similarity checks for sequences, using banded alignment."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Sequence

import numpy as np

_INITIAL_BAND_WIDTH = 255
# Pairs are batched if their band fits in a machine word and the batch is large enough to amortize NumPy overhead.
_WORD_BITS, _FEWEST_TOGETHER = (8, 16, 32, 64), 32


def max_edit_distance(max_length: int, similarity: float) -> int:
    """Return the largest edit distance that meets the ``similarity`` threshold, given the longer sequence's length."""
    return math.floor(max_length * (1 - similarity) + 1e-9)


def is_similar(
    left: Sequence[Hashable], right: Sequence[Hashable], similarity: float
) -> bool:
    """Check whether ``1 - edit distance / max length`` is at least ``similarity``."""
    return is_within_edit_distance(
        left, right, max_edit_distance(max(len(left), len(right)), similarity)
    )


def is_within_edit_distance(
    left: Sequence[Hashable], right: Sequence[Hashable], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts narrow and widens up to ``max_distance``, so similar sequences are cheap to compare even when long.
    """
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= max_distance:
        return True
    band_width = _INITIAL_BAND_WIDTH
    while not _within_band(longer, shorter, min(band_width, max_distance)):
        if band_width >= max_distance:
            return False
        band_width *= 4
    return True


def may_be_similar(
    longer: Sequence[str], shorter: Sequence[str], similarity: float
) -> np.ndarray:
    """Prefilter a batch of text pairs, returning a mask that is false only for pairs proven dissimilar.

    Alignment is skipped for pairs that allow 64 or more edits, or with too few pairs of similar length to batch.
    """
    lengths = np.fromiter(map(len, longer), np.int64)
    length_diffs = lengths - np.fromiter(map(len, shorter), np.int64)
    max_distances = np.array(
        [max_edit_distance(length, similarity) for length in lengths.tolist()], np.int64
    )
    is_candidate = length_diffs <= max_distances
    buckets = np.searchsorted(_WORD_BITS, max_distances, side="right")
    for bucket, word_bits in enumerate(_WORD_BITS):
        indices = np.flatnonzero(
            is_candidate & (length_diffs >= 0) & (buckets == bucket)
        ).tolist()
        if len(indices) >= _FEWEST_TOGETHER:
            batch_texts = (
                [texts[index] for index in indices] for texts in (longer, shorter)
            )
            is_candidate[indices] = _within_band_batch(
                *batch_texts, length_diffs[indices], max_distances[indices], word_bits
            )
    return is_candidate


def _within_band_batch(
    longer: list[str],
    shorter: list[str],
    length_diffs: np.ndarray,
    max_distances: np.ndarray,
    word_bits: int,
) -> np.ndarray:
    """Run a vectorized ``_within_band`` with one machine word per pair. Padding matches can only undercount edits."""
    margins = (max_distances - length_diffs) // 2
    shorter_lengths = np.fromiter(map(len, shorter), np.int64)
    num_columns = int(shorter_lengths.max())
    word_dtype = np.dtype(f"<u{word_bits // 8}")
    longer_codes = _to_code_points(
        ["\0" * margin + text for margin, text in zip(margins.tolist(), longer)],
        num_columns + word_bits,
    )
    shorter_codes = _to_code_points(shorter, num_columns)

    target_diagonal = 1 << (length_diffs + margins).astype(word_dtype)
    band_mask = ~word_dtype.type(0) >> (
        word_bits - 1 - length_diffs - 2 * margins
    ).astype(word_dtype)
    vn = (1 << margins.astype(word_dtype)) - 1
    vp = band_mask ^ vn
    distances = length_diffs.copy()
    for column in range(num_columns):
        match_mask = np.packbits(
            longer_codes[:, column : column + word_bits]
            == shorter_codes[:, column, None],
            bitorder="little",
        ).view(word_dtype)
        d0 = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & band_mask
        distances += (d0 & target_diagonal == 0) & (column < shorter_lengths)
        hp = vn | band_mask ^ (d0 | vp)
        vp = d0 & vp | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return distances <= max_distances


def _to_code_points(texts: list[str], width: int) -> np.ndarray:
    padded = "".join(text.ljust(width, "\0") for text in texts)
    return np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(texts), width)


def _common_prefix_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if left[low:mid] == right[low:mid] else (low, mid - 1)
    return low


def _within_band(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], max_distance: int
) -> bool:
    """Check the edit distance bound using Hyyro's banded variant of Myers' bit-parallel algorithm.

    Each bit represents one diagonal of the edit distance matrix. ``vp`` and ``vn`` flag positive and
    negative vertical deltas, ``hp`` positive horizontal deltas, and ``d0`` zero diagonal deltas.
    """
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return False
    margin = (max_distance - distance) // 2
    band_width = distance + 2 * margin + 1
    band_mask = (1 << band_width) - 1
    target_diagonal = 1 << distance + margin
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for match_mask in _iter_match_masks(longer, shorter, margin, band_width):
        d0 = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & band_mask
        if not d0 & target_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        hp = vn | band_mask ^ (d0 | vp)
        vp = d0 & vp | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return True


def _iter_match_masks(
    longer: Sequence[Hashable],
    shorter: Sequence[Hashable],
    margin: int,
    band_width: int,
) -> Iterator[int]:
    """Yield a bitmask for each symbol in ``shorter``, marking the diagonals on which it matches ``longer``."""
    block_size = max(band_width, 512)
    for start in range(0, len(shorter), block_size):
        row_start = max(start - margin, 0)
        symbol_masks: dict[Hashable, tuple[int, int]] = {}
        for position, symbol in enumerate(
            longer[row_start : start + block_size + band_width], row_start + margin
        ):
            offset, mask = symbol_masks.get(symbol, (position, 0))
            symbol_masks[symbol] = offset, mask | 1 << position - offset
        for column, symbol in enumerate(shorter[start : start + block_size], start):
            offset, mask = symbol_masks.get(symbol, (column, 0))
            yield (
                mask << offset - column if offset > column else mask >> column - offset
            )
