"""Generate candidate text pairs by pruning only those that provably exceed the edit distance threshold.

An edit destroys at most one of a text's disjoint n-grams. An intact n-gram also occurs in the other
text, and its offset from the center shifts by at most half the number of edits, rounded up. By the
pigeonhole principle, the number of disjoint n-grams with no such match is a lower bound on the edit distance.
Hash collisions and quantized positions can only hide a missing n-gram, so they never cause false negatives.

The bound holds for any set of disjoint n-grams. Each text is first probed with its rarest ones, which
prunes nearly all pairs cheaply. Only texts that still have candidates are then checked at every position.

Texts are compared block by block, using bitmaps with one bit per pair.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from docklens.llm.alignment import max_edit_distance

_BLOCK_TEXTS = 2048
_BLOCK_CHARACTERS = 1 << 20
_CLASS_SIZE_RATIO = 1.15
# Pairs processed per chunk, sized so that their counters fit in the CPU cache.
_STEP_PAIRS = 1 << 20
# Fraction of a text's n-grams that the allowed edits may destroy; this determines the n-gram length.
_SPOILT_SHARE, _LONGEST_GRAM = 0.61, 8
# Positions are quantized into cells; an n-gram may shift by this many cells in either direction.
_CELLS_PER_SEARCH_WINDOW = 4
# Above this many allowed edits, n-grams often match by chance, so add longer n-grams and an extra hash bit.
_HIGH_EDIT_THRESHOLD = 160
# Above this many, neither the shortest n-grams nor a preselected set of n-grams prunes effectively.
_VERY_HIGH_EDIT_THRESHOLD = 280
# An n-gram's selection score is its absence probability minus this baseline.
_MIN_ABSENCE_PROBABILITY = 0.2
# Probe enough n-grams that, for this fraction of texts, expected misses exceed the allowed edits by this many standard deviations.
_SERVED_SHARE, _MARGIN = 0.9, 6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _NgramGrid(NamedTuple):
    """Layout for texts of similar length: centered on position ``middle``, with n-gram hashes ``bits`` wide."""

    middle: int
    reach: int
    cell: int
    lengths: range
    bits: int

    def offsets(self) -> np.ndarray:
        """Return, for each position, the first row of its cell in the absence bitmap."""
        return np.arange(2 * self.middle) // self.cell << self.bits

    def block_texts(self) -> int:
        """Return the number of texts per block."""
        return min(max(_BLOCK_CHARACTERS // (2 * self.middle), 1), _BLOCK_TEXTS)


def candidates(
    longer: list[str], shorter: list[str], similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indices into ``longer``, each with the indices of its candidates of equal or smaller length in ``shorter``.

    Both lists must be sorted by length. Every such pair with an edit similarity of at least ``similarity`` is included.
    """
    longer_lengths = _text_lengths(longer)
    shorter_lengths = _text_lengths(shorter)
    start = 0
    while start < len(longer):
        end = int(
            np.searchsorted(
                longer_lengths,
                int(longer_lengths[start] * _CLASS_SIZE_RATIO),
                side="right",
            )
        )
        min_length = longer_lengths[start] - max_edit_distance(
            longer_lengths[start], similarity
        )
        low, high = np.searchsorted(
            shorter_lengths, [min_length, longer_lengths[end - 1] + 1]
        ).tolist()
        if low < high:
            for row, candidate_indices in _find_length_bucket_candidates(
                longer[start:end], shorter[low:high], similarity
            ):
                yield start + row, low + candidate_indices
        start = end


def _find_length_bucket_candidates(
    longer: list[str], shorter: list[str], similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Find ``candidates`` for one length bucket, in which all ``longer`` texts have a similar length."""
    grid = _build_grid(len(longer[-1]), similarity)
    lengths = _text_lengths(longer)
    max_edits = np.array(
        [max_edit_distance(length, similarity) for length in lengths.tolist()]
    )
    block_size = grid.block_texts()
    chunk_size = min(_STEP_PAIRS // block_size, block_size)
    rare_ngrams = (
        _select_rare_ngrams(
            longer, max_edits, _estimate_absence_probabilities(shorter, grid), grid
        )
        if max_edits[-1] <= _VERY_HIGH_EDIT_THRESHOLD
        else None
    )

    def probe_block(start: int) -> Iterator[tuple[int, np.ndarray]]:
        block = shorter[start : start + block_size]
        block_lengths = _text_lengths(block)
        absence_bitmap = _build_absence_bitmap(block, grid)
        rows, words = (
            np.flatnonzero(
                (lengths >= block_lengths[0])
                & (lengths - max_edits <= block_lengths[-1])
            ),
            absence_bitmap.shape[1],
        )
        if rare_ngrams is not None and len(rows):
            lookup_absence = functools.partial(absence_bitmap.take, axis=0)
            pruned_masks = (
                _bit_counts_exceed(
                    max_edits[chunk], map(lookup_absence, rare_ngrams[chunk].T), words
                )
                for chunk in _iter_chunks(rows, chunk_size)
            )
            rows = rows[np.concatenate([(~mask).any(axis=1) for mask in pruned_masks])]
        for chunk in _iter_chunks(rows, chunk_size):
            ngrams = _hash_ngrams([longer[row] for row in chunk], grid)
            candidate_masks = ~_bit_counts_exceed(
                max_edits[chunk], _missing_grams(ngrams, absence_bitmap, grid), words
            )
            has_candidates = candidate_masks.any(axis=1)
            for row, mask in zip(
                chunk[has_candidates].tolist(), candidate_masks[has_candidates]
            ):
                candidate_indices = (
                    np.unpackbits(mask.view(np.uint8), count=len(block))
                    .view(np.bool_)
                    .nonzero()[0]
                )
                length_diffs = lengths[row] - block_lengths[candidate_indices]
                yield row, start + candidate_indices[
                    (length_diffs >= 0) & (length_diffs <= max_edits[row])
                ]

    return itertools.chain.from_iterable(
        map(probe_block, range(0, len(shorter), block_size))
    )


def _text_lengths(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _iter_chunks(items: np.ndarray | list, size: int) -> Iterator:
    return (items[start : start + size] for start in range(0, len(items), size))


def _sample_evenly(items: np.ndarray | list, max_samples: int) -> np.ndarray | list:
    return items[:: -(-len(items) // max_samples)]


def _build_grid(size: int, similarity: float) -> _NgramGrid:
    max_edits = max_edit_distance(size, similarity)
    ngram_length = int(
        _SPOILT_SHARE / max(1 - similarity, _SPOILT_SHARE / _LONGEST_GRAM)
    )
    max_shift = (max_edits + 1) // 2
    high_edit_increment = int(max_edits > _HIGH_EDIT_THRESHOLD)
    min_length = max(
        ngram_length if max_edits > _VERY_HIGH_EDIT_THRESHOLD else ngram_length - 1, 1
    )
    lengths = range(min_length, ngram_length + 2 + high_edit_increment)
    cell_size = max(-(-max_shift // _CELLS_PER_SEARCH_WINDOW), 1)
    hash_bits = min(max(max_shift.bit_length() + 6 + high_edit_increment, 10), 16)
    return _NgramGrid(size // 2 + lengths[-1], max_shift, cell_size, lengths, hash_bits)


def _hash_ngrams(texts: list[str], grid: _NgramGrid) -> np.ndarray:
    """Hash all n-grams into an array indexed by (n-gram length, end position, text)."""
    num_positions = 2 * grid.middle
    padded = "".join(
        ("\0" * (grid.middle - len(text) // 2) + text).ljust(num_positions, "\0")
        for text in texts
    )
    code_points = (
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
        .reshape(len(texts), num_positions)
        .T.copy()
    )
    hashes = np.zeros_like(code_points)
    ngrams = np.empty((len(grid.lengths), *code_points.shape), np.uint16)
    for lag in range(grid.lengths[-1]):
        hashes[lag:] += code_points[: num_positions - lag]
        hashes *= _HASH_MULTIPLIER
        if lag + 1 in grid.lengths:
            ngrams[grid.lengths.index(lag + 1)] = hashes >> 32 - grid.bits
    return ngrams


def _build_absence_bitmap(texts: list[str], grid: _NgramGrid) -> np.ndarray:
    """Build a bitmap with one row per (cell, n-gram) and a bit set for each text that lacks it in the search window."""
    words = -(-len(texts) // 64)
    cell_radius = -(-grid.reach // grid.cell)
    cells = list(_iter_chunks(_hash_ngrams(texts, grid).swapaxes(0, 1), grid.cell))
    bitmap = np.full(
        (len(cells) + 2 * cell_radius, 8 * words << grid.bits), 255, np.uint8
    )
    for flags, ngrams in zip(bitmap[cell_radius:], cells):
        byte_indices = (
            ngrams.astype(np.int64) * (8 * words) + np.arange(len(texts)) // 8
        )
        for bit in range(8):
            flags[byte_indices[..., bit::8].ravel()] &= 255 ^ 128 >> bit

    covered_cells = 1
    while (step := min(covered_cells, 2 * cell_radius + 1 - covered_cells)) > 0:
        for flags, shifted_flags in zip(bitmap, bitmap[step:]):
            flags &= shifted_flags
        covered_cells += step
    # Padding hashes to 0 and extends indefinitely on both sides of every text, so it is never absent.
    bitmap[:, : 8 * words] = 0
    return bitmap.view(np.uint64).reshape(-1, words)


def _estimate_absence_probabilities(texts: list[str], grid: _NgramGrid) -> np.ndarray:
    """Estimate each n-gram's probability of being absent from a search window. Only affects which are probed first.

    An n-gram from a low-frequency language is rare overall but common in texts of that language, so
    the estimate also uses its repeat rate within the texts that contain it.
    """
    sample = _sample_evenly(texts, grid.block_texts())
    keys, counts = np.unique(
        _hash_ngrams(sample, grid) + (np.arange(len(sample), dtype=np.int32) << 16),
        return_counts=True,
    )
    occurrences, repeats = (
        np.bincount(keys & 0xFFFF, weights, 1 << grid.bits)
        for weights in (counts, counts * (counts - 1))
    )
    rates = np.maximum((occurrences + 1) / len(sample), repeats / (occurrences + 1)) / (
        2 * grid.middle
    )
    absence_probs = np.exp(-rates * (2 * grid.reach + grid.cell)).astype(np.float32)
    absence_probs[0] = 0
    return absence_probs


def _select_rare_ngrams(
    texts: list[str], max_edits: np.ndarray, absence_probs: np.ndarray, grid: _NgramGrid
) -> np.ndarray:
    """Return the bitmap rows of the same number of rare, disjoint n-grams per text, padding texts that have too few."""
    block_size = grid.block_texts()
    selected = np.concatenate(
        [
            _select_disjoint_ngrams(_hash_ngrams(block, grid), absence_probs, grid)
            for block in _iter_chunks(texts, block_size)
        ]
    )
    sorted_probs = -np.sort(
        -absence_probs[_sample_evenly(selected, block_size)], axis=1
    )
    miss_lower_bounds = sorted_probs.cumsum(axis=1) - _MARGIN * np.sqrt(
        (sorted_probs * (1 - sorted_probs)).cumsum(axis=1) + 0.25
    )
    insufficient_counts = (
        (miss_lower_bounds <= _sample_evenly(max_edits, block_size)[:, None])
        & (sorted_probs > 0)
    ).sum(axis=1)
    num_probes = min(
        int(np.quantile(insufficient_counts, _SERVED_SHARE)) + 1, 2 * grid.middle
    )
    rows = []
    for ngrams in _iter_chunks(selected, block_size):
        positions = np.sort(
            np.argpartition(-absence_probs[ngrams], num_probes - 1, axis=1)[
                :, :num_probes
            ],
            axis=1,
        )
        rows.append(
            (
                grid.offsets()[positions]
                + np.take_along_axis(ngrams, positions, axis=1)
            ).astype(np.int32)
        )
    return np.concatenate(rows)


def _select_disjoint_ngrams(
    ngrams: np.ndarray, absence_probs: np.ndarray, grid: _NgramGrid
) -> np.ndarray:
    """Select the disjoint n-grams that maximize expected misses, indexed by (text, end position) with 0 elsewhere."""
    lengths, (_, num_positions, num_texts) = grid.lengths, ngrams.shape
    # DP table: after its leading rows of zeros, ``best_scores`` holds the maximum total score up to each position.
    scores = (absence_probs - _MIN_ABSENCE_PROBABILITY).take(ngrams)
    best_scores = np.zeros((num_positions + lengths[-1], num_texts), np.float32)
    for pos in range(num_positions):
        scores[:, pos] += best_scores[pos : pos + len(lengths)][::-1]
        np.maximum(
            scores[:, pos].max(axis=0),
            best_scores[pos + lengths[-1] - 1],
            out=best_scores[pos + lengths[-1]],
        )

    selected = np.zeros((num_positions, num_texts), np.uint16)
    selected_lengths = np.zeros((num_positions, num_texts), np.int8)
    for length, score, hashes in zip(lengths, scores, ngrams):
        is_best = (score == best_scores[lengths[-1] :]) & (selected_lengths == 0)
        selected += hashes * is_best
        selected_lengths += np.int8(length) * is_best
    # Backtrack from the end: each selected n-gram excludes those that end inside it.
    remaining_span = np.zeros(num_texts, np.int8)
    for pos in reversed(range(num_positions)):
        is_free = remaining_span <= 1
        selected[pos] *= is_free
        remaining_span = (
            selected_lengths[pos] * is_free + (remaining_span - 1) * ~is_free
        )
    return selected.T.copy()


def _missing_grams(
    ngrams: np.ndarray, absence_bitmap: np.ndarray, grid: _NgramGrid
) -> Iterator[np.ndarray]:
    """Yield a bitmask per chunk of positions, marking pairs with a missing n-gram that ends there and overlaps no earlier one."""
    min_length = grid.lengths[0]
    offsets = grid.offsets().tolist()
    # ``free_masks[n]`` marks the pairs with no n-gram counted in the last n positions.
    all_ones = ~np.uint64(0)
    free_masks = [all_ones] * grid.lengths[-1]
    for positions in _iter_chunks(range(len(offsets)), min_length):
        for pos in positions:
            absence_masks = absence_bitmap[offsets[pos] :].take(ngrams[:, pos], axis=0)
            miss_masks = map(
                np.bitwise_and, absence_masks, free_masks[min_length - 1 :]
            )
            no_miss_mask, prev_free_masks = (
                ~functools.reduce(np.bitwise_or, miss_masks),
                free_masks,
            )
            free_masks = [
                all_ones,
                no_miss_mask,
                *(mask & no_miss_mask for mask in prev_free_masks[1:-1]),
            ]
        yield ~(no_miss_mask & prev_free_masks[len(positions) - 1])


def _bit_counts_exceed(
    limits: np.ndarray, masks: Iterator[np.ndarray], words: int
) -> np.ndarray:
    """Return the bits that are set in more ``masks`` than their row's limit. Modifies the masks in place.

    Each bit has a bit-sliced counter in ``bit_planes``, initialized to overflow as soon as the limit is exceeded.
    Carries are buffered and added in pairs (carry-save), so most additions touch only the lowest planes.
    """
    counter_bits = int(limits.max()).bit_length()
    bit_planes = [
        ((limits[:, None] >> bit & 1) - 1).view(np.uint64).repeat(words, axis=1)
        for bit in range(counter_bits)
    ]
    pending_carries = {}
    overflow = np.zeros((len(limits), words), np.uint64)

    def carry_save_add(plane: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        b ^= a
        a ^= plane
        plane ^= b
        a |= b
        a ^= plane
        return a

    for carry in masks:
        for bit, plane in enumerate(bit_planes):
            if bit not in pending_carries:
                pending_carries[bit] = carry
                break
            carry = carry_save_add(plane, carry, pending_carries.pop(bit))
        else:
            overflow |= carry
    carry = np.zeros_like(overflow)
    for bit, plane in enumerate(bit_planes):
        carry = (
            carry_save_add(plane, carry, pending_carries[bit])
            if bit in pending_carries
            else carry & plane
        )
    return overflow | carry
