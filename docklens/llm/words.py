"""Tokenize batches of text into word and line byte offsets, so that kernels can be vectorized."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Byte classes for tokenization: letters, digits and non-ASCII bytes; or any non-whitespace byte.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], "u8"
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``data`` in text order. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the text index of each span."""
        return offsets_to_group_ids(self.bounds)

    def holding(self, inner: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of spans where an ``inner`` span starts (e.g. lines with words) and offsets into ``inner``."""
        inner_offsets = np.r_[
            np.searchsorted(inner.starts, self.starts), len(inner.starts)
        ]
        nonempty = np.flatnonzero(np.diff(inner_offsets))
        return nonempty, np.r_[inner_offsets[nonempty], len(inner.starts)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        sizes = self.ends - self.starts
        hashes = mix64(_read_uint64(self.data, self.starts, sizes)) + sizes.view(
            np.uint64
        )
        long_spans = np.flatnonzero(sizes > 8)
        bounds = sizes_to_offsets((sizes[long_spans] - 1) // 8)
        span_idx, chunk_idx = ragged_indices(bounds)
        span_idx = long_spans[span_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = _read_uint64(
            self.data, self.starts[span_idx] + offset, sizes[span_idx] - offset
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks + offset.view(np.uint64) * _GOLDEN), bounds[:-1]
        )
        return mix64(hashes)

    def equal(
        self, indices: np.ndarray, other: Spans, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each selected span is byte-for-byte equal to the corresponding span in ``other``."""
        starts = self.starts[indices]
        other_starts = other.starts[other_indices]
        sizes = self.ends[indices] - starts
        is_equal = sizes == other.ends[other_indices] - other_starts
        pair_idx, chunk_idx = ragged_indices(
            sizes_to_offsets(is_equal * ((sizes + 7) // 8))
        )
        remaining = sizes[pair_idx] - 8 * chunk_idx
        chunks = _read_uint64(self.data, starts[pair_idx] + 8 * chunk_idx, remaining)
        is_equal[
            pair_idx[
                chunks
                != _read_uint64(
                    other.data, other_starts[pair_idx] + 8 * chunk_idx, remaining
                )
            ]
        ] = False
        return is_equal


class TextBatch:
    """A batch of non-null texts stored in one buffer, each terminated by a newline."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self._bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = b"".join([terminated.buffers()[2][: self._bounds[-1]], b" " * 8])

    def marks(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(table), np.bool_)

    def words(self, table: bytes) -> Spans:
        """Tokenize into maximal runs of bytes that belong to a ``byte_class``."""
        starts, ends = (
            np.flatnonzero(np.diff(self.marks(table), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        return self._spans(starts, ends)

    def lines(self) -> Spans:
        """Split on line feeds, keeping empty lines."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return self._spans(np.r_[0, ends + 1][:-1], ends)

    def whole(self, indices: np.ndarray) -> Spans:
        """Return one span covering each selected text."""
        return self._spans(self._bounds[indices], self._bounds[indices + 1] - 1)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self._bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt to produce a hash of the pair."""
    return hashes + salts.astype(np.uint64) * _GOLDEN


def hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` deterministic odd 64-bit multipliers, each of which permutes the hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values at each index in ``starts``."""
    combined = hashes[starts]
    for offset in range(1, length):
        combined *= _FIRST_FACTOR
        combined += hashes[offset:][starts]
    return mix64(combined)


def hash_sequences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each group's values."""
    return group_sums(mix64(salt_hashes(hashes, ragged_indices(bounds)[1])), bounds)


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element's value."""
    counts = np.zeros(len(values), np.int64)
    indices = np.flatnonzero(duplicate_mask(values))
    indices = indices[np.argsort(values[indices], kind="stable")]
    counts[indices] = ragged_indices(run_offsets(values[indices]))[1]
    return counts


def duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occur more than once."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    mask = np.zeros(len(hashes), np.bool_)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx + 1]] = True
    return mask


def ngram_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` positions, true where an n-gram of ``length`` at one of ``starts`` covers them."""
    mask = np.zeros(size, np.bool_)
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def ngram_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and start index of every n-gram of ``length`` that fits within one group."""
    group_ids, positions = ragged_indices(
        sizes_to_offsets(np.maximum(np.diff(bounds) - length + 1, 0))
    )
    return group_ids, bounds[group_ids] + positions


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged_indices(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and its index within that group."""
    group_ids = offsets_to_group_ids(bounds)
    return group_ids, np.arange(len(group_ids)) - bounds[group_ids]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group, returning 0 for empty groups. Booleans are summed as integers."""
    sums = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == np.bool_ else values.dtype
    )
    nonempty = np.diff(bounds) > 0
    sums[nonempty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(
    values: pa.Array | np.ndarray, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Build an Arrow array of ``num_groups`` lists from values already sorted by ``group_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def _read_uint64(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read ``min(size, 8)`` bytes at each start offset as a little-endian uint64."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
