"""NumPy views of Arrow batches of text: bytes, words and their 64-bit hashes.

Variable-length lists are stored as one flat array plus ``offsets`` (also called bounds): list ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size to bound task memory and stay cache-friendly.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 16

# Multipliers from the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return totals


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or ``default``."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of an int64 array, and each value's index into them.

    Each value's leading bits and position are packed into one sort key, which is several times
    faster than an argsort. Falls back to ``np.unique`` if those bits do not determine the order.
    """
    index_bits = len(values).bit_length()
    unused_bits = (
        63 - int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
    )
    order = np.sort(
        (values << unused_bits) & (-1 << index_bits) | np.arange(len(values))
    ) & ~(-1 << index_bits)
    sorted_values = values.take(order)
    if (sorted_values[1:] < sorted_values[:-1]).any():
        return np.unique(values, return_inverse=True)
    is_first = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.intp)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), inverse


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_slices(
    tables: Iterable, target_bytes: int = SLICE_BYTES, column: str = "body"
) -> Iterator:
    """Split batches or tables by row into slices with about ``target_bytes`` of ``column``."""
    for table in tables:
        cumulative_bytes = np.cumsum(
            pc.binary_length(table[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, stop in pairwise(run_bounds(cumulative_bytes // target_bytes)):
            yield table.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of at least ``min_bytes``, unless the whole input is smaller."""
    ready, pending, pending_bytes = [], [], 0
    for batch_slice in iter_slices(batches, min(min_bytes, SLICE_BYTES) // 4):
        pending.append(batch_slice)
        pending_bytes += batch_slice.nbytes
        if pending_bytes >= min_bytes:
            if ready:
                yield pa.Table.from_batches(ready)
            ready, pending, pending_bytes = pending, [], 0
    if ready or pending:
        yield pa.Table.from_batches(ready + pending)


def flatten_binary(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def lower_case(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32))


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each list of hashes into one order-sensitive hash."""
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    return segment_sums(mix64(values + positions * HASH_MULTIPLIER), offsets)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words on ASCII whitespace (space and bytes 9 to 13)."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_bounds = flatten_binary(texts)
        is_word_byte = np.zeros(len(data) + 2, bool)
        is_word_byte[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
        is_mid_word = is_word_byte[1:] & is_word_byte[:-1]
        is_mid_word[text_bounds] = False
        starts = np.flatnonzero(is_word_byte[1:] ^ is_mid_word)
        ends = np.flatnonzero(is_word_byte[:-1] ^ is_mid_word)
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def hashes(self, normalized_data: np.ndarray | None = None) -> np.ndarray:
        """Hash each word in full, reading from ``data`` or a normalized copy of it if given."""
        windows = uint64_windows(
            self.data if normalized_data is None else normalized_data
        )
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_indices = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_indices] - 1) // 8
        block_starts = np.repeat(
            self.starts[long_indices], block_counts
        ) + 8 * concat_ranges(1, block_counts)
        block_lengths = np.minimum(
            np.repeat(self.ends[long_indices], block_counts) - block_starts, 8
        )
        hashes[long_indices] += sequence_hashes(
            mix64(windows[block_starts] & LOW_BYTE_MASKS[block_lengths]),
            lengths_to_offsets(block_counts),
        )
        return mix64(hashes + lengths.view(np.uint64) * HASH_MULTIPLIER)

    def lower_case_hashes(self) -> np.ndarray:
        return self.hashes(lower_case(self.data))

    def line_bounds(self, min_newlines: int = 1) -> np.ndarray:
        """Return the word offsets of non-blank lines, or of paragraphs if ``min_newlines`` is 2."""
        next_word_indices = np.searchsorted(
            self.starts, np.flatnonzero(self.data == 10)
        )
        is_line_start = (
            np.bincount(next_word_indices, minlength=len(self.starts) + 1)
            >= min_newlines
        )
        is_line_start[self.bounds] = True
        return np.flatnonzero(is_line_start)
