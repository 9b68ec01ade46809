"""NumPy helpers for hashing and for ragged arrays, stored as flat values with row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return splitmix64(first.view(np.uint64) * _GOLDEN_GAMMA + second.view(np.uint64))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array along the first axis. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort int64 values in ascending order and return them with their original indices.

    Packing each index into the low bits of its sort key is several times faster than argsort.
    """
    if not len(values):
        return values, np.empty(0, np.int64)
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = (values - values.min()).view(np.uint64)
    packed <<= 64 - int(packed.max() | 1).bit_length()
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_values = values.take(order)
    if is_sorted(sorted_values):
        return sorted_values, order
    # Fall back to argsort: some values differ only in the low bits overwritten by the indices.
    fallback_order = np.argsort(sorted_values, kind="stable")
    return sorted_values.take(fallback_order), order.take(fallback_order)


def is_sorted(values: np.ndarray) -> bool:
    """Return whether the values are in non-decreasing order."""
    return bool((values[1:] >= values[:-1]).all())


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique int64 values and the index of each input value among them."""
    sorted_values, order = sort_with_indices(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first)
    inverse -= 1
    return sorted_values.compress(is_first), inverse


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flat_values(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array, in row order."""
    return combine_chunks(list_column).flatten().to_numpy()


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
