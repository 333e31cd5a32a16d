"""Helpers for ragged arrays: variable-length rows stored in a flat NumPy array.

As in Arrow, row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio (Fibonacci hashing): an odd multiplier with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indexes(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_remaining_in_row(offsets: np.ndarray) -> np.ndarray:
    """For each element, count the elements remaining in its row, including itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``limit``; return their range indexes, starts and lengths."""
    chunk_counts = -(-lengths // limit)
    range_idx = offsets_to_row_indexes(lengths_to_offsets(chunk_counts))
    chunk_offsets = concat_ranges(0, chunk_counts) * limit
    return (
        range_idx,
        starts[range_idx] + chunk_offsets,
        np.minimum(lengths[range_idx] - chunk_offsets, limit),
    )


def iter_row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` total elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: elements that differ from the previous one in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def span_starts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Given spans sorted by start, return the indexes of those that overlap or touch no earlier span."""
    has_gap_before = np.ones(len(starts), bool)
    has_gap_before[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    return np.flatnonzero(has_gap_before)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = hashes * _MULTIPLIER
    mixed ^= mixed >> _SHIFT
    return mixed


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    seeds = values.astype(np.uint64)
    shift_buffer = np.empty(len(values), np.uint64)

    def mix_in_place(hashes: np.ndarray) -> np.ndarray:
        hashes *= _MULTIPLIER
        hashes ^= np.right_shift(hashes, _SHIFT, out=shift_buffer[: len(hashes)])
        return hashes

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * _MULTIPLIER
        combined += right
        return mix_in_place(combined)

    seeds += _MULTIPLIER
    return mix_in_place(reduce_windows(mix_in_place(seeds), width, combine))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow string array that has no nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
