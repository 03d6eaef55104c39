"""NumPy and Arrow utilities for ragged arrays, shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into a run index for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    if is_nonempty.any():
        sums[is_nonempty] = np.add.reduceat(
            values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=dtype
        )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def balanced_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive runs into balanced slices of about ``target_size`` elements, isolating any larger run."""
    total_size = int(offsets[-1] - offsets[0])
    slice_size = total_size / max(1, round(total_size / target_size))
    start, run_count = 0, len(offsets) - 1
    while start < run_count:
        end = min(
            run_count,
            max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_size))),
        )
        if end > start + 1 and offsets[end] - offsets[end - 1] > target_size:
            end -= 1
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array; return the distinct values in first-seen order and each element's index."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        if combined.num_rows:
            last_run_start = int(run_offsets(combined[key].to_numpy())[-2])
            pending = combined.slice(last_run_start)
            if last_run_start:
                yield combined.slice(0, last_run_start)
    if pending is not None:
        yield pending


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start indices of a non-negative integer array, in lexicographic suffix order.

    Uses prefix doubling (Larsson and Sadakane, 2007): the first pass sorts by as many symbols as fit
    into one integer, and each later pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 62 // bits_per_symbol
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    order = np.arange(size)
    active_positions = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(active_positions):
        sort_indices = _argsort(keys)
        suffixes = order[active_positions][sort_indices]
        order[active_positions] = suffixes
        is_run_start = run_starts(keys[sort_indices])
        new_ranks = (
            np.maximum.accumulate(np.where(is_run_start, active_positions, 0)) + 1
        )
        rank[suffixes] = new_ranks
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        active_positions = active_positions[is_tied]
        keys = (
            new_ranks[is_tied] * (size + 1)
            + rank[np.minimum(suffixes[is_tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into the keys' low bits if they fit; ``np.sort`` is much faster than ``np.argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
