"""NumPy and Arrow helpers for processing data within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_CHUNK_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each key and the indices that sort the keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(mark_run_starts(keys[order])) - 1
    return ranks, order


def union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def minimizers(hashes: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Select one minimizer per sliding window of ``window_size`` hashes, based only on its content (winnowing).

    Returns the minimizer positions in order, and the boundaries of the runs of windows that share each minimizer.
    """
    num_windows = max(len(hashes) - window_size + 1, 0)
    positions = np.empty(num_windows, np.int32)
    offsets = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint32)
    for start in range(0, num_windows, _CHUNK_SIZE):
        # Pack the rank and offset into 32 bits so the chunk stays in the CPU cache across the window-doubling passes.
        ranks = (
            (hashes[start : start + _CHUNK_SIZE + window_size - 1] * GOLDEN)
            >> np.uint64(48)
        ).astype(np.uint32)
        minima = (ranks << np.uint32(16)) | offsets[: len(ranks)]
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions[start : start + len(minima)] = (
            minima & np.uint32(0xFFFF)
        ) + np.uint32(start)
    run_starts = np.flatnonzero(mark_run_starts(positions))
    return positions[run_starts].astype(np.int64), np.append(run_starts, num_windows)


def numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert an Arrow column of integers or integer lists to a flat int64 NumPy array."""
    flat = pc.list_flatten(column) if pa.types.is_list(column.type) else column
    return flat.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 2**20) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes`` bytes each, to bound memory usage."""
    offsets = lengths_to_offsets(numbers(pc.binary_length(texts).fill_null(0)))[:-1]
    boundaries = [
        *np.flatnonzero(mark_run_starts(offsets // chunk_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in zip(boundaries, boundaries[1:]))
