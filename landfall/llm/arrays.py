"""NumPy helpers shared by the executor-side code of several operators."""

import numpy as np


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values bijectively with SplitMix64. Each seed gives a different hash function."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, or of equal columns for a matrix."""
    matrix = np.atleast_2d(values)
    is_start = np.ones(matrix.shape[1], dtype=bool)
    is_start[1:] = (matrix[:, 1:] != matrix[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def lag_within_segments(
    values: np.ndarray, sizes: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one within each segment, using `fill_value` at the start of a segment."""
    lagged = np.roll(values, 1)
    lagged[sizes_to_offsets(sizes)[:-1][sizes > 0]] = fill_value
    return lagged
