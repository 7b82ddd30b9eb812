"""Sort, count and search the columns of id matrices by encoding each as one integer sort key."""

from collections.abc import Sequence

import numpy as np

from landfall.llm.arrays import find_run_starts
from landfall.llm.katz.tokens import RANKED_ID_LIMIT

Matrix = Sequence[np.ndarray]


class SortKeyEncoder:
    """Encodes the columns of the given matrices as `keys` that keep unsigned lexicographic order.

    Ranked ids are already small, and the few unranked ids are dictionary-encoded to follow them.
    If the next row would overflow the key, the prefixes so far are replaced by their dense ranks.
    """

    def __init__(self, *matrices: Matrix):
        self.keys = np.zeros(sum(len(matrix[0]) for matrix in matrices), dtype=np.int64)
        self._steps, used_bits = [], 0
        for rows in zip(*matrices, strict=True):
            ids, prefixes = np.concatenate(rows), None
            unranked_indices = np.flatnonzero(ids.view(np.uint64) >= RANKED_ID_LIMIT)
            unranked_ids, codes = np.unique(
                ids[unranked_indices].view(np.uint64), return_inverse=True
            )
            ids[unranked_indices] = RANKED_ID_LIMIT + codes
            bits = (RANKED_ID_LIMIT + len(unranked_ids)).bit_length()
            if used_bits + bits > 63:
                prefixes, self.keys = np.unique(self.keys, return_inverse=True)
                used_bits = len(prefixes).bit_length()
            self.keys <<= bits
            self.keys |= ids
            used_bits += bits
            self._steps.append((prefixes, bits, unranked_ids.view(np.int64)))

    def columns(self, keys: np.ndarray) -> np.ndarray:
        """Decode sort keys into a matrix with one column per key."""
        matrix = np.empty((len(self._steps), len(keys)), dtype=np.int64)
        for row, (prefixes, bits, unranked_ids) in zip(
            matrix[::-1], self._steps[::-1], strict=True
        ):
            np.bitwise_and(keys, 2**bits - 1, out=row)
            unranked_indices = np.flatnonzero(row >= RANKED_ID_LIMIT)
            row[unranked_indices] = unranked_ids[
                row[unranked_indices] - RANKED_ID_LIMIT
            ]
            keys = keys >> bits if prefixes is None else prefixes[keys >> bits]
        return matrix


def count_distinct_ngrams(ngrams: Matrix) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts."""
    encoder = SortKeyEncoder(ngrams)
    keys = np.sort(encoder.keys)
    starts = find_run_starts(keys)
    return encoder.columns(keys[starts]), np.diff(starts, append=len(keys))


def search(stored: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query column's insertion index in sorted `stored`, and a mask of exact matches."""
    stored_keys, query_keys = np.split(
        SortKeyEncoder(stored, queries).keys, [stored.shape[1]]
    )
    indices = stored_keys.searchsorted(query_keys)
    return indices, stored_keys.take(indices, mode="clip") == query_keys


def find_shard_offsets(ngrams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return the start offset of each shard in the sorted n-grams, followed by the end offset.

    `cuts` holds the inclusive lower bound of every shard after the first.
    """
    size = ngrams.shape[1]
    bounds = cuts.view(np.uint64)
    offsets = np.zeros(cuts.shape[1], dtype=np.int64)
    for step in 2 ** np.arange(size.bit_length())[::-1]:
        probes = ngrams.take(offsets + step - 1, axis=1, mode="clip").view(np.uint64)
        is_less = np.zeros(len(offsets), dtype=bool)
        for probe, bound in zip(probes[::-1], bounds[::-1], strict=True):
            is_less = (probe < bound) | (probe == bound) & is_less
        offsets += step * (is_less & (offsets + step <= size))
    return np.concatenate([[0], offsets, [size]])
