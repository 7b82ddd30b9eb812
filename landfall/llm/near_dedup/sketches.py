"""Shingling, fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    lag_within_segments,
    splitmix64,
)
from landfall.llm.texts import split_words

_ROUND_SHIFT = 48
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. The number of bands, each of `band_width` coordinates, is
    chosen so that a pair exactly at the threshold has a false negative rate of at most `miss_rate`.
    The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_width) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles and bands need a width, and percent must be from 1 to 100"
            )
        if 2 * self.coordinates >= 2 ** (64 - _ROUND_SHIFT):
            raise ValueError("So low a threshold needs narrower bands")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_width
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_width


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than `shingle_words` words produces a single shingle.
    """
    words = split_words(texts)
    word_hashes = words.fingerprints.view(np.uint64)
    window_hashes = word_hashes
    for _ in range(shingle_words - 1):
        window_hashes = word_hashes ^ splitmix64(
            lag_within_segments(window_hashes, words.per_text, 0)
        )
    shingle_sets = []
    for start, stop in pairwise(sizes_to_offsets(words.per_text).tolist()):
        hashes = np.sort(
            window_hashes[max(start, min(start + shingle_words, stop) - 1) : stop]
        )
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
        shingle_sets.append(
            np.delete(hashes, duplicates) if len(duplicates) else hashes
        )
    return shingle_sets


def sketch(shingle_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a similarity sketch with one row per non-empty set.

    Two rows match in a coordinate with probability equal to the sets' Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hit it. After `num_bins` rounds, each further round targets one specific
    bin, which guarantees that all bins are filled. A set is dropped from later rounds once it has
    no empty bins, which takes a single round for a large set.
    """
    bins = np.full((len(shingle_sets), num_bins), _EMPTY_BIN)
    elements = np.concatenate(shingle_sets)
    rows = sizes_to_segment_ids([len(shingles) for shingles in shingle_sets])
    for round_index in range(2 * num_bins):
        hashes = splitmix64(elements, seed=round_index)
        if round_index < num_bins:
            bin_indices = ((hashes & 0xFFFFFF) * num_bins >> 24).view(np.int64)
        else:
            bin_indices = round_index - num_bins
        values = hashes >> 64 - _ROUND_SHIFT | round_index << _ROUND_SHIFT
        np.minimum.at(bins.reshape(-1), rows * num_bins + bin_indices, values)

        # Checking for empty bins costs as much as a round over large sets, so back off exponentially.
        if round_index < 4 or round_index & (round_index + 1) == 0:
            has_empty_bins = (bins.max(axis=1) == _EMPTY_BIN)[rows]
            elements = elements[has_empty_bins]
            rows = rows[has_empty_bins]
            if not len(elements):
                break
    return bins


def compute_band_keys(sketches: np.ndarray, config: SimilarityConfig) -> np.ndarray:
    """Return one LSH key per sketch and band by hashing the band's index and coordinates."""
    bands = sketches.reshape(len(sketches), config.band_width, config.bands)
    keys = np.arange(config.bands, dtype=np.uint64)
    for position in range(config.band_width):
        keys = splitmix64(keys) ^ bands[:, position]
    return keys.view(np.int64)
