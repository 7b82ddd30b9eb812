"""Tokenize texts and extract n-grams of word ids.

A frequent word's id is its frequency rank, which is compact to shuffle. All other ids are derived
from the word's fingerprint, so every word has an id even though the broadcast vocabulary is bounded.

N-grams are stored as the columns of a matrix. The rows hold the context, nearest word first, and
then the predicted word. Sorting in this order keeps n-grams with the same context contiguous.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from landfall.llm.arrays import sizes_to_offsets, lag_within_segments
from landfall.llm.texts import split_words

RANKED_ID_LIMIT = 2**20
START_TOKEN_ID = 0
END_FINGERPRINT = 0


class TokenBatch(NamedTuple):
    """The tokens of several texts, dictionary-encoded as `codes` into `distinct` fingerprints."""

    distinct: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray


class FrequentWords(NamedTuple):
    """Fewer than `RANKED_ID_LIMIT` sorted fingerprints, with their 1-based ranks and counts."""

    fingerprints: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints found in the vocabulary, and their indices in it."""
        # Search in sorted order for better CPU cache locality.
        order = queries.argsort()
        indices = np.empty_like(queries)
        indices[order] = self.fingerprints.searchsorted(queries[order])
        is_frequent = indices < len(self.fingerprints)
        is_frequent[is_frequent] = (
            self.fingerprints[indices[is_frequent]] == queries[is_frequent]
        )
        return is_frequent, indices[is_frequent]

    def ids(self, fingerprints: np.ndarray) -> np.ndarray:
        is_frequent, indices = self.find(fingerprints)
        ids = fingerprints & (2**63 - 1) | 2**62
        ids[is_frequent] = self.ranks[indices]
        return ids


def tokenize_texts(texts: pa.Array) -> TokenBatch:
    """Split each text into words and append an end token."""
    words = split_words(texts)
    fingerprints = np.insert(
        words.fingerprints, sizes_to_offsets(words.per_text)[1:], END_FINGERPRINT
    )
    codes, distinct = pd.factorize(fingerprints, size_hint=len(fingerprints) // 4)
    return TokenBatch(distinct, codes, words.per_text + 1)


def extract_ngrams(
    texts: pa.Array, frequent_words: FrequentWords, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per token, padded with `START_TOKEN_ID`, and each text's token count."""
    tokens = tokenize_texts(texts)
    rows = [frequent_words.ids(tokens.distinct)[tokens.codes]]
    for _ in range(order - 1):
        rows.append(lag_within_segments(rows[-1], tokens.per_text, START_TOKEN_ID))
    return np.array([*rows[1:], rows[0]]), tokens.per_text


def truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Reduce n-grams to a lower order by dropping the most distant context words."""
    return ngrams[[*range(order - 1), -1]]
