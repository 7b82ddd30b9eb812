"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram binds its letters by multiplying their
vectors, each rotated by its distance from the end to encode order. A profile bundles the trigrams
of a text by summing their vectors, and a language's prototype is the profile of all its texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, quoted
from landfall.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    lag_within_segments,
    find_run_starts,
    splitmix64,
)
from landfall.llm.corpus import (
    select_id_and_text,
    configure_arrow_batch_size,
    sanitize_text,
)
from landfall.llm.texts import all_characters, to_code_points, split_batches

UNDETERMINED_LANGUAGE = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

_WORD_BOUNDARY = 0
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: the sorted `languages`, with one row of `prototypes` for each."""

    languages: list[str]
    prototypes: np.ndarray
    seed: int


class TrigramProfiler:
    """Builds text profiles. Letter vectors are hashed from code points, so any script works."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._is_letter = np.char.isalpha(all_characters())

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one vector per code point, where 0 represents a word boundary."""
        num_hashes = -(-self._dimensions // 64)
        hashes = splitmix64(
            code_points.astype(np.int64)[:, None] * num_hashes + np.arange(num_hashes),
            self._seed,
        )
        bits = np.unpackbits(hashes.view(np.uint8), axis=1, count=self._dimensions)
        return bits.view(np.int8) * 2 - 1

    def bundle(self, texts: pa.Array, text_profile_ids: np.ndarray) -> np.ndarray:
        """Sum each text's trigram vectors into the profile row given by `text_profile_ids`."""
        profiles = np.zeros(
            (text_profile_ids.max() + 1, self._dimensions), dtype=np.float32
        )
        alphabet, symbols, text_lengths = self._spell(texts)
        middle = lag_within_segments(symbols, text_lengths, _WORD_BOUNDARY)
        first = lag_within_segments(middle, text_lengths, _WORD_BOUNDARY)
        profile_ids = np.repeat(text_profile_ids, text_lengths)
        shape = (len(alphabet),) * 3
        flat_indices = np.ravel_multi_index(
            (first, middle, symbols, profile_ids), (*shape, len(profiles))
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        trigrams, profile_ids = np.divmod(flat_indices, len(profiles))

        vectors = self.letter_vectors(alphabet)
        for batch_trigrams, rows, weights in _iter_count_matrices(
            trigrams, profile_ids, counts
        ):
            first, middle, last = vectors[
                np.array(np.unravel_index(batch_trigrams, shape))
            ]
            trigram_vectors = (
                np.roll(first, 2, axis=1) * np.roll(middle, 1, axis=1) * last
            )
            profiles[rows] += weights @ trigram_vectors.astype(np.float32)
        return profiles

    def _spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as lowercase letters with a boundary symbol after each word.

        Return the alphabet, the symbols as indices into it, and the encoded length of each text.
        """
        code_points, text_lengths = to_code_points(pc.utf8_lower(texts), ending=" ")
        is_letter = self._is_letter[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1)
        letters = (code_points * is_letter)[keep_mask]
        in_alphabet = np.zeros(letters.max(initial=_WORD_BOUNDARY) + 1, dtype=bool)
        in_alphabet[letters] = in_alphabet[_WORD_BOUNDARY] = True
        symbols = (np.cumsum(in_alphabet, dtype=np.int32) - 1)[letters]
        encoded_lengths = np.add.reduceat(
            keep_mask, sizes_to_offsets(text_lengths)[:-1], dtype=np.int32
        )
        return np.flatnonzero(in_alphabet), symbols, encoded_lengths


def _iter_count_matrices(
    trigrams: np.ndarray, profile_ids: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split sparse counts, sorted by trigram, into dense profile-by-trigram matrices.

    Yield `(trigrams, profile ids, matrix)` for each batch. Trigrams that occur in a similar number
    of profiles are batched together, so the many rare ones produce matrices with few rows.
    """
    starts = find_run_starts(trigrams)
    sizes = np.diff(starts, append=len(trigrams))
    by_size = np.argsort(-sizes, kind="stable")
    for start, stop in pairwise(
        [*range(0, len(by_size), _TRIGRAM_BATCH_SIZE), len(by_size)]
    ):
        batch = by_size[start:stop]
        columns = sizes_to_segment_ids(sizes[batch])
        indices = (
            np.arange(len(columns))
            + (starts[batch] - sizes_to_offsets(sizes[batch])[:-1])[columns]
        )
        is_present = np.bincount(profile_ids[indices]) > 0
        matrix = np.zeros((is_present.sum(), len(batch)), dtype=np.float32)
        matrix[(np.cumsum(is_present) - 1)[profile_ids[indices]], columns] = counts[
            indices
        ]
        yield trigrams[starts[batch]], np.flatnonzero(is_present), matrix


def fit_language_profiles(
    documents: DataFrame,
    *,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Fit one prototype per language by summing the profiles of all its texts in full.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    To bound the model size, more than `MAX_LANGUAGES` distinct languages raise a `ValueError`.
    """

    def sum_profiles_by_language(batches):
        profiler = TrigramProfiler(dimensions, seed)
        totals = {}
        for chunk in split_batches(batches):
            languages = chunk["lang"].dictionary_encode()
            profiles = profiler.bundle(chunk["text"], languages.indices.to_numpy())
            for language, profile in zip(
                languages.dictionary.to_pylist(), profiles, strict=True
            ):
                totals[language] = totals.get(language, 0) + profile.astype(np.int64)
            _check_language_count(len(totals))
        for language, total in totals.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "profile": [total]})

    configure_arrow_batch_size(documents.sparkSession)
    sums = (
        documents.selectExpr(
            f"string({quoted(language_column)}) AS lang",
            f"{sanitize_text(text_column)} AS text",
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(sum_profiles_by_language, "lang string, profile array<long>")
        .selectExpr("lang", "posexplode(profile) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(*exprs("sum(value) AS value"))
        .limit((MAX_LANGUAGES + 1) * dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    _check_language_count(len(sums) // dimensions)
    prototypes = sums["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(sums["lang"].unique().to_pylist(), prototypes, seed)


def _check_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The language column has more than {MAX_LANGUAGES} different values"
        )


def identify_languages(
    documents: DataFrame,
    model: LanguageProfiles,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, nearest language (`lang_pred`) and cosine similarity (`score`).

    Negative scores are clipped to 0, and ties are broken by language name. A text that is null or
    has no letters gets `und` with a score of 0, as do all texts if the model is empty. Ids are
    passed through unchanged, other columns are ignored, and no shuffle is required.
    """
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    dimensions = model.prototypes.shape[1]
    seed = model.seed
    broadcast_prototypes = documents.sparkSession.sparkContext.broadcast(
        _l2_normalize(model.prototypes)
    )

    def predict(batches):
        profiler = TrigramProfiler(dimensions, seed)
        prototypes = broadcast_prototypes.value
        for chunk in split_batches(batches):
            profiles = profiler.bundle(
                chunk["text"], np.arange(len(chunk), dtype=np.int32)
            )
            similarities = _l2_normalize(profiles) @ prototypes.T
            undetermined = np.where(profiles.any(axis=1), -np.inf, np.inf)
            nearest = np.column_stack([similarities, undetermined]).argmax(axis=1)
            scores = similarities.max(axis=1, initial=0).clip(max=1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": labels.take(nearest),
                    "score": scores,
                }
            )

    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving all-zero rows unchanged."""
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
