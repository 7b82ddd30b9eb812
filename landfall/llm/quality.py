"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each text is converted to a small feature vector. The good and bad classes are each modelled as a
Gaussian whose covariance is shrunk towards the pooled covariance and a spherical target. The score
is the logistic function of the difference between the two log densities, including class priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sqltext import exprs, quoted
from landfall.llm.arrays import sizes_to_segment_ids, lag_within_segments
from landfall.llm.corpus import (
    select_id_and_text,
    configure_arrow_batch_size,
    sanitize_text,
)
from landfall.llm.texts import (
    all_characters,
    to_code_points,
    split_batches,
    split_words,
)

FEATURE_NAMES = (
    "words",
    "word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "exclamation_share",
    "line_break_share",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
)
SCORE_THRESHOLD = 0.5

_SHORT_WORD_BYTES = 3
_WORD_BITS = 44
# Additive smoothing: features are computed as if typical words were appended to each text, so very
# short texts don't get extreme ratios by chance. Values: word count, word length, short word count.
_ADDED_WORDS = 20
_ADDED_WORD_LENGTH = 5
_ADDED_SHORT_WORDS = 6
_MAX_CHUNK_BYTES = 2**20
_CHARACTER_CLASSES = (
    _SYMBOL,
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _LINE_BREAK,
    _STOP,
    _EXCLAMATION,
) = range(8)


class TextFeatureExtractor:
    """Computes the document-level features listed in `FEATURE_NAMES`."""

    def __init__(self):
        characters = all_characters()
        self._kinds = np.full(len(characters), _SYMBOL, dtype=np.uint8)
        self._kinds[np.char.isalpha(characters)] = _LETTER
        self._kinds[np.char.isupper(characters)] = _CAPITAL
        self._kinds[np.char.isdigit(characters)] = _DIGIT
        self._kinds[np.char.isspace(characters)] = _SPACE
        for char_class, class_chars in (
            (_LINE_BREAK, "\n"),
            (_STOP, ".,;:。、"),
            (_EXCLAMATION, "!?"),
        ):
            self._kinds[list(map(ord, class_chars))] = char_class

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text.

        Sizes are log-transformed and ratios are arcsine-transformed to stabilise their variance.
        """
        num_texts = len(texts)
        code_points, lengths = to_code_points(texts)
        flat_indices = (
            sizes_to_segment_ids(lengths) * len(_CHARACTER_CLASSES)
            + self._kinds[code_points]
        )
        class_counts = (
            np.bincount(flat_indices, minlength=num_texts * len(_CHARACTER_CLASSES))
            .reshape(num_texts, -1)
            .T
        )

        words = split_words(texts)
        rows = sizes_to_segment_ids(words.per_text)
        repeats_previous = words.fingerprints == lag_within_segments(
            words.fingerprints, words.per_text, 0
        )
        row_word_keys = (
            rows.astype(np.int64) << _WORD_BITS | words.fingerprints & 2**_WORD_BITS - 1
        )
        row_word_keys, frequencies = np.unique(row_word_keys, return_counts=True)
        top_word_repeats = np.zeros(num_texts, dtype=np.int64)
        np.maximum.at(top_word_repeats, row_word_keys >> _WORD_BITS, frequencies - 1)

        word_count = words.per_text + _ADDED_WORDS
        char_count = lengths + _ADDED_WORDS * (_ADDED_WORD_LENGTH + 1)
        whitespace_count = (
            class_counts[_SPACE] + class_counts[_LINE_BREAK] + _ADDED_WORDS
        )
        size_features = [word_count, (char_count - whitespace_count) / word_count]
        char_features = class_counts[
            [_CAPITAL, _DIGIT, _SYMBOL, _STOP, _EXCLAMATION, _LINE_BREAK]
        ]
        word_features = [
            np.bincount(rows[words.sizes <= _SHORT_WORD_BYTES], minlength=num_texts)
            + _ADDED_SHORT_WORDS,
            words.per_text
            - np.bincount(row_word_keys >> _WORD_BITS, minlength=num_texts),
            top_word_repeats,
            np.bincount(rows[repeats_previous], minlength=num_texts),
        ]
        ratios = np.vstack([char_features / char_count, word_features / word_count])
        return np.vstack([np.log1p(size_features), np.arcsin(np.sqrt(ratios))]).T


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. The covariance is factored once, so a density is one matrix product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_cholesky)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Log prior odds of a good text and the class Gaussians (None unless training saw both classes)."""

    log_prior_odds: float
    bad: Gaussian | None = None
    good: Gaussian | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = np.full(len(features), self.log_prior_odds)
        if self.good and self.bad:
            log_odds += self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def extract_quality_features(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return `doc_id` and the feature vector (`statistics`) for every row, without a shuffle.

    Null texts are treated as empty, ids pass through unchanged, and other columns are ignored.
    """

    def extract_features(batches):
        extractor = TextFeatureExtractor()
        for chunk in split_batches(batches, _MAX_CHUNK_BYTES):
            values = extractor.measure(chunk["text"]).ravel()
            offsets = np.arange(0, len(values) + 1, len(FEATURE_NAMES), dtype=np.int32)
            features = pa.ListArray.from_arrays(offsets, values)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "statistics": features})

    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, id_column, text_column)
    return texts.mapInArrow(extract_features, "doc_id long, statistics array<double>")


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    pooling: float = 0.25,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all documents in `features` that are labelled 1 (good) or 0 (bad).

    Each class covariance is blended with the pooled within-class covariance by `pooling`, then
    shrunk by `shrinkage` towards a spherical covariance with the same trace, with each feature
    standardised by its overall variance.

    Other labels and null ids are ignored, and repeated labels are deduplicated. If either class is
    missing, every text scores the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling and shrinkage are shares, and shrinkage must be above 0"
        )
    numeric_labels = labels.selectExpr(
        "doc_id", f"double({quoted(label_column)}) AS label"
    )
    moments = _compute_class_moments(
        features.join(numeric_labels.filter("label IN (0, 1)").distinct(), "doc_id")
    )
    class_counts = moments[:, 0, 0]
    log_prior_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(log_prior_odds)

    means, covariances = zip(*map(_compute_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=class_counts)
    # Variance floors keep the covariances invertible when a feature or a whole class is constant.
    variances = np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[1]).clip(
        min=1e-4
    )

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        scale = max(np.mean(np.diag(blended) / variances), 1e-4)
        return (1 - shrinkage) * blended + shrinkage * scale * np.diag(variances)

    return QualityModel(
        log_prior_odds, *map(Gaussian.of, means, map(regularise, covariances))
    )


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= 0.5) for every row."""

    def score_batches(batches):
        for batch in batches:
            scores = model.probability(_to_feature_matrix(batch["statistics"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = features.select("doc_id", "statistics").mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.selectExpr("*", f"int(score >= {SCORE_THRESHOLD}) AS predicted")


def filter_by_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Keep the rows that the model predicts to be good. Preserves all columns and does not shuffle."""

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TextFeatureExtractor()
        for chunk in split_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches),
            _MAX_CHUNK_BYTES,
        ):
            yield pa.array(model.probability(extractor.measure(chunk["text"])))

    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(
        score(F.expr(sanitize_text(text_column))) >= SCORE_THRESHOLD
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer product of `[1, *features]` per class, giving the count, sums and cross-products."""
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def aggregate_partition(batches):
        totals = np.zeros(shape)
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
            )
            for label, total in enumerate(totals):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                total += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})

    partial_sums = labelled.select("label", "statistics").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    moments = np.zeros(shape)
    for flat_index, value in (
        partial_sums.groupBy("cell").agg(*exprs("sum(value)")).collect()
    ):
        moments.flat[flat_index] = value
    return moments


def _compute_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
