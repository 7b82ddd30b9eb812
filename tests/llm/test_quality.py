import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import quality, queries
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    get_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [
    f"{generate_text(seed, 60 + 9 * seed).capitalize()}." for seed in range(30)
]
# Synthetic copies, deliberately corrupted for these tests.
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:6]
]
LOW_QUALITY_TEXTS += [text.replace(" ", "### ") for text in HIGH_QUALITY_TEXTS[6:12]]
QUALITY_LABELS = list(
    enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))
)


def fit_model(
    spark, label_rows, texts=(*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS), **options
):
    labels_df = add_conflicting_columns(
        frame(spark, {"doc_id": "bigint", "quality": "int"}, label_rows)
    )
    features_df = quality.extract_quality_features(documents(spark, texts))
    return quality.fit_quality_model(features_df, labels_df, **options)


def score_texts(spark, model, texts, ids=None):
    features_df = quality.extract_quality_features(documents(spark, texts, ids))
    return collect_sorted_rows(quality.score_quality(features_df, model))


def test_held_out_accuracy_per_class(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    low_quality, high_quality = collect_sorted_rows(
        predictions_df.groupBy("quality").avg("predicted")
    )
    assert low_quality[1] < 0.05 and high_quality[1] > 0.97


def test_scores_match_numpy_reference_despite_duplicate_and_invalid_labels(spark):
    features = quality.TextFeatureExtractor().measure(
        pa.array([*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS])
    )
    scale = np.sqrt(features.var(axis=0).clip(min=1e-4))
    class_features = (
        features[len(HIGH_QUALITY_TEXTS) :] / scale,
        features[: len(HIGH_QUALITY_TEXTS)] / scale,
    )
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_features
    ) / len(features)
    test_points = np.linspace(class_features[0][0], class_features[1][0], 200)
    log_densities = []
    for samples in class_features:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(blended_cov).mean() * np.eye(
            len(scale)
        )
        centered = test_points - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_densities.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    label_rows = [
        *QUALITY_LABELS,
        *QUALITY_LABELS[:3],
        (None, 0),
        (0, None),
        (1, 7),
        (999, 0),
    ]
    model = fit_model(spark, label_rows, pooling=0.3, shrinkage=0.2)
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert ((expected > 0.01) & (expected < 0.99)).any()
    assert model.probability(test_points * scale) == pytest.approx(expected, abs=1e-6)


def test_edge_case_rows_are_scored_and_filter_matches_predictions(spark):
    model = fit_model(spark, QUALITY_LABELS)
    texts = [
        *get_edge_case_texts(),
        HIGH_QUALITY_TEXTS[0],
        HIGH_QUALITY_TEXTS[0],
        LOW_QUALITY_TEXTS[0],
    ]
    ids = [*range(len(texts) - 3), None, None, 99]
    scored_rows = score_texts(spark, model, texts, ids)
    assert len(scored_rows) == len(texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored_rows
    )
    assert [scored_rows[0][2], scored_rows[1][2], scored_rows[-1][2]] == [1, 1, 0]

    docs_df = documents(spark, texts, ids)
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scored_rows if predicted
    ]


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), (QUALITY_LABELS[:3], 0.8), (QUALITY_LABELS[-3:], 0.2)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    scored_rows = score_texts(spark, fit_model(spark, marks), ["any"])
    assert scored_rows == [(0, pytest.approx(score), score >= 0.5)]


def test_identical_class_examples_tie_and_empty_input_returns_no_rows(spark):
    model = fit_model(spark, [(0, 0), (1, 1)], ["same", "same"])
    assert score_texts(spark, model, ["same"]) == [(0, 0.5, 1)]
    assert score_texts(spark, model, []) == []
