"""Language identification tests. All sentences are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from landfall.llm import language_id, queries
from landfall.llm.language_id import (
    TrigramProfiler,
    identify_languages,
    fit_language_profiles,
)
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    get_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SENTENCES = [
    ("en", "The weather there is rather wet, and the other travellers think so too."),
    (
        "de",
        "Die Reisenden sprechen nicht über das schlechte Wetter, sondern über Bücher.",
    ),
    ("ru", "Путешественники говорят о погоде и о хороших книгах."),
]


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        frame(spark, {"lang": "string", "text": "string"}, rows)
    )


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = queries.document_languages(spark, sample_dir).join(
        labelled_df, "doc_id"
    )
    metric_exprs = (
        "count(*)",
        "avg(int(lang = lang_pred)) FILTER (WHERE held_out)",
        "min(score)",
    )
    ((row_count, accuracy, min_score),) = collect_sorted_rows(
        predictions_df, *metric_exprs
    )
    assert row_count == labelled_df.count() and accuracy > 0.98 and min_score >= 0


def test_profile_equals_sum_of_trigram_vectors():
    texts = ["Ab, ba!", "", "12", "Ünd 漢字 x", generate_text(1, 3000)]
    profiler = TrigramProfiler(dimensions=200, seed=3)
    profiles = profiler.bundle(pa.array(texts), np.arange(len(texts)))
    for text, profile in zip(texts, profiles, strict=True):
        normalized = "\0\0" + "".join(
            f"{word}\0" for word in regex.findall(r"\p{L}+", text.lower())
        )
        vectors = profiler.letter_vectors(np.array(list(map(ord, normalized)))).astype(
            int
        )
        trigram_vectors = (
            np.roll(vectors[:-2], 2, axis=1)
            * np.roll(vectors[1:-1], 1, axis=1)
            * vectors[2:]
        )
        assert profile.tolist() == trigram_vectors.sum(axis=0).tolist()


def test_ignores_invalid_training_rows_and_breaks_ties_alphabetically(spark):
    extra_rows = [
        (None, "no language"),
        ("xx", None),
        ("yy", "123"),
        ("zz", LABELLED_SENTENCES[0][1]),
    ]
    profiles = fit_language_profiles(
        make_labelled_df(
            spark, [*LABELLED_SENTENCES, LABELLED_SENTENCES[1], *extra_rows]
        )
    )
    assert profiles.languages == ["de", "en", "ru", "zz"]
    texts = ["THE OTHER WEATHER", "nicht schlecht", "о книгах", "о книгах"]
    predictions_df = identify_languages(
        documents(spark, texts, [None, 1, 2, 2]), profiles
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (None, "en"),
        (1, "de"),
        (2, "ru"),
        (2, "ru"),
    ]


def test_only_texts_without_letters_are_undetermined(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, LABELLED_SENTENCES))
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, get_edge_case_texts()), profiles)
    )
    for text, (_, language, score) in zip(
        get_edge_case_texts(), predictions, strict=True
    ):
        assert (language == "und") == (not regex.search(r"\p{L}", text or ""))
        assert 0 <= score <= (language != "und")


def test_handles_empty_inputs(spark):
    empty_profiles = fit_language_profiles(make_labelled_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["text"]), empty_profiles)
    ) == [(0, "und", 0)]
    assert identify_languages(documents(spark, []), empty_profiles).count() == 0


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(Exception, match="more than 2 different"):
        fit_language_profiles(make_labelled_df(spark, LABELLED_SENTENCES))
