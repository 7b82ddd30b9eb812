import bisect
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.errors import MissingSourceError, UnsafeTargetError
from landfall.llm import queries
from landfall.llm.katz import parcels, sorting
from landfall.llm.katz.discounts import compute_discounts
from landfall.llm.katz.model import KatzModel
from landfall.llm.katz.scoring import score_documents
from landfall.llm.katz.training import train_language_model
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.faults import inject_task_failures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_edge_case_texts,
    generate_text,
    run_reference_sql,
    words_of,
)

# One context is followed by hundreds of distinct words, so its n-grams span several shards.
HOT_CONTEXT_TEXT = " ".join(
    f"very hot {word}" for word in generate_text(7, 1500).split()
)
TRAINING_TEXTS = [
    *(generate_text(seed, 150, 2000) for seed in range(1, 60)),
    *EDGE_CASE_TEXTS,
    HOT_CONTEXT_TEXT,
]
TRAINING_TEXTS += ["always the same"] * 9


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())

    def events(self, text):
        padded = [None] * (self.order - 1) + words_of(text) + [""]
        ngrams = zip(*(padded[start:] for start in range(self.order)), strict=False)
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discounted(self, count, count_of_counts):
        if count > 5 or 6 * count_of_counts[6] >= count_of_counts[1]:
            return count
        cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
        good_turing = (count + 1) * count_of_counts[count + 1] / count_of_counts[count]
        discount_ratio = (good_turing / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return count * discount_ratio if 0 < discount_ratio < 1 else count

    def probability(self, context, word):
        if context not in self.followers:
            return self.probability(context[1:], word)
        if context not in self.weights:
            counts = self.followers[context]
            discounted_counts = {
                w: self.discounted(n, self.spectra[len(context)])
                for w, n in counts.items()
            }
            total = counts.total() + (discounted_counts == counts)
            probs = {w: n / total for w, n in discounted_counts.items()}
            lower_order_mass = (
                sum(self.probability(context[1:], w) for w in probs) if context else 0
            )
            self.weights[context] = probs, (1 - sum(probs.values())) / (
                1 - lower_order_mass
            )
        probs, backoff = self.weights[context]
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Train a model with many small shards and a mostly unranked vocabulary."""
    model_dir = str(tmp_path_factory.mktemp("katz") / "a model")
    train_language_model(
        documents(spark, TRAINING_TEXTS), model_dir, shard_tokens=700, ranked_words=40
    )
    return KatzModel.load(spark, model_dir)


def test_scores_match_reference_model(spark, model):
    unseen_texts = [
        generate_text(99, 400),
        "very hot a very hot zzz hot hot",
        "always the other",
    ]
    texts = [*TRAINING_TEXTS, *get_edge_case_texts(), *unseen_texts]
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    vocabulary = reference.followers[()]
    expected = [
        (
            doc_id,
            len(words) + 1,
            sum(word in vocabulary for word in words) + 1,
            reference.score(text),
        )
        for doc_id, (text, words) in enumerate(
            zip(texts, map(words_of, texts), strict=True)
        )
    ]
    scores_df = score_documents(documents(spark, texts), model)
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "n_tokens", "n_known", "score"),
        expected,
    )


def test_stored_probabilities_sum_to_one_for_every_context(spark, model, configure):
    configure("spark.sql.parquet.enableVectorizedReader", "false")
    probs = defaultdict(dict)
    backoffs = {}
    shards = defaultdict(set)
    for order in (1, 2, 3):
        for row in spark.read.parquet(f"{model.folder}/order={order}").collect():
            context = row[: order - 1]
            probs[context][row.word] = 10**row.log_prob
            shards[context].add(row.shard)
            if row.log_backoff is not None:
                backoffs[context] = 10**row.log_backoff

    assert max(len(shards[context]) for context in probs if len(context) == 2) > 1
    for context, word_probs in probs.items():
        lower_order_mass = (
            math.fsum(probs[context[:-1]][word] for word in word_probs)
            if context
            else 0
        )
        total = math.fsum(word_probs.values()) + backoffs[context] * (
            1 - lower_order_mass
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 4])
def test_non_default_orders_match_reference_with_task_retries(spark, tmp_path, order):
    train_texts = TRAINING_TEXTS[:20]
    train_df = inject_task_failures(documents(spark, train_texts))
    texts = [train_texts[0], generate_text(99, 100), None]
    reference = ReferenceKatzModel(train_texts, order)
    scores_df = score_documents(
        documents(spark, texts),
        train_language_model(train_df, str(tmp_path), order=order),
    )
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "score"),
        enumerate(map(reference.score, texts)),
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    held_out = [row for row in scores if zlib.crc32(str(row.doc_id).encode()) % 10 == 0]
    assert held_out == [row for row in scores if row.held_out]
    held_out_ids = pa.table({"doc_id": [row.doc_id for row in held_out]})
    counts = [(row.doc_id, *row[2:6]) for row in scores]
    assert_same_rows(
        counts, run_reference_sql(sample_dir, "unigram_scores", held_out=held_out_ids)
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_scores_are_summed_by_id_including_null_ids(spark, model):
    docs_df = documents(spark, ["a e"] * 5, [None, -5, 2**63 - 1, 3, 3])
    row_score = ReferenceKatzModel(TRAINING_TEXTS, 3).score("a e")
    expected = [
        (None, 3, row_score),
        (-5, 3, row_score),
        (2**63 - 1, 3, row_score),
        (3, 6, 2 * row_score),
    ]
    assert_same_rows(
        collect_sorted_rows(
            score_documents(docs_df, model), "doc_id", "n_tokens", "score"
        ),
        expected,
    )
    assert score_documents(documents(spark, []), model).count() == 0


def test_model_trained_on_empty_input_treats_all_words_as_unknown(spark, tmp_path):
    empty_model = train_language_model(documents(spark, []), str(tmp_path))
    assert collect_sorted_rows(
        score_documents(documents(spark, ["a b"]), empty_model)
    ) == [(0, 3, 0, 0, 0, 1)]


def test_rejects_overwriting_existing_model_and_loading_incomplete_model(
    spark, model, tmp_path
):
    with pytest.raises(UnsafeTargetError):
        train_language_model(documents(spark, ["a"]), model.folder)
    with pytest.raises(MissingSourceError):
        KatzModel.load(spark, str(tmp_path))


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 42])
    assert compute_discounts(count_of_counts) @ count_of_counts == pytest.approx(1000)
    assert not compute_discounts(np.zeros(7, dtype=int)).any()


LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@settings(deadline=None)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS, st.floats(-9, 9)), min_size=1))
def test_pack_and_unpack_entries_round_trip(rows):
    *keys, numbers, values = map(np.array, zip(*rows, strict=True))
    entries = parcels.Entries(np.array(keys), numbers, values).in_order()
    unpacked = parcels.unpack_entries(
        parcels.pack_entries(entries, cuts=np.array([[1, 3, 2**40]]))
    )
    assert all(map(np.array_equal, unpacked, entries))


IDS = st.sampled_from([0, 1, 2**20 - 1, 2**62, 2**63 - 1])
NGRAMS = st.lists(st.tuples(*[IDS] * 5), min_size=1)


@settings(deadline=None)
@given(NGRAMS, NGRAMS)
def test_ngrams_wider_than_64_bits_sort_and_search_lexicographically(ngrams, probes):
    distinct, counts = sorting.count_distinct_ngrams(np.array(ngrams).T)
    assert list(zip(map(tuple, distinct.T), counts, strict=True)) == sorted(
        Counter(ngrams).items()
    )

    expected = [bisect.bisect_left(sorted(set(ngrams)), probe) for probe in probes]
    indices, is_found = sorting.search(distinct, np.array(probes).T)
    assert (list(indices), list(is_found)) == (
        expected,
        [probe in ngrams for probe in probes],
    )
    assert (
        list(sorting.find_shard_offsets(distinct, np.array(probes).T)[1:-1]) == expected
    )
