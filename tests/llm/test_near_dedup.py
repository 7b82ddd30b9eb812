from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import queries
from landfall.llm.near_dedup.classes import find_near_duplicates
from landfall.llm.near_dedup.sketches import (
    SimilarityConfig,
    compute_band_keys,
    compute_shingle_sets,
    sketch,
)
from landfall.llm.near_dedup.verification import compute_jaccard_matches
from tests.builders import reference_connected_components, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    get_edge_case_texts,
    generate_text,
    run_reference_sql,
    words_of,
)


def get_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_near_dedup(texts, config):
    shingle_sets = [get_shingles(text, config.shingle_words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id, _ in components
    ]


def generate_set_pairs(num_pairs, num_shared, num_unique):
    elements = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype="u8"
    )
    return list(elements[:, : num_shared + num_unique]), list(elements[:, num_unique:])


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_same_rows(
        result_df.collect(), run_reference_sql(sample_dir, "near_duplicate_classes")
    )


def test_edge_cases_transitive_chains_and_threshold_ties_match_brute_force(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 31)]
    texts = [
        *get_edge_case_texts(),
        *get_edge_case_texts(),
        replace_random_words(get_edge_case_texts()[-1], 1, 500),
        "A  B",
        "a b",
        *chain,
    ]
    expected = brute_force_near_dedup(texts, SimilarityConfig())
    # Chain texts offset by ten words share 80 of 100 shingles, exactly the Jaccard threshold.
    assert [kept for *_, kept in expected[-4:]] == [True, False, False, True]
    assert (
        collect_sorted_rows(find_near_duplicates(documents(spark, texts))) == expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_large_buckets_split_across_blocks_lose_no_edges(spark):
    original = generate_text(1, 150)
    passage = generate_text(2, 80)
    edited_texts = [replace_random_words(original, seed, 3) for seed in range(60)]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, 22)}" for seed in range(100, 160)
    ]
    near_duplicates = [
        f"{text} more" for text in (*edited_texts[::4], *shared_prefix_texts[::4])
    ]
    texts = [*edited_texts, *shared_prefix_texts, *near_duplicates, *[passage] * 70]
    result_df = find_near_duplicates(documents(spark, texts), block_documents=3)
    assert collect_sorted_rows(result_df) == brute_force_near_dedup(
        texts, SimilarityConfig()
    )


def test_handles_duplicate_and_null_ids(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    texts = [first, first, first, f"{first} end", second, f"{second} end"]
    result_df = find_near_duplicates(documents(spark, texts, [None, 1, 1, 2, 2, 3]))
    assert collect_sorted_rows(result_df, "doc_id", "component_id", "kept") == [
        (None, None, True),
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [text or "" for text in get_edge_case_texts()] + [
        "a a",
        "a a a a a a a",
        "a b a b a b a b",
    ]
    sizes = [len(shingles) for shingles in compute_shingle_sets(pa.array(texts), width)]
    assert sizes == [len(get_shingles(text, width)) for text in texts]


def test_single_element_set_fills_every_sketch_coordinate():
    assert (sketch([np.array([7], np.uint64)], 256) < np.iinfo(np.uint64).max).all()


@pytest.mark.parametrize(("common", "own"), [(2, 1), (40, 20), (2000, 1000)])
def test_jaccard_estimate_is_unbiased_and_as_precise_as_standard_minhash(common, own):
    left_sketches, right_sketches = (
        sketch(sets, 128) for sets in generate_set_pairs(400, common, own)
    )
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.25 / 128)


@pytest.mark.parametrize(("common", "own"), [(8, 1), (400, 50)])
def test_pairs_at_threshold_share_an_lsh_band(common, own):
    config = SimilarityConfig()
    left_keys, right_keys = (
        compute_band_keys(sketch(sets, config.coordinates), config)
        for sets in generate_set_pairs(2000, common, own)
    )
    assert (left_keys == right_keys).any(axis=1).all()


def test_verification_is_exact_across_column_blocks():
    sets = [
        np.arange(start, start + 18_000, dtype=np.uint64) for start in (0, 2000, 4001)
    ]
    assert compute_jaccard_matches(sets, 80).tolist() == [
        [1, 1, 0],
        [1, 1, 0],
        [0, 0, 1],
    ]
