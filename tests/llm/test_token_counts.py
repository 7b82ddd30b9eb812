import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from landfall.llm import queries
from landfall.llm.corpus import get_tokenizer_path
from landfall.llm.token_counts import LengthTable, count_tokens
from tests.builders import plan_of, collect_sorted_rows
from tests.llm.corpora import documents, get_edge_case_texts, read_parquet_rows


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(queries.PIECE_TOKENIZER)


def reference_token_counts(model_file, texts):
    processor = SentencePieceProcessor(model_file=model_file)
    return [
        (len((text or "").encode()), len(processor.encode(text or "")))
        for text in texts
    ]


def test_query_matches_sentencepiece_without_shuffle(spark, sample_dir, model_file):
    rows = sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = reference_token_counts(model_file, [row["text"] for row in rows])
    counts_df = queries.document_token_counts(spark, sample_dir)
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (size, n, n > 4096) for size, n in expected
    ]
    assert "Exchange" not in plan_of(counts_df)


@pytest.mark.parametrize("sizes", [{}, {"table_entries": 0, "cache_entries": 5}])
def test_edge_case_texts_match_sentencepiece_via_lookup_table_or_cache(
    spark, model_file, sizes
):
    choices = random.Random(1).choices
    fragments = [
        " ",
        " ",
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "é",
        "漢",
        "🙂",
        "1",
        ";",
        "<s>",
        "\0",
    ]
    texts = [
        *get_edge_case_texts(),
        *("".join(choices(fragments, k=n % 40)) for n in range(2000)),
    ]
    counts_df = count_tokens(documents(spark, texts), model_file, **sizes)
    assert [
        row[1:] for row in collect_sorted_rows(counts_df)
    ] == reference_token_counts(model_file, texts)


def test_handles_duplicate_rows_nulls_and_empty_input(spark, model_file):
    counts_df = count_tokens(documents(spark, ["the"] * 3, [None, 1, 1]), model_file)
    assert collect_sorted_rows(counts_df) == [(None, 3, 1), (1, 3, 1), (1, 3, 1)]
    assert collect_sorted_rows(count_tokens(documents(spark, [None]), model_file)) == [
        (0, 0, 0)
    ]
    assert count_tokens(documents(spark, []), model_file).count() == 0


def test_invalid_utf8_counts_as_replacement_character(spark, model_file):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    counts = collect_sorted_rows(
        count_tokens(invalid_df, model_file), "n_bytes", "n_tokens"
    )
    assert counts == reference_token_counts(model_file, ["a\N{REPLACEMENT CHARACTER}"])


@given(st.dictionaries(st.integers(-20, 20).map(lambda n: 16 * n), st.integers(1, 255)))
def test_length_table_handles_hash_collisions(entries):
    table = LengthTable.of(
        np.array(list(entries), np.int64), np.array(list(entries.values()))
    )
    keys = np.arange(-330, 330)
    assert table.get(keys).tolist() == [entries.get(key, 0) for key in keys]
