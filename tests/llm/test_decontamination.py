"""Benchmark decontamination tests. All questions are synthetic, not from any real benchmark."""

import re

import pytest

from landfall.llm import queries
from landfall.llm.decontamination import find_benchmark_items, flag_contaminated
from tests.builders import frame, plan_of, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    get_edge_case_texts,
    generate_text,
    count_shuffled_rows,
    read_parquet_rows,
    add_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market while {b} walks {y} {u} to the mill. "
    "Later {c} walks another {z} {u}, so how much farther has {d} gone than {e}?"
)


def make_question(a="Ann", b="Bob", x="3", y="12", u="miles", **overrides):
    return QUESTION_TEMPLATE.format(
        **{"c": a, "d": a, "e": b, "z": x} | overrides, a=a, b=b, x=x, y=y, u=u
    )


def numbers(start, count):
    return ", ".join(map(str, range(start, start + count)))


def benchmark(spark, *items):
    return add_conflicting_columns(
        frame(spark, {"item_id": "bigint", "text": "string"}, items)
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = list(map(normalize_text, read_parquet_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_parquet_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(count for _, count in expected)
    flags_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(flags_df, "doc_id", "n_items") == expected
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(flags_df))


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_substituted_values_match_only_when_consistent(
    spark, configure, broadcast_limit
):
    configure("spark.landfall.broadcastLimitBytes", broadcast_limit)
    texts = [
        f"two words {make_question()} and more",
        make_question("Émile", "Zoe", "1,250.5", "seven", "km"),
        make_question().upper(),
        make_question().lower().replace(" ", " -\n"),
        make_question("Al", "Bo", "5", "6", c="Cy", d="Di", e="Ed", z="8"),
        "Ann walks 3 miles to the market while it rains, and Bob stays at home with the dog.",
        f"{make_question('Cy', 'Di')} {make_question('Ed', 'Flo')}",
        make_question(c="Cy", d="Di", e="Ed", z="8"),
    ]
    matches_df = find_benchmark_items(
        documents(spark, texts), benchmark(spark, (7, make_question()))
    )
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "coverage", "reparameterised", "first_token"
    ) == [
        (0, 7, 1.0, False, 2),
        (1, 7, 1.0, True, 0),
        (2, 7, 1.0, False, 0),
        (3, 7, 1.0, False, 0),
        (6, 7, 1.0, True, 0),
        (7, 7, 16 / 30, False, 0),
    ]


def test_slot_heavy_item_matches_with_substituted_values(spark):
    template = "{} ran {} {u} in {} minutes. {} ran {} {u} in {} minutes. "
    template += "How many {u} did {} and {} run?"
    items_df = benchmark(
        spark,
        (1, template.format("Tom", 5, 40, "Sara", 3, 30, "Tom", "Sara", u="miles")),
        (2, "Convert 5 miles to km"),
    )
    texts = [
        template.format("Bob", 7, 50, "Lisa", 4, 35, "Bob", "Lisa", u="km"),
        "Bob ran 7 km in 50 minutes. Lisa ran 4 km in 35 minutes.",
        template.format("Bob", 7, 7, "Lisa", 7, 7, "Cy", "Di", u="km"),
        "Convert 12 pounds to kg",
    ]
    matches_df = find_benchmark_items(documents(spark, texts), items_df)
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == [
        (0, 1, 22, True),
        (1, 1, 14, True),
        (3, 2, 5, True),
    ]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_slot_runs_longer_than_window_match_in_full(spark, configure, broadcast_limit):
    configure("spark.landfall.broadcastLimitBytes", broadcast_limit)
    templates = ["Find the mean of {}", "{} have what median", "sort {} by their size"]
    items_df = benchmark(
        spark,
        *((i, template.format(numbers(0, 20))) for i, template in enumerate(templates)),
    )
    texts = [
        template.format(numbers(100, count))
        for count in (20, 12)
        for template in templates
    ]
    matches_df = find_benchmark_items(documents(spark, texts), items_df)
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "matched_tokens", "first_token", "last_token"
    ) == [
        (0, 0, 24, 0, 23),
        (1, 1, 23, 0, 22),
        (2, 2, 24, 0, 23),
        (3, 0, 16, 0, 15),
        (4, 1, 15, 0, 14),
        (5, 2, 15, 1, 15),
    ]


def test_span_with_few_literal_tokens_matches_only_verbatim(spark):
    item = f"what do {numbers(0, 9)} and {numbers(9, 9)} add up to"
    texts = [f"{numbers(start, 9)} and {numbers(start + 9, 9)}" for start in (0, 100)]
    matches_df = find_benchmark_items(
        documents(spark, texts), benchmark(spark, (1, item))
    )
    assert collect_sorted_rows(matches_df, "doc_id", "matched_tokens") == [(0, 19)]


def test_unrelated_value_list_does_not_prevent_adjacent_text_match(spark):
    template = "{} rolls a die and then asks {} to write down every result in a row: {}"
    items_df = benchmark(spark, (1, template.format("Ann", "Bob", "1 2 3 4 " * 4)))
    docs_df = documents(spark, [template.format("Cy", "Di", numbers(100, 16))])
    assert collect_sorted_rows(
        find_benchmark_items(docs_df, items_df), "doc_id", "matched_tokens"
    ) == [(0, 20)]


@pytest.mark.usefixtures("like_a_cluster")
def test_numeric_lists_do_not_cause_join_explosion(spark):
    items_df = benchmark(
        spark, *((i, f"Find the mean of {numbers(i, 20)}") for i in range(10))
    )
    matches_df = find_benchmark_items(documents(spark, [numbers(100, 5000)]), items_df)
    assert matches_df.collect() == []
    assert count_shuffled_rows(matches_df) < 1000


@pytest.mark.usefixtures("like_a_cluster")
def test_corpus_is_not_shuffled_when_benchmark_is_too_large_to_broadcast(spark):
    items = [(i, generate_text(1000 + i, 40)) for i in range(50)]
    texts = [
        f"{generate_text(0, 500)} {items[7][1]}",
        *(generate_text(seed, 500) for seed in range(1, 100)),
    ]
    matches_df = find_benchmark_items(documents(spark, texts), benchmark(spark, *items))
    assert [row[:3] for row in matches_df.collect()] == [(0, 7, 40)]
    assert count_shuffled_rows(matches_df) < 2 * 50 * 40


def test_partial_match_requires_13_tokens_and_tolerates_insertion(spark):
    words = generate_text(1, 40).split()
    excerpts = [words[5:17], words[5:18], [*words[:10], "aside", *words[10:20]]]
    docs_df = documents(spark, [" ".join(excerpt) for excerpt in excerpts])
    matches_df = find_benchmark_items(docs_df, benchmark(spark, (1, " ".join(words))))
    assert collect_sorted_rows(matches_df, "doc_id", "matched_tokens") == [
        (1, 13),
        (2, 20),
    ]


def test_short_items_match_only_in_full_and_slot_only_items_only_verbatim(spark):
    items_df = benchmark(
        spark, (1, "who wrote the ballad"), (2, "Yes"), (3, "1 2 3 4 5")
    )
    texts = [
        "and who wrote the ballad?",
        "who wrote the",
        "Yes",
        "5 6 7 8 9",
        "1, 2, 3, 4, 5",
    ]
    matches_df = find_benchmark_items(documents(spark, texts), items_df)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [(0, 1), (4, 3)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    items_df = benchmark(
        spark,
        (2, make_question()),
        (2, make_question()),
        (1, make_question()),
        (3, None),
        (4, ""),
    )
    texts = [
        *get_edge_case_texts(),
        f"{get_edge_case_texts()[-1]} {make_question()}",
        make_question(),
        make_question(),
    ]
    ids = [*range(len(texts) - 3), 77, 77, None]
    flags = collect_sorted_rows(
        flag_contaminated(documents(spark, texts, ids), items_df)
    )
    assert len(flags) == len(texts)
    assert [row for row in flags if row[1:] != (False, 0, None, 0, False)] == [
        (doc_id, True, 2, 1, 1.0, False) for doc_id in (None, 77, 77)
    ]


def test_handles_empty_documents_or_benchmark(spark):
    flags_df = flag_contaminated(documents(spark, [make_question()]), benchmark(spark))
    assert collect_sorted_rows(flags_df, "contaminated") == [(False,)]
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, (1, make_question()))
        ).count()
        == 0
    )
