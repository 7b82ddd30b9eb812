import pytest

from landfall.llm import exact_dedup, queries
from landfall.llm.corpus import filter_kept_documents
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.groups import with_group_aggregates
from tests.builders import plan_of, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, run_reference_sql


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert_same_rows(result_df.collect(), run_reference_sql(sample_dir, "exact_copies"))


@pytest.mark.usefixtures("like_a_cluster")
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    long_text = generate_text(1, 50_000)
    texts = [
        "a b",
        "ab",
        "a\tb",
        "a b",
        None,
        "",
        " \v",
        long_text + "x",
        long_text + "y",
        long_text + " y",
    ]
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, texts))) == [
        (0, 0, 3, True),
        (1, 0, 3, False),
        (2, 0, 3, False),
        (3, 3, 1, True),
        (4, 6, 3, False),
        (5, 6, 3, False),
        (6, 6, 3, True),
        (7, 7, 1, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, ["x", "x", "x", "only", "other"], [1, 1, None, 2, 2])
    result_df = find_exact_duplicates(docs_df)
    assert collect_sorted_rows(result_df) == [
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (2, 2, 1, True),
    ]
    deduplicated_df = filter_kept_documents(docs_df, result_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "x"),
        (2, "only"),
        (2, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.usefixtures("like_a_cluster")
def test_only_candidates_are_fully_hashed_without_python_udfs_or_shuffle(
    spark, monkeypatch
):
    checkpointed_dfs = []
    checkpoint = exact_dedup.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(exact_dedup, "checkpoint", checkpoint_spy)
    texts = ["own length", "abcd", "abce", "xbcd"]
    result_df = find_exact_duplicates(
        checkpoint(documents(spark, texts)), prefix_characters=2
    )
    assert collect_sorted_rows(checkpointed_dfs[-1], "doc_id") == [(1,), (2,)]
    assert ") Exchange" not in plan_of(checkpointed_dfs[-1])
    for plan in map(plan_of, [*checkpointed_dfs, result_df]):
        assert not any(
            operator in plan for operator in ("EvalPython", "InArrow", "InPandas")
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, id) AS key"
    )
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], "max(doc_id) AS last", having="group_size > 1"
    )
    partition_sizes = collect_sorted_rows(
        aggregated_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert set(collect_sorted_rows(aggregated_df, "group_size", "last")) == {
        (3000, 8997)
    }
    assert max(size for _, size in partition_sizes) < 1700
