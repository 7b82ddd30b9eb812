import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

CLEAN_TEXTS = [
    f"{generate_text(seed, 200 + 9 * seed).capitalize()}." for seed in range(30)
]
# Synthetic texts, deliberately corrupted for these tests.
JUNK_TEXTS = [
    generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(40, 46)
]
BENCHMARK_ITEM = generate_text(77, 30)
INJECTED_DOCS = {
    100: CLEAN_TEXTS[0],
    101: replace_random_words(CLEAN_TEXTS[1], 1, 1),
    102: replace_random_words(CLEAN_TEXTS[1], 2, 2),
    103: f"{generate_text(50, 150).capitalize()} {BENCHMARK_ITEM} {generate_text(51, 150)}.",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(CLEAN_TEXTS + JUNK_TEXTS))
    label_rows = [(doc_id, int(text in CLEAN_TEXTS)) for doc_id, text in texts.items()]
    tables = {
        "documents": (
            {"doc_id": "bigint", "text": "string"},
            (texts | INJECTED_DOCS).items(),
        ),
        "labels": ({"doc_id": "bigint", "quality": "int"}, label_rows),
        "benchmark": ({"item_id": "bigint", "text": "string"}, [(0, BENCHMARK_ITEM)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_pipeline_stages(spark, docs_df, corpus_dir, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        yield docs_df


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_by_stage, input_ids = [], set(collect_sorted_rows(docs_df, "doc_id"))
    for stage_df in run_pipeline_stages(spark, docs_df, corpus_dir, tmp_path):
        output_ids = set(collect_sorted_rows(stage_df, "doc_id"))
        dropped_by_stage.append(sorted(doc_id for (doc_id,) in input_ids - output_ids))
        input_ids = output_ids
    assert dropped_by_stage == [list(range(30, 36)), [100], [101, 102], [103], []]


def test_sample_run_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_dir
):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    assert encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    labelled_df = spark.read.parquet(f"{sample_dir}/labels.parquet").join(
        encoded_df, "doc_id", "left"
    )
    retention_df = labelled_df.selectExpr(
        "quality", "int(n_tokens IS NOT NULL) AS kept"
    )
    low_quality, high_quality = collect_sorted_rows(
        retention_df.groupBy("quality").avg("kept")
    )
    assert low_quality[1] < 0.03 and high_quality[1] > 0.8


@pytest.mark.parametrize(
    "texts",
    [[], [CLEAN_TEXTS[0], CLEAN_TEXTS[0], CLEAN_TEXTS[1], *EDGE_CASE_TEXTS]],
    ids=len,
)
def test_all_stages_handle_edge_case_rows_and_extra_columns(
    spark, corpus_dir, tmp_path, texts
):
    docs_df = documents(
        spark, texts, [-1, -1, None, *range(len(EDGE_CASE_TEXTS))][: len(texts)]
    )
    *filtered_dfs, encoded_df = run_pipeline_stages(
        spark, docs_df, corpus_dir, tmp_path
    )
    assert all(stage_df.columns == docs_df.columns for stage_df in filtered_dfs)
    assert collect_sorted_rows(
        encoded_df.filter("doc_id IS NULL OR doc_id < 0"), "doc_id"
    ) == ([(None,), (-1,)] if texts else [])
