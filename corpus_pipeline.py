"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last filters rows and preserves
all columns. Null text is treated as empty, and empty input produces empty output. Rows with the
same `doc_id` are kept or dropped together; see `filter_kept_documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import quality
from landfall.llm.bpe.coding import encode_documents
from landfall.llm.bpe.vocabulary import Vocabulary
from landfall.llm.corpus import (
    join_on_doc_id,
    filter_kept_documents,
    read_table,
    get_tokenizer_path,
)
from landfall.llm.decontamination import find_benchmark_items
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.near_dedup.classes import find_near_duplicates
from landfall.llm.near_dedup.sketches import SimilarityConfig
from landfall.llm.queries import WORD_TOKENIZER
from landfall.operators.snapshots import checkpoint, lookup_side
from landfall.sources.scratch import create_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    # Extracting features and fitting in one Spark stage would keep two Python workers per core alive.
    features_df = checkpoint(
        quality.extract_quality_features(read_table(spark, sf_dir, "documents"))
    )
    model = quality.fit_quality_model(features_df, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different numbers or names."""
    matches_df = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return join_on_doc_id(
        docs, lookup_side(matches_df.select("doc_id").distinct()), "left_anti"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and the SHA-256 hash of its decoded text."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return encode_documents(docs, vocabulary, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs
