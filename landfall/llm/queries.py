"""Queries that run each operator on a full table (`documents`, `pages`, etc.) in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    decontamination,
    exact_dedup,
    language_id,
    quality,
    token_counts,
)
from landfall.llm.bpe.coding import encode_documents
from landfall.llm.bpe.vocabulary import Vocabulary
from landfall.llm.corpus import select_id_and_text, read_table, get_tokenizer_path
from landfall.llm.katz.scoring import score_documents
from landfall.llm.katz.training import train_language_model
from landfall.llm.near_dedup.classes import find_near_duplicates
from landfall.llm.near_dedup.sketches import SimilarityConfig
from landfall.llm.sharding import ShardTree, assign_shards
from landfall.llm.warc.index import build_capture_index
from landfall.llm.warc.reading import read_archive_manifest
from landfall.llm.warc.writing import write_archives
from landfall.operators.snapshots import checkpoint
from landfall.sources.scratch import create_scratch_dir

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_CONTEXT_TOKENS = 4096
NUM_SHARDS = 16


def in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for membership in the given fold. Null ids belong to no fold."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


LANGUAGE_MODEL_HOLDOUT = in_fold(0, 10)
LANGUAGE_HOLDOUT = in_fold(2, 4)
QUALITY_HOLDOUT = in_fold(1, 3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz trigram model trained on 90% of them."""
    documents = read_table(spark, data_dir, "documents")
    training = documents.filter(f"NOT {LANGUAGE_MODEL_HOLDOUT}")
    model = train_language_model(training, create_scratch_dir(spark))
    return score_documents(documents, model).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents using profiles fitted on 75% of them."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language_id.fit_language_profiles(
        documents.filter(f"NOT {LANGUAGE_HOLDOUT}")
    )
    return language_id.identify_languages(documents, profiles).selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a scratch directory and read them back via the merged index."""
    archive_dir = create_scratch_dir(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_archive_manifest(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "rank",
        "visit",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's SentencePiece tokens and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(documents, get_tokenizer_path(PIECE_TOKENIZER))
    return counts.selectExpr("*", f"n_tokens > {MAX_CONTEXT_TOKENS} AS over_limit")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with a model trained on two thirds of the labels."""
    features = checkpoint(
        quality.extract_quality_features(read_table(spark, data_dir, "documents"))
    )
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {QUALITY_HOLDOUT}")
    scores = quality.score_quality(
        features, quality.fit_quality_model(features, labels)
    )
    return scores.selectExpr(
        "doc_id", f"{QUALITY_HOLDOUT} AS held_out", "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return encode_documents(documents, vocabulary, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, with a digest of their normalised content."""
    documents = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(
        documents, carry={"text_sha256": F.sha2("content", 256)}
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards by id, and report its shard after scaling out to 17."""
    document_stats = select_id_and_text(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    scaled_out_shard = ShardTree.even(NUM_SHARDS + 1).shard_of(F.col("doc_id"))
    return assign_shards(document_stats, ShardTree.even(NUM_SHARDS)).withColumn(
        "grown_shard", scaled_out_shard
    )
