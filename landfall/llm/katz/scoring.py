"""Score documents with a stored model, applying Katz backoff to every token.

Each token's n-gram is shuffled to its shard of the highest-order table. If the n-gram is found, its
probability is used. Otherwise, the token takes the backoff weight of its context and is looked up
in the next lower-order table with one less context word. Scores are pre-aggregated by document
within each shard, so no per-token results are shuffled back.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, literal
from landfall.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, splitmix64
from landfall.llm.corpus import select_id_and_text, configure_arrow_batch_size
from landfall.llm.groups import get_shuffle_partitions
from landfall.llm.katz import parcels
from landfall.llm.katz.model import KatzModel, ShardReader, Table
from landfall.llm.katz.parcels import PACKED_BLOCK_SCHEMA, Entries
from landfall.llm.katz.tokens import (
    FrequentWords,
    extract_ngrams,
    truncate_ngrams,
    tokenize_texts,
)
from landfall.llm.storage import releasing_shuffles
from landfall.llm.texts import split_batches
from landfall.operators.snapshots import checkpoint

SMOOTHING_COUNT = 0.1

_NULL_ID_SENTINEL = -(2**63)


def score_documents(
    documents: DataFrame,
    model: KatzModel,
    *,
    added_count: float = SMOOTHING_COUNT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return token counts, two log10 scores and the perplexity for each `doc_id`.

    `n_tokens` counts all tokens and `n_known` counts those seen in training. `score` is the log
    probability of the full text including its end token, and `perplexity` is derived from it.
    `base_score` is a unigram baseline with additive smoothing of `added_count`.

    A null or empty text has only the end token. Rows with the same id are aggregated into one
    document, as are all rows with a null id. Other columns are ignored, and empty input gives empty
    output. A model with an empty vocabulary has only the unknown word, so both scores are always 0.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, id_column, text_column).fillna(
        {"doc_id": _NULL_ID_SENTINEL}
    )
    frequent_words = model.broadcast_frequent_words(texts.sparkSession)
    contributions = _compute_unigram_contributions(
        texts, model, frequent_words, added_count
    )
    if model.tables:
        partial_sums = _score_with_backoff(
            _build_ngram_lookups(texts, frequent_words, model.tables[-1]), model.tables
        )
        contributions = contributions.unionByName(
            _sum_by_document(partial_sums), allowMissingColumns=True
        )
    denominator = literal(model.tokens + added_count * (model.words + 1.0))
    return (
        contributions.groupBy("doc_id")
        .agg(
            *exprs(
                "sum(n_tokens) AS n_tokens",
                "sum(n_known) AS n_known",
                f"sum(gain) + sum(n_tokens) * log10({added_count}D / {denominator}) AS base_score",
                "sum(score) AS score",
            )
        )
        .selectExpr(
            f"nullif(doc_id, {_NULL_ID_SENTINEL}L) AS doc_id",
            "* EXCEPT (doc_id)",
            "power(10, -score / n_tokens) AS perplexity",
        )
    )


def _build_ngram_lookups(
    texts: DataFrame, frequent_words: Broadcast, table: Table
) -> DataFrame:
    """Pack every token's n-gram and document id into blocks for the shards of `table`."""

    def pack_lookups(batches):
        for chunk in split_batches(batches):
            ngrams, token_counts = extract_ngrams(
                chunk["text"], FrequentWords(*frequent_words.value), table.order
            )
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), token_counts)
            yield parcels.pack_entries(Entries(ngrams, doc_ids).in_order(), table.cuts)

    return texts.mapInArrow(pack_lookups, PACKED_BLOCK_SCHEMA)


def _score_with_backoff(lookups: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return packed partial scores per document, backing off recursively from the last table."""
    *lower_tables, table = tables
    num_buckets = get_shuffle_partitions(lookups)

    def score_lookups(batches):
        reader = ShardReader(table)
        for shard, entries in parcels.deliveries(batches):
            log_scores, unseen = reader.look_up(shard, entries.keys)
            yield _with_settled_flag(
                _pack_partial_sums(entries.numbers, log_scores, num_buckets),
                settled=True,
            )
            if lower_tables and len(unseen):
                ngrams, doc_ids, _ = entries.take(unseen)
                backoff_entries = Entries(
                    truncate_ngrams(ngrams, table.order - 1), doc_ids
                ).in_order()
                yield _with_settled_flag(
                    parcels.pack_entries(backoff_entries, lower_tables[-1].cuts),
                    settled=False,
                )

    scored = parcels.repartition_by_shard(lookups).mapInArrow(
        score_lookups, f"{PACKED_BLOCK_SCHEMA}, settled boolean"
    )
    with releasing_shuffles(scored):
        results = checkpoint(scored)
    partial_sums = results.where("settled").drop("settled")
    if not lower_tables:
        return partial_sums
    return partial_sums.unionByName(
        _score_with_backoff(results.where("NOT settled").drop("settled"), lower_tables)
    )


def _with_settled_flag(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return batch.append_column("settled", pa.repeat(settled, len(batch)))


def _pack_partial_sums(
    doc_ids: np.ndarray, log_scores: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Sum log scores by document and pack the sums into blocks, hash-partitioned by document id."""
    codes, unique_ids = pd.factorize(doc_ids, size_hint=len(doc_ids) // 4)
    keys = np.array(
        [(splitmix64(unique_ids) % num_buckets).astype(np.int64), unique_ids]
    )
    sums = Entries(keys, np.zeros_like(unique_ids), np.bincount(codes, log_scores))
    return parcels.pack_entries(sums.in_order(), np.arange(1, num_buckets)[None])


def _sum_by_document(partial_sums: DataFrame) -> DataFrame:
    def sum_scores(batches):
        for _, sums in parcels.deliveries(batches):
            codes, unique_ids = pd.factorize(sums.keys[-1])
            yield pa.record_batch(
                {"doc_id": unique_ids, "score": np.bincount(codes, sums.values)}
            )

    by_bucket = partial_sums.repartition("shard").sortWithinPartitions("shard")
    return by_bucket.mapInArrow(sum_scores, "doc_id long, score double")


def _compute_unigram_contributions(
    texts: DataFrame, model: KatzModel, frequent_words: Broadcast, added_count: float
) -> DataFrame:
    """Return rows that sum to each document's `n_tokens`, `n_known` and `gain`.

    `gain` is the log10 probability ratio of the tokens relative to unknown words. Frequent words
    are looked up map-side in the broadcast vocabulary, so only rare words go through the join.
    """

    def look_up_frequent_words(batches):
        vocabulary = FrequentWords(*frequent_words.value)
        for chunk in split_batches(batches):
            tokens = tokenize_texts(chunk["text"])
            fingerprints = tokens.distinct
            row_indices = sizes_to_segment_ids(tokens.per_text)
            is_frequent, indices = vocabulary.find(fingerprints)
            gains = np.zeros(len(fingerprints))
            gains[is_frequent] = np.log10(1 + vocabulary.counts[indices] / added_count)
            is_rare = ~is_frequent[tokens.codes]
            rare_counts = np.bincount(row_indices[is_rare], minlength=len(chunk))
            rare_fingerprints = fingerprints[tokens.codes[is_rare]]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.per_text,
                    "n_known": tokens.per_text - rare_counts,
                    "gain": np.bincount(row_indices, gains[tokens.codes]),
                    "rare": pa.ListArray.from_arrays(
                        sizes_to_offsets(rare_counts), rare_fingerprints
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_known long, gain double, rare array<long>"
    frequent_contributions = checkpoint(
        texts.mapInArrow(look_up_frequent_words, schema)
    )
    rare_words = model.word_counts(texts.sparkSession).where(
        f"count < {model.frequent_count}"
    )
    rare_contributions = (
        frequent_contributions.selectExpr("doc_id", "explode(rare) AS fingerprint")
        .join(rare_words, "fingerprint")
        .selectExpr("doc_id", "0L", "1L", f"log10(1 + count / {added_count}D)")
    )
    return (
        frequent_contributions.drop("rare")
        .union(rare_contributions)
        .selectExpr("*", "0D AS score")
    )
