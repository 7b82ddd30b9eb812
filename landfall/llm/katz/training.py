"""Count all n-grams in a corpus, discount them and store them with their backoff weights.

Tables are built from the lowest order up. A context's backoff weight depends on the lower-order
probabilities of the words that follow it, so each counted n-gram is first looked up in the
lower-order table and then shuffled to its own shard. Shards are range-partitioned by n-gram, so a
skewed context can span as many shards as it needs.
"""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.errors import UnsafeTargetError
from landfall.functions.sqltext import exprs
from landfall.llm.arrays import find_run_starts
from landfall.llm.corpus import configure_arrow_batch_size, sanitize_text
from landfall.llm.katz import parcels
from landfall.llm.katz.discounts import (
    MAX_DISCOUNTED_COUNT,
    ContextTotals,
    compute_counts_of_counts,
    compute_discounts,
)
from landfall.llm.katz.model import (
    KatzModel,
    ShardReader,
    Table,
    read_word_counts,
    get_word_counts_path,
)
from landfall.llm.katz.parcels import PACKED_BLOCK_SCHEMA, Entries
from landfall.llm.katz.sorting import count_distinct_ngrams
from landfall.llm.katz.tokens import (
    RANKED_ID_LIMIT,
    FrequentWords,
    extract_ngrams,
    truncate_ngrams,
    tokenize_texts,
)
from landfall.llm.storage import releasing_shuffles, working_folder
from landfall.llm.texts import split_batches
from landfall.sources import paths

ORDER = 3
TOKENS_PER_SHARD = 1_000_000

_SAMPLES_PER_SHARD = 64
_INT64_LIST_TYPE = pa.list_(pa.int64())
_BOUNDARY_CONTEXT_TYPE = pa.struct(
    {
        "ngram": _INT64_LIST_TYPE,
        "count": pa.int64(),
        "spectrum": _INT64_LIST_TYPE,
        "lower_mass": pa.float64(),
    }
)
_SHARD_SUMMARY_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "spectrum": _INT64_LIST_TYPE,
        "ends": pa.list_(_BOUNDARY_CONTEXT_TYPE),
    }
)


def train_language_model(
    documents: DataFrame,
    folder: str,
    *,
    order: int = ORDER,
    shard_tokens: int = TOKENS_PER_SHARD,
    ranked_words: int = RANKED_ID_LIMIT - 1,
    text_column: str = "text",
) -> KatzModel:
    """Train an unpruned Katz backoff model on all texts in full and save it to a new folder.

    ASCII letters are lowercased, words are split on ASCII whitespace, and an end token is appended
    to each text. The probability mass freed by unigram discounting is assigned to the unknown word.
    Each shard holds the n-grams of about `shard_tokens` tokens. Neither `shard_tokens` nor
    `ranked_words` affects the probabilities.

    A null or empty text has only the end token, and duplicate rows are counted each time. Other
    columns are ignored. Empty input gives a model with an empty vocabulary.
    """
    spark = documents.sparkSession
    folder = paths.qualify_path(spark, folder)
    if order < 1 or not 0 <= ranked_words < RANKED_ID_LIMIT:
        raise ValueError(
            f"The order must be 1 or more, and ranked_words below {RANKED_ID_LIMIT}"
        )
    if paths.list_names(spark, folder):
        raise UnsafeTargetError(f"{folder} is not empty")

    configure_arrow_batch_size(spark)
    texts = documents.selectExpr(f"{sanitize_text(text_column)} AS text")
    model = _count_words(texts, folder, ranked_words)
    if model.tokens:
        frequent_words = model.broadcast_frequent_words(spark)
        num_shards = -(-model.tokens // shard_tokens)
        sample = _sample_ngrams(texts, frequent_words, order, model.tokens, num_shards)
        cuts = _compute_split_points(truncate_ngrams(sample, 1), num_shards)
        tables = [
            _write_ngram_table(
                _pack_unigram_counts(model.word_counts(spark), frequent_words, cuts),
                cuts,
                folder,
            )
        ]
        for ngram_order in range(2, order + 1):
            cuts = _compute_split_points(
                truncate_ngrams(sample, ngram_order), num_shards
            )
            tables.append(
                _write_ngram_table(
                    _pack_ngram_counts(texts, frequent_words, tables[-1], cuts),
                    cuts,
                    folder,
                )
            )
        model = replace(model, tables=tuple(tables))
    model.publish(spark)
    return model


def _count_words(texts: DataFrame, folder: str, ranked_words: int) -> KatzModel:
    def count_tokens(batches):
        for chunk in split_batches(batches):
            tokens = tokenize_texts(chunk["text"])
            counts = np.bincount(tokens.codes)
            yield pa.record_batch({"fingerprint": tokens.distinct, "count": counts})

    partial_counts = texts.mapInArrow(count_tokens, "fingerprint long, count long")
    word_counts = partial_counts.groupBy("fingerprint").agg(
        *exprs("sum(count) AS count")
    )
    word_counts.write.parquet(get_word_counts_path(folder))

    # Safe to collect: N tokens have at most sqrt(2N) distinct word counts.
    by_count = read_word_counts(texts.sparkSession, folder).groupBy("count")
    counts_of_counts = sorted(
        by_count.agg(*exprs("count(*) AS words")).collect(), reverse=True
    )
    num_tokens = 0
    vocab_size = 0
    min_frequent_count = 1
    for count, num_words in counts_of_counts:
        if vocab_size <= ranked_words < vocab_size + num_words:
            min_frequent_count = count + 1
        num_tokens = num_tokens + count * num_words
        vocab_size = vocab_size + num_words
    return KatzModel(folder, num_tokens, vocab_size, min_frequent_count)


def _sample_ngrams(
    texts: DataFrame,
    frequent_words: Broadcast,
    order: int,
    num_tokens: int,
    num_shards: int,
) -> np.ndarray:
    """Sample a fixed number of n-grams per shard, from about as many texts, to pick split points."""
    sample_size = _SAMPLES_PER_SHARD * num_shards
    fraction = min(1.0, sample_size / texts.count())
    step = max(1, int(num_tokens * fraction / sample_size))

    def sample_partition(batches):
        for chunk in split_batches(batches):
            ngrams, _ = extract_ngrams(
                chunk["text"], FrequentWords(*frequent_words.value), order
            )
            yield pa.record_batch({"ngram": ngrams[:, ::-step].T.tolist()})

    sample = (
        texts.sample(fraction, seed=0)
        .mapInArrow(sample_partition, "ngram array<long>")
        .toArrow()
    )
    return sample["ngram"].combine_chunks().flatten().to_numpy().reshape(-1, order).T


def _compute_split_points(sample: np.ndarray, num_shards: int) -> np.ndarray:
    """Return distinct sample quantiles, excluding the minimum so that no shard is empty."""
    sorted_sample = sample[:, np.lexsort(sample[::-1])]
    step = max(1, -(-sorted_sample.shape[1] // num_shards))
    return np.unique(sorted_sample[:, ::step], axis=1)[:, 1:]


def _pack_unigram_counts(
    word_counts: DataFrame, frequent_words: Broadcast, cuts: np.ndarray
) -> DataFrame:
    def pack_counts(batches):
        for batch in batches:
            ids = FrequentWords(*frequent_words.value).ids(
                batch["fingerprint"].to_numpy()
            )
            unigrams = Entries(
                ids[None], batch["count"].to_numpy(), np.zeros(len(batch))
            )
            yield parcels.pack_entries(unigrams.in_order(), cuts)

    return word_counts.mapInArrow(pack_counts, PACKED_BLOCK_SCHEMA)


def _pack_ngram_counts(
    texts: DataFrame, frequent_words: Broadcast, lower_table: Table, cuts: np.ndarray
) -> DataFrame:
    """Pack partial n-gram counts for the next order, each with its lower-order probability."""
    # Swap the last two rows so the lower-order n-gram is the key prefix. Swapping again undoes it.
    permutation = [
        *range(lower_table.order - 1),
        lower_table.order,
        lower_table.order - 1,
    ]

    def count_ngrams(batches):
        for chunk in split_batches(batches):
            ngrams, _ = extract_ngrams(
                chunk["text"], FrequentWords(*frequent_words.value), len(permutation)
            )
            distinct, counts = count_distinct_ngrams(
                [ngrams[row] for row in permutation]
            )
            yield parcels.pack_entries(Entries(distinct, counts), lower_table.cuts)

    def add_lower_order_probs(batches):
        reader = ShardReader(lower_table)
        for shard, entries in parcels.deliveries(batches):
            log_probs, _ = reader.look_up(shard, entries.keys[:-1])
            lower_probs = np.exp(np.log(10) * log_probs)
            enriched = Entries(entries.keys[permutation], entries.numbers, lower_probs)
            yield parcels.pack_entries(enriched.combined(), cuts)

    by_lower_shard = parcels.repartition_by_shard(
        texts.mapInArrow(count_ngrams, PACKED_BLOCK_SCHEMA)
    )
    return by_lower_shard.mapInArrow(add_lower_order_probs, PACKED_BLOCK_SCHEMA)


def _write_ngram_table(
    packed_counts: DataFrame, cuts: np.ndarray, folder: str
) -> Table:
    """Write the table for one n-gram order, with its probabilities and backoff weights.

    Aggregated counts are staged first because the discounts depend on all shards.
    """
    spark = packed_counts.sparkSession
    with working_folder(spark) as staging_folder:
        staging_table = Table(staging_folder, cuts)
        summaries = _write_staging_shards(packed_counts, staging_table)
        discounts = compute_discounts(
            np.sum([summary.spectrum for summary in summaries], axis=0)
        )
        table = Table(
            folder, _align_split_points_to_contexts(summaries, staging_table.order)
        )
        boundary_totals = _merge_boundary_contexts(summaries, discounts)

        def finalize_shards(batches):
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    _finalize_shard(
                        staging_table, table, shard, discounts, boundary_totals[shard]
                    )
                yield batch

        num_tasks = min(staging_table.shards, 4 * spark.sparkContext.defaultParallelism)
        spark.range(0, staging_table.shards, 1, num_tasks).mapInArrow(
            finalize_shards, "id long"
        ).collect()
    return table


def _write_staging_shards(packed_counts: DataFrame, staging_table: Table) -> list[Row]:
    """Stage aggregated counts and return each shard's counts-of-counts and boundary contexts."""

    def write_shards(batches):
        for shard, (ngrams, counts, lower_probs) in parcels.combine_shard_entries(
            batches
        ):
            starts = find_run_starts(ngrams[:-1])
            lower_mass = np.add.reduceat(lower_probs, starts)
            mass_column = _scatter_to_column(starts, lower_mass, len(counts))
            staging_table.write(shard, ngrams, count=counts, lower_mass=mass_column)
            offsets = np.append(starts, len(counts))
            boundary_contexts = [
                {
                    "ngram": ngrams[:, offsets[context]],
                    "count": counts[offsets[context] : offsets[context + 1]].sum(),
                    "spectrum": compute_counts_of_counts(
                        counts[offsets[context] : offsets[context + 1]]
                    ),
                    "lower_mass": lower_mass[context],
                }
                for context in (0, len(starts) - 1)
            ]
            summary = {
                "shard": shard,
                "spectrum": compute_counts_of_counts(counts),
                "ends": boundary_contexts,
            }
            yield pa.RecordBatch.from_pylist([summary], _SHARD_SUMMARY_SCHEMA)

    by_shard = packed_counts.repartitionById(
        staging_table.shards, packed_counts["shard"].cast("int")
    )
    with releasing_shuffles(
        by_shard.mapInArrow(write_shards, from_arrow_schema(_SHARD_SUMMARY_SCHEMA))
    ) as summaries:
        return sorted(summaries.collect())


def _merge_boundary_contexts(summaries: list[Row], discounts: np.ndarray) -> np.ndarray:
    """Return totals for each shard's first and last context, summed over all shards it spans."""
    totals = defaultdict(lambda: np.zeros(len(ContextTotals._fields)))
    for summary in summaries:
        for context, boundary in {
            tuple(boundary.ngram[:-1]): boundary for boundary in summary.ends
        }.items():
            totals[context] += ContextTotals(
                boundary["count"], discounts @ boundary.spectrum, boundary.lower_mass
            )
    return np.array(
        [
            [totals[tuple(boundary.ngram[:-1])] for boundary in row.ends]
            for row in summaries
        ]
    )


def _align_split_points_to_contexts(summaries: list[Row], order: int) -> np.ndarray:
    """Return split points at each shard's first n-gram, using word id 0 if it starts a new context.

    This routes a lookup to a shard that holds its context, whatever the predicted word.
    """
    cuts = []
    for previous, summary in zip(summaries, summaries[1:], strict=False):
        *context, word = summary.ends[0].ngram
        cuts.append([*context, word if context == previous.ends[-1].ngram[:-1] else 0])
    return np.array(cuts, dtype=np.int64).reshape(-1, order).T


def _finalize_shard(
    staging_table: Table,
    table: Table,
    shard: int,
    discounts_by_count: np.ndarray,
    boundary_totals: np.ndarray,
) -> None:
    ngrams, counts, lower_mass = staging_table.read(shard, "count", "lower_mass")
    starts = find_run_starts(ngrams[:-1])
    discounts = discounts_by_count[counts.clip(max=MAX_DISCOUNTED_COUNT)]
    context_totals = np.array(
        [
            np.add.reduceat(counts, starts),
            np.add.reduceat(discounts, starts),
            lower_mass,
        ]
    )
    context_totals[:, [0, -1]] = boundary_totals.T
    sizes = np.diff(starts, append=len(counts))
    log_probs, log_backoffs = ContextTotals(*context_totals).log_weights(
        counts - discounts, sizes
    )
    backoff_column = _scatter_to_column(starts, log_backoffs, len(counts))
    table.write(
        shard, ngrams, count=counts, log_prob=log_probs, log_backoff=backoff_column
    )


def _scatter_to_column(
    indices: np.ndarray, values: np.ndarray, length: int
) -> pa.Array:
    """Build a column with `values` at `indices` and nulls elsewhere."""
    column = np.zeros(length)
    is_null = np.ones(length, dtype=bool)
    column[indices], is_null[indices] = values, False
    return pa.array(column, mask=is_null)
