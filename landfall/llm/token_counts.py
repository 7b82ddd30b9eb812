"""Count SentencePiece tokens with a map-side, two-tier lookup.

No piece crosses the start of a word, so a text's token count is the sum of the counts of its
pre-tokens (words with their leading spaces). The first tier is a broadcast hash table of token
counts for frequent pre-tokens. Misses are encoded locally and stored in the second tier, a
per-worker cache. Pre-tokens are never shuffled.
"""

from collections import Counter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from landfall.llm.arrays import sizes_to_offsets
from landfall.llm.corpus import select_id_and_text, configure_arrow_batch_size
from landfall.llm.texts import (
    to_bytes_and_offsets,
    fingerprints,
    split_batches,
    to_binary_array,
)

LOOKUP_TABLE_SIZE = 2**18
CACHE_SIZE = 2**19
SAMPLE_DOCUMENTS = 20_000

_SPACE_MARKER = "▁"
_MAX_CACHED_LENGTH = 64
_SAMPLE_TASKS = 8


class LengthTable(NamedTuple):
    """An open-addressing hash table from fingerprints to token counts; 0 marks an empty slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct keys, with a load factor of at most 0.5 and 9 bytes per slot."""
        capacity = 2 << max(len(keys) - 1, 0).bit_length()
        table = cls(
            np.zeros(capacity, dtype=np.int64), np.zeros(capacity, dtype=np.uint8)
        )
        slots = keys % capacity
        while len(keys):
            is_empty = table.lengths[slots] == 0
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (table.keys[slots] == keys)
            table.lengths[slots[inserted]] = lengths[inserted]
            keys = keys[~inserted]
            lengths = lengths[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is absent."""
        slots = keys % len(self.keys)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self.lengths[probe_slots] > 0)
                & (self.keys[probe_slots] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.lengths[slots].astype(np.int64)


class PreTokens(NamedTuple):
    """The pre-tokens of a batch of texts, in order, with the `offsets` at which each text starts."""

    spellings: pa.Array
    fingerprints: np.ndarray
    offsets: np.ndarray


def count_tokens(
    documents: DataFrame,
    model_file: str,
    *,
    table_entries: int = LOOKUP_TABLE_SIZE,
    cache_entries: int = CACHE_SIZE,
    sample_documents: int = SAMPLE_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full text.

    Counts match SentencePiece's `encode` without BOS and EOS tokens. The lookup table holds the
    `table_entries` most frequent pre-tokens in a sample of about `sample_documents` texts. These
    settings and the cache size affect only performance. The model file is read only on the driver.

    Null or empty text has zero bytes and zero tokens. IDs are passed through unchanged, other
    columns are ignored, and empty input produces empty output.
    """
    model = Path(model_file).read_bytes()
    _require_no_multiword_pieces(model)
    configure_arrow_batch_size(documents.sparkSession)
    texts_df = select_id_and_text(documents, id_column, text_column)
    table = _build_length_table(texts_df, model, table_entries, sample_documents)
    # Workers reuse their copy of a broadcast across tasks, so the cache (the dict) persists too.
    broadcast_state = texts_df.sparkSession.sparkContext.broadcast(
        (model, tuple(table), {})
    )

    def count_partition_tokens(batches):
        model, table_arrays, cache = broadcast_state.value
        encoder = SentencePieceProcessor(model_proto=model)
        lookup_table = LengthTable(*table_arrays)
        for chunk in split_batches(batches):
            pre_tokens = _pre_tokenize(chunk["text"])
            lengths = lookup_table.get(pre_tokens.fingerprints)
            is_miss = lengths == 0
            misses = pre_tokens.spellings.filter(is_miss)
            lengths[is_miss] = _count_pieces_cached(
                misses, encoder, cache, cache_entries
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(sizes_to_offsets(lengths)[pre_tokens.offsets]),
                }
            )

    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _require_no_multiword_pieces(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    probe = " Ａ  ﬁ\n"
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model must put a blank before a text and leave the rest unchanged"
        )
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError("The model has pieces that span several words")


def _count_pieces(pre_token: bytes, encoder: SentencePieceProcessor) -> int:
    """Count the pieces in a pre-token.

    The leading space is stripped because the encoder adds it back. It does not do so for empty
    input, so a lone space is explicitly counted as one piece.
    """
    return len(encoder.encode(pre_token[1:])) or 1


def _pre_tokenize(texts: pa.Array) -> PreTokens:
    """Prepend a space to each non-empty text and split before every run of spaces."""
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
    )
    data, offsets = to_bytes_and_offsets(
        pc.if_else(pc.equal(texts, ""), texts, prefixed)
    )
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    hashes = fingerprints(data, boundaries[:-1], np.diff(boundaries))
    return PreTokens(
        to_binary_array(data, boundaries), hashes, boundaries.searchsorted(offsets)
    )


def _count_pieces_cached(
    pre_tokens: pa.Array,
    encoder: SentencePieceProcessor,
    cache: dict[bytes, int],
    capacity: int,
) -> list[int]:
    lengths = []
    for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
        length = cache.get(pre_token)
        if length is None:
            length = _count_pieces(pre_token, encoder)
            if len(cache) >= capacity:
                cache.clear()
            if len(pre_token) <= _MAX_CACHED_LENGTH:
                cache[pre_token] = length
        lengths.append(length)
    return lengths


def _build_length_table(
    texts_df: DataFrame, model: bytes, max_entries: int, sample_size: int
) -> LengthTable:
    """Build the lookup table by merging the top pre-tokens of a fixed number of sample partitions."""

    def find_top_pre_tokens(batches):
        frequencies = Counter()
        for chunk in split_batches(batches):
            distinct, counts = (
                _pre_tokenize(chunk["text"]).spellings.value_counts().flatten()
            )
            word_counts = zip(
                distinct.to_numpy(False), counts.to_numpy().tolist(), strict=True
            )
            frequencies.update(
                {
                    word: count
                    for word, count in word_counts
                    if len(word) <= _MAX_CACHED_LENGTH
                }
            )
            if len(frequencies) > max_entries:
                frequencies = Counter(dict(frequencies.most_common(max_entries)))
        encoder = SentencePieceProcessor(model_proto=model)
        data, offsets = to_bytes_and_offsets(pa.array(list(frequencies), pa.binary()))
        yield pa.record_batch(
            {
                "key": fingerprints(data, offsets[:-1], np.diff(offsets)),
                "length": pa.array(
                    [_count_pieces(word, encoder) for word in frequencies], pa.int32()
                ),
                "uses": pa.array(list(frequencies.values()), pa.int64()),
            }
        )

    candidates = (
        texts_df.select("text")
        .sample(min(1.0, sample_size / max(texts_df.count(), 1)), seed=0)
        .repartition(_SAMPLE_TASKS)
        .mapInArrow(find_top_pre_tokens, "key long, length int, uses long")
        .toArrow()
    )
    merged = candidates.group_by(["key", "length"]).aggregate([("uses", "sum")])
    top_entries = merged.sort_by([("uses_sum", "descending")]).slice(0, max_entries)
    return LengthTable.of(
        top_entries["key"].to_numpy(), top_entries["length"].to_numpy()
    )
