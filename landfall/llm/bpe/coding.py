"""BPE encoding and decoding of DataFrames. Each task streams its partition, with no shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landfall.functions.sqltext import quoted
from landfall.llm.arrays import sizes_to_offsets
from landfall.llm.bpe.streams import StreamDecoder, StreamEncoder
from landfall.llm.bpe.vocabulary import Vocabulary
from landfall.llm.corpus import select_id_and_text, configure_arrow_batch_size
from landfall.llm.texts import split_batches

CHUNK_LENGTH = 8192

_MAX_CHUNK_BYTES = 2**20


def encode_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id` and `token_ids`.

    The ids match the `tokenizers` library with no added special tokens, truncation or padding. A
    special token's string in the text is encoded as that token. `with_decoded` adds a `decoded`
    column in the same pass, matching the output of `decode_documents`.

    Null or empty text produces an empty list. Document ids are passed through unchanged, other
    columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(documents_df.sparkSession)
    broadcast_vocab = _broadcast_vocabulary(documents_df, vocabulary)

    def encode_partition(batches):
        vocabulary = Vocabulary(**broadcast_vocab.value)
        encoder = StreamEncoder(vocabulary)
        decoder = StreamDecoder(vocabulary)
        for batch in split_batches(batches, _MAX_CHUNK_BYTES):
            token_ids = _encode_batch(batch["text"], encoder)
            decoded = (
                {"decoded": _decode_batch(token_ids, decoder)} if with_decoded else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(documents_df, id_column, text_column).mapInArrow(
        encode_partition, schema
    )


def decode_documents(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    readable: bool = False,
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, returning `doc_id` and `decoded`.

    The text matches `decode` in the `tokenizers` library; see `StreamDecoder` for `readable`. A
    null list decodes to an empty string, and null or unknown token ids are skipped.
    """
    broadcast_vocab = _broadcast_vocabulary(encoded_df, vocabulary)

    def decode_partition(batches):
        decoder = StreamDecoder(Vocabulary(**broadcast_vocab.value), readable)
        for batch in batches:
            texts = _decode_batch(batch["token_ids"], decoder)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    return encoded_df.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id",
        f"coalesce(try_cast({quoted(tokens_column)} AS array<int>), array()) AS token_ids",
    ).mapInArrow(decode_partition, "doc_id long, decoded string")


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(vocabulary))


def _iter_chunks(items: Sequence) -> Iterator[tuple[Sequence, bool]]:
    """Yield `(chunk, is_last)` pairs. Empty input yields a single empty chunk."""
    for start in range(0, max(len(items), 1), CHUNK_LENGTH):
        yield items[start : start + CHUNK_LENGTH], start + CHUNK_LENGTH >= len(items)


def _encode_batch(texts: pa.Array, encoder: StreamEncoder) -> pa.ListArray:
    packed_rows = [
        b"".join(encoder.feed(chunk, is_last) for chunk, is_last in _iter_chunks(text))
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    token_ids = np.frombuffer(b"".join(packed_rows), np.int32)
    offsets = sizes_to_offsets([len(row) // token_ids.itemsize for row in packed_rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_ids)


def _decode_batch(token_lists: pa.ListArray, decoder: StreamDecoder) -> pa.Array:
    token_ids = token_lists.flatten().fill_null(-1).to_numpy()
    rows = np.split(
        token_ids, sizes_to_offsets(token_lists.value_lengths().to_numpy())[1:]
    )[:-1]
    texts = [
        "".join(
            decoder.feed(chunk.tolist(), is_last)
            for chunk, is_last in _iter_chunks(row)
        )
        for row in rows
    ]
    return pa.array(texts, pa.string())
