import hashlib
import json
import random
from array import array
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.bpe.coding import decode_documents, encode_documents
from landfall.llm.bpe.merges import MergeList, MergeTransducer
from landfall.llm.bpe.streams import StreamDecoder, StreamEncoder
from landfall.llm.bpe.vocabulary import Vocabulary
from landfall.llm.corpus import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_edge_case_texts,
    generate_text,
    read_parquet_rows,
)

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = st.sampled_from(
    [*filter(None, EDGE_CASE_TEXTS[:-1]), "'", "re", "l", " ", "!" * 70, "th" * 90]
)


class TokenizerPair:
    """Loads one tokenizer file with both this library and the reference `tokenizers` library."""

    def __init__(self, name):
        self.vocabulary = Vocabulary.from_file(get_tokenizer_path(name))
        self.encoder, self.decoder = StreamEncoder(self.vocabulary), StreamDecoder(
            self.vocabulary
        )
        self.library = Tokenizer.from_file(get_tokenizer_path(name))

    def expected(self, text):
        ids = self.library.encode(text or "", add_special_tokens=False).ids
        return ids, self.library.decode(ids, skip_special_tokens=False)

    def streamed(self, text, chunk_size):
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        packed = b"".join(
            [*map(self.encoder.feed, chunks), self.encoder.feed("", final=True)]
        )
        return array("i", packed).tolist()


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, BYTE_TOKENIZER_FILE])
def pair(request):
    return TokenizerPair(request.param)


def test_query_matches_reference_tokenizer(spark, sample_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    pair = TokenizerPair(queries.WORD_TOKENIZER)
    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        ids, decoded = pair.expected(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        expected
    )


def test_edge_case_rows_match_reference_tokenizer(spark, pair):
    texts = ["twice", "twice", *get_edge_case_texts()]
    docs_df = documents(spark, texts, [None, None, *range(len(texts) - 2)])
    encoded_df = encode_documents(docs_df, pair.vocabulary, with_decoded=True)
    actual = collect_sorted_rows(encoded_df)
    assert [row[1:] for row in actual] == list(map(pair.expected, texts))
    assert collect_sorted_rows(decode_documents(encoded_df, pair.vocabulary)) == [
        row[::2] for row in actual
    ]


def test_handles_empty_input_and_invalid_token_ids(spark, pair):
    empty_df = encode_documents(documents(spark, []), pair.vocabulary)
    assert decode_documents(empty_df, pair.vocabulary).count() == 0
    invalid_df = spark.sql(
        "VALUES (1, NULL), (2, array(NULL, -4, 0, 999999)) AS odd(doc_id, token_ids)"
    )
    assert collect_sorted_rows(decode_documents(invalid_df, pair.vocabulary)) == [
        (1, ""),
        (2, "!"),
    ]


@settings(deadline=None, max_examples=300)
@given(
    pieces=st.lists(TEXT_FRAGMENTS | st.text(max_size=5), max_size=8),
    size=st.integers(1, 90),
)
def test_output_is_independent_of_chunk_boundaries(pair, pieces, size):
    ids, decoded = pair.expected("".join(pieces))
    assert pair.streamed("".join(pieces), size) == ids
    decoded_chunks = [pair.decoder.feed([token]) for token in ids]
    assert "".join(decoded_chunks) + pair.decoder.feed([], final=True) == decoded


def test_low_code_points_match_reference_tokenizer(pair):
    for text in (
        f"a{chr(code_point)}{chr(code_point)} {chr(code_point)}1'{chr(code_point)}"
        for code_point in range(0x600)
    ):
        assert pair.streamed(text, 99) == pair.expected(text)[0]


def test_encoder_buffer_is_bounded_for_very_long_word(pair):
    text = generate_text(1, 15_000).replace(" ", "")
    packed = b""
    max_buffered = 0
    for start in range(0, len(text), 50):
        packed += pair.encoder.feed(text[start : start + 50])
        max_buffered = max(max_buffered, pair.encoder.held)
    assert (
        array("i", packed + pair.encoder.feed("", True)).tolist()
        == pair.expected(text)[0]
    )
    assert max_buffered < MergeList(pair.vocabulary.merges).lookahead + 120


def test_byte_level_decoding_is_lossless_and_replaces_invalid_utf8():
    pair = TokenizerPair(BYTE_TOKENIZER_FILE)
    for text in filter(None, EDGE_CASE_TEXTS):
        assert pair.decoder.feed(pair.streamed(text, 7), final=True) == text
    choices = random.Random(1).choices
    for ids in (choices(range(90, 260), k=6) for _ in range(2000)):
        parts = [pair.decoder.feed(ids[:3]), pair.decoder.feed(ids[3:], final=True)]
        assert "".join(parts) == pair.library.decode(ids)


def test_readable_mode_decodes_word_tokens_to_plain_text():
    pair = TokenizerPair(queries.WORD_TOKENIZER)
    decoder = StreamDecoder(pair.vocabulary, readable=True)
    assert decoder.feed(pair.streamed("Héllo,  漢字", 3), final=True) == "héllo , 漢字 "


def test_lookahead_spans_entire_merge_chain():
    # Whether 0 and 1 merge depends on whether a 4 follows three symbols later.
    merges = MergeList([(3, 4, 13), (2, 3, 12), (1, 2, 11), (0, 1, 10)])
    assert merges.apply([0, 1, 2, 3]) == [10, 12]
    assert merges.apply([0, 1, 2, 3, 4]) == [0, 11, 13]
    assert merges.lookahead == 4


@pytest.mark.parametrize("seed", range(12))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    choices = random.Random(seed).choices
    pair_to_id = {}
    while len(pair_to_id) < 2 + seed // 2:
        pair_to_id.setdefault(
            tuple(choices(range(len(pair_to_id) + 2), k=2)), len(pair_to_id) + 2
        )
    merges = MergeList([(*pair, merged_id) for pair, merged_id in pair_to_id.items()])
    transducer = MergeTransducer(merges)
    for word in [
        *product((0, 1), repeat=10),
        *(choices((0, 1), k=60) for _ in range(200)),
    ]:
        emitted = [token for symbol in word for token in transducer.feed([symbol])]
        assert emitted + transducer.finish() == merges.apply(word)


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not a plain"):
        Vocabulary.from_file(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="before any merge uses it"):
        MergeList([(2, 0, 3), (0, 1, 2)])
