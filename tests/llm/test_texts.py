import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm.texts import MAX_CHUNK_ROWS, split_batches, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

TEXT_FRAGMENTS = st.sampled_from(
    [*filter(None, EDGE_CASE_TEXTS[:-1]), "\0", "A", "a" * 7, "a" * 63, "\n"]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=6).map("".join), min_size=2))
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    result = split_words(pa.array(texts)[1:])
    words = [word for text in texts[1:] for word in words_of(text)]
    assert list(result.per_text) == [len(words_of(text)) for text in texts[1:]]
    assert list(result.sizes) == [len(word.encode()) for word in words]
    pairs = set(zip(words, result.fingerprints, strict=True))
    assert len(pairs) == len(set(words)) == len(set(result.fingerprints))


def test_fingerprint_depends_on_every_byte_at_any_word_length():
    words = {
        "a" * left + "b" + "a" * right for left in range(80) for right in range(80)
    }
    assert len(set(split_words(pa.array([" ".join(words)])).fingerprints)) == len(words)


def test_split_batches_bounds_chunk_size_without_splitting_texts():
    texts = ["x" * 40] * 9 + ["y" * 500] + [""] * (MAX_CHUNK_ROWS + 1)
    batches = [
        pa.record_batch({"text": pa.array(rows, pa.string())}) for rows in ([], texts)
    ]
    chunks = [chunk["text"].to_pylist() for chunk in split_batches(batches, limit=100)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) <= MAX_CHUNK_ROWS and len("".join(chunk[:-1])) < 100
        for chunk in chunks
    )
