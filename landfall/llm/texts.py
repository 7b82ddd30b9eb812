"""Vectorised access to the texts of Arrow batches, for code that runs inside tasks."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landfall.llm.arrays import sizes_to_offsets, find_run_starts, splitmix64

MAX_CHUNK_BYTES = 4 * 2**20
MAX_CHUNK_ROWS = 2048

_LONGEST_VECTORISED_SPAN = 64


class WordBatch(NamedTuple):
    """The words of several texts in order: their 64-bit `fingerprints` and `sizes` in bytes."""

    fingerprints: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into portions of about `limit` bytes of `text`. A longer text stays whole."""
    for batch in batches:
        bytes_before = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in pairwise(
            [*find_run_starts(bytes_before // limit), len(batch)]
        ):
            for first in range(start, stop, MAX_CHUNK_ROWS):
                yield batch.slice(first, min(MAX_CHUNK_ROWS, stop - first))


def split_words(texts: pa.Array) -> WordBatch:
    """Lower-case A to Z and split at blanks, tabs and the other ASCII white space."""
    lowered = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(lowered, b"", b" ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    sizes = stops - starts
    return WordBatch(
        fingerprints(data, starts, sizes), sizes, np.diff(starts.searchsorted(offsets))
    )


def fingerprints(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes. All spans advance eight bytes at a time."""
    eights = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def block(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return eights[starts] << (64 - 8 * np.minimum(bytes_left, 8).astype(np.uint8))

    seeds = splitmix64(np.arange(_LONGEST_VECTORISED_SPAN + 1))
    hashes = splitmix64(seeds.take(sizes, mode="clip") ^ block(starts, sizes))
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _LONGEST_VECTORISED_SPAN, 8):
        bytes_left = sizes[longer] - done
        hashes[longer] = splitmix64(
            hashes[longer] ^ block(starts[longer] + done, bytes_left)
        )
        longer = longer[bytes_left > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes.view(np.int64)


def to_code_points(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in order, each text followed by `ending`, and their numbers."""
    joined = ending.join([*texts.to_numpy(zero_copy_only=False), ""])
    per_text = pc.utf8_length(texts).to_numpy() + len(ending)
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), per_text


def all_characters() -> np.ndarray:
    """Every Unicode character at the index of its code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in order, and the offsets between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets as an array of binaries, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
