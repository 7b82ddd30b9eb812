"""Pack many small entries into a few rows to reduce shuffle size.

An n-gram stored as its own Spark row takes about 50 bytes. Instead, each task packs its sorted
entries for one shard into a single row, called a block. Delta and varint encoding within the block
reduce each entry to about four bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landfall.llm.arrays import sizes_to_offsets, find_run_starts
from landfall.llm.katz.sorting import SortKeyEncoder, find_shard_offsets
from landfall.llm.texts import to_bytes_and_offsets, to_binary_array

PACKED_BLOCK_SCHEMA = (
    "shard long, size long, key_rows long, base long, integers binary, values binary"
)

_MAX_BUFFERED_ENTRIES = 600_000


class Entries(NamedTuple):
    """A batch of entries, each with one column of `keys`, an integer and an optional float."""

    keys: np.ndarray
    numbers: np.ndarray
    values: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(
            *(
                field if field is None else field.take(indices, axis=-1)
                for field in self
            )
        )

    def in_order(self) -> "Entries":
        encoder = SortKeyEncoder(self.keys)
        order = encoder.keys.argsort()
        values = None if self.values is None else self.values[order]
        return Entries(
            encoder.columns(encoder.keys[order]), self.numbers[order], values
        )

    def combined(self, from_runs: bool = False) -> "Entries":
        """Sort and aggregate by key, summing `numbers` and keeping an arbitrary value per key."""
        encoder = SortKeyEncoder(self.keys)
        order = encoder.keys.argsort(stable=from_runs)
        keys = encoder.keys[order]
        starts = find_run_starts(keys)
        totals = np.diff(
            sizes_to_offsets(self.numbers[order])[np.append(starts, len(keys))]
        )
        return Entries(
            encoder.columns(keys[starts]), totals, self.values[order[starts]]
        )

    def followed_by(self, other: "Entries") -> "Entries":
        pairs = zip(self, other, strict=True)
        return Entries(
            *(a if a is None else np.concatenate([a, b], axis=-1) for a, b in pairs)
        )


def pack_entries(entries: Entries, cuts: np.ndarray) -> pa.RecordBatch:
    """Pack sorted entries into one block per non-empty shard, range-partitioned by key prefix."""
    offsets = find_shard_offsets(entries.keys[: len(cuts)], cuts)
    shards = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    starts, sizes = offsets[:-1], np.diff(offsets)
    # Delta-encode an id only if all earlier key rows match those of the previous entry.
    is_delta = np.ones(offsets[-1], dtype=bool)
    planes = []
    is_delta[starts] = False
    for row in entries.keys:
        encoded = row.copy()
        encoded[1:] -= row[:-1] * is_delta[1:]
        planes += _encode_varint_planes(encoded, offsets)
        is_delta &= encoded == 0
    bases = np.minimum.reduceat(entries.numbers, starts)
    planes += _encode_varint_planes(entries.numbers - np.repeat(bases, sizes), offsets)

    values = pa.nulls(len(shards), pa.binary())
    if entries.values is not None:
        values = to_binary_array(entries.values, offsets * entries.values.itemsize)
    return pa.record_batch(
        {
            "shard": shards,
            "size": sizes,
            "key_rows": pa.repeat(len(entries.keys), len(shards)),
            "base": bases,
            "integers": pc.binary_join_element_wise(*planes, b""),
            "values": values,
        }
    )


def unpack_entries(blocks: pa.RecordBatch) -> Entries:
    """Decode one or more blocks and return their entries in block order."""
    data, offsets = to_bytes_and_offsets(blocks["integers"])
    sizes = blocks["size"].to_numpy()
    cursors = offsets[:-1]
    keys = np.empty((blocks["key_rows"][0].as_py(), sizes.sum()), dtype=np.int64)
    is_absolute = np.zeros(sizes.sum(), dtype=bool)
    is_absolute[sizes_to_offsets(sizes)[:-1]] = True
    for row in keys:
        encoded = _decode_varint_planes(data, cursors, sizes)
        prefix_sums = sizes_to_offsets(encoded)
        last_absolute = np.maximum.accumulate(
            np.arange(len(row), dtype=np.int32) * is_absolute
        )
        np.subtract(prefix_sums[1:], prefix_sums.take(last_absolute), out=row)
        is_absolute |= encoded != 0
    numbers = _decode_varint_planes(data, cursors, sizes) + np.repeat(
        blocks["base"].to_numpy(), sizes
    )
    if blocks["values"].null_count:
        return Entries(keys, numbers)
    return Entries(
        keys, numbers, to_bytes_and_offsets(blocks["values"])[0].view(np.float64)
    )


def repartition_by_shard(blocks: DataFrame) -> DataFrame:
    """Repartition and sort blocks by shard, allowing skewed shards to be split across tasks."""
    return blocks.hint("rebalance", "shard").sortWithinPartitions("shard")


def deliveries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Entries]]:
    """Unpack blocks sorted by shard, yielding `(shard, entries)` chunks of bounded size."""
    buffer = []
    buffered_count = 0
    current_shard = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        sizes = batch["size"].to_numpy()
        offsets = sizes_to_offsets(sizes)
        slice_starts = find_run_starts(
            np.array([shards, offsets[:-1] * 8 // _MAX_BUFFERED_ENTRIES])
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            if buffer and (
                shards[start] != current_shard
                or buffered_count >= _MAX_BUFFERED_ENTRIES
            ):
                yield current_shard, unpack_entries(pa.concat_batches(buffer))
                buffer, buffered_count = [], 0
            buffer.append(batch[start:stop])
            buffered_count += offsets[stop] - offsets[start]
            current_shard = int(shards[start])
    if buffer:
        yield current_shard, unpack_entries(pa.concat_batches(buffer))


def combine_shard_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Entries]]:
    """Yield each shard once, with all its entries aggregated by key."""
    current_shard, aggregated = None, None
    for shard, entries in deliveries(batches):
        if shard != current_shard and current_shard is not None:
            yield current_shard, aggregated
        runs = aggregated.followed_by(entries) if shard == current_shard else entries
        current_shard = shard
        aggregated = runs.combined(from_runs=True)
    if current_shard is not None:
        yield current_shard, aggregated


def _encode_varint_planes(
    numbers: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.Array]:
    """Varint-encode integers as byte planes, each split into blocks at `offsets`.

    The first plane holds the lowest seven bits of every integer, and each later plane holds the
    next seven bits of those that need them. The top bit of each byte is the continuation bit.
    """
    numbers = numbers.view(np.uint64)
    while len(numbers):
        has_more = numbers > 127
        yield to_binary_array(
            numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) * 128, offsets
        )
        continued = np.flatnonzero(has_more)
        numbers = numbers.take(continued) >> 7
        offsets = continued.searchsorted(offsets)


def _decode_varint_planes(
    data: np.ndarray, cursors: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Decode `sizes` integers from each block at its cursor, advancing `cursors` in place."""
    spans_and_gaps = to_binary_array(
        data, np.column_stack([cursors, cursors + sizes]).ravel()
    )
    plane, offsets = to_bytes_and_offsets(spans_and_gaps[::2])
    cursors += sizes
    numbers = np.zeros(len(plane), dtype=np.int64)
    continued = np.flatnonzero(plane > 127)
    if len(continued):
        numbers[continued] = (
            _decode_varint_planes(
                data, cursors, np.diff(continued.searchsorted(offsets))
            )
            << 7
        )
    numbers |= plane & 127
    return numbers
