"""Build a global capture index over many archives with an external merge sort.

Tasks read the archives and sort their captures into bounded runs, which are persisted to shared
storage. A sample of the runs is used to partition the key space into ranges of similar size, and
the run segments in each range are merged with a loser tree. The sort key ends with the record's
path and offset, so even a single URL's history is split if it is too large for one task.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.functions.sqltext import exprs
from landfall.llm.warc.loser_tree import merge_runs
from landfall.llm.warc.reading import (
    CAPTURE_SCHEMA,
    to_record_batch,
    iter_captures,
    distribute_paths,
)
from landfall.operators.snapshots import checkpoint, lookup_side, create_snapshot

CAPTURES_PER_RUN = 100_000
CAPTURES_PER_RANGE = 250_000

_SAMPLES_PER_RANGE = 32
_RUN_SCHEMA = pa.schema({"captures": pa.list_(pa.struct(CAPTURE_SCHEMA))})
_SEGMENT_SCHEMA = _RUN_SCHEMA.append(pa.field("key_range", pa.int64()))
_MERGED_SCHEMA = pa.schema(
    [*CAPTURE_SCHEMA, *((name, pa.int64()) for name in ("key_range", "rank", "visit"))]
)


def build_capture_index(
    archives_df: DataFrame,
    *,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Return every `Capture` in the files listed in `path`, ranked by URL key and capture time.

    `rank` is the 0-based position in the whole index, and `visit` is the 1-based position among
    captures with the same URL key. Ties are broken by path and offset. Duplicate paths are read
    once, and empty input produces empty output.
    """

    def build_sorted_runs(batches):
        captures = (capture for capture, _ in iter_captures(batches))
        while run := sorted(islice(captures, run_captures)):
            yield to_record_batch([(run,)], _RUN_SCHEMA)

    runs = create_snapshot(
        distribute_paths(archives_df).mapInArrow(
            build_sorted_runs, from_arrow_schema(_RUN_SCHEMA)
        ),
        total="coalesce(sum(size(captures)), 0)",
    )
    parallelism = archives_df.sparkSession.sparkContext.defaultParallelism
    range_size = min(range_captures, runs.measures["total"] // parallelism + 1)
    segments_df = _split_runs_by_range(
        runs.frame, _compute_split_points(runs.frame, range_size)
    )
    merged_df = segments_df.groupBy("key_range").applyInArrow(
        _merge_range, from_arrow_schema(_MERGED_SCHEMA)
    )
    return _assign_global_ranks(checkpoint(merged_df))


def _iter_sort_keys(captures: pa.StructArray) -> Iterator[tuple]:
    url_key, captured_at, path, offset, *_ = captures.flatten()
    columns = url_key, captured_at.cast(pa.int64()), path, offset
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _compute_split_points(runs_df: DataFrame, range_size: int) -> list[tuple]:
    """Return the start key of each range after the first, from a fixed-size sample per range."""
    samples_per_range = min(_SAMPLES_PER_RANGE, range_size)
    sample = (
        runs_df.selectExpr("inline(captures)")
        .select(CAPTURE_SCHEMA.names[:4])
        .where(f"pmod(xxhash64(path, offset), {range_size // samples_per_range}) = 0")
        .toArrow()
    )
    keys = (
        key
        for batch in sample.to_batches()
        for key in _iter_sort_keys(batch.to_struct_array())
    )
    return sorted(keys)[samples_per_range::samples_per_range]


def _split_runs_by_range(runs_df: DataFrame, split_points: list[tuple]) -> DataFrame:
    """Split each run at the range boundaries, producing one row per sorted segment."""

    def split_runs(batches):
        for run in (row.values for batch in batches for row in batch["captures"]):
            keys = list(_iter_sort_keys(run))
            boundaries = [
                0,
                *(bisect_left(keys, key) for key in split_points),
                len(keys),
            ]
            non_empty_ranges = [
                i
                for i, (start, stop) in enumerate(pairwise(boundaries))
                if start < stop
            ]
            offsets = [*(boundaries[i] for i in non_empty_ranges), len(keys)]
            segments = pa.ListArray.from_arrays(offsets, run)
            yield pa.record_batch({"captures": segments, "key_range": non_empty_ranges})

    return runs_df.mapInArrow(split_runs, from_arrow_schema(_SEGMENT_SCHEMA))


def _merge_range(segments: pa.Table) -> pa.Table:
    """Merge the sorted segments of one key range, adding range-local `rank` and `visit`."""
    runs = segments["captures"].combine_chunks()
    captures = runs.flatten()
    offsets = accumulate(runs.value_lengths().to_pylist(), initial=0)
    merged = merge_runs(
        zip(_iter_sort_keys(captures[start:stop]), range(start, stop), strict=True)
        for start, stop in pairwise(offsets)
    )
    sort_indices, visits = [], []
    for _, url_entries in groupby(merged, key=lambda entry: entry[0][0]):
        for visit, (_, row_index) in enumerate(url_entries, start=1):
            sort_indices.append(row_index)
            visits.append(visit)
    index_columns = (
        pa.repeat(segments["key_range"][0], len(sort_indices)),
        range(len(sort_indices)),
        visits,
    )
    return pa.table(
        [*captures.take(sort_indices).flatten(), *index_columns], schema=_MERGED_SCHEMA
    )


def _assign_global_ranks(merged_df: DataFrame) -> DataFrame:
    """Convert range-local `rank` and `visit` to global values, collecting one row per range."""
    range_stats_df = merged_df.groupBy("key_range").agg(
        *exprs("count(*)", "max_by(url_key, rank)", "max_by(visit, rank)")
    )
    range_offsets = []
    rank_offset = 0
    previous_key = None
    visit_offset = 0
    for key_range, row_count, last_key, last_visit in sorted(range_stats_df.collect()):
        range_offsets.append((key_range, rank_offset, previous_key, visit_offset))
        visit_offset = last_visit + (visit_offset if last_key == previous_key else 0)
        rank_offset = rank_offset + row_count
        previous_key = last_key
    column_types = {
        "key_range": "int64",
        "first_rank": "int64",
        "open_key": "string",
        "seen": "int64",
    }
    offsets_table = pa.Table.from_batches(
        [to_record_batch(range_offsets, pa.schema(column_types))]
    )
    offsets_df = lookup_side(merged_df.sparkSession.createDataFrame(offsets_table))
    return merged_df.join(offsets_df, "key_range").selectExpr(
        *CAPTURE_SCHEMA.names,
        "first_rank + rank AS rank",
        "visit + IF(url_key = open_key, seen, 0) AS visit",
    )
