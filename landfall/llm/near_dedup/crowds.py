"""Resolve candidate groups that are too large for one tile, without capping their size.

After the first verification pass, an oversized group of near duplicates is already one component.
A group caused by shared boilerplate consists mostly of singletons, which are pruned by counting
their exclusive shingles. Only the remaining members are compared across blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs
from landfall.llm.arrays import sizes_to_segment_ids, find_run_starts
from landfall.llm.near_dedup.sketches import SimilarityConfig, compute_shingle_sets
from landfall.llm.near_dedup.verification import TILE_WEIGHT_EXPR
from landfall.llm.texts import split_batches
from landfall.operators.snapshots import lookup_side

_SHINGLES_PER_TASK = 250_000
_COMMON_SHINGLE_THRESHOLD = 4
_ENTRY_COLUMNS = ("shingle", "member", "component_id", "is_common")


def prune_unmatchable_members(
    members: DataFrame, total_shingles: int, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match a document in another component.

    To reach the similarity threshold, a set must share at least that fraction of its shingles with
    the other set. This bounds how many of its shingles can be exclusive to its own component.
    `total_shingles` is the shingle count across all members and determines the number of buckets.
    """
    num_buckets = total_shingles // _SHINGLES_PER_TASK + 1

    def partition_shingles(batches):
        for chunk in split_batches(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], config.shingle_words)
            yield _bucket_shingles(chunk, shingle_sets, num_buckets)

    entry_schema = ", ".join(f"{name} array<long>" for name in _ENTRY_COLUMNS)
    exclusive_counts = (
        members.select("member", "component_id", "text")
        .mapInArrow(partition_shingles, f"bucket long, {entry_schema}")
        .groupBy("bucket")
        .applyInArrow(_count_exclusive_shingles, "member long, own_shingles long")
        .groupBy("member")
        .agg(*exprs("sum(own_shingles) AS own_shingles"))
    )
    can_reach_threshold = (
        f"100 * coalesce(own_shingles, 0) <= {100 - config.percent} * n_shingles"
    )
    return members.join(exclusive_counts, "member", "left").filter(can_reach_threshold)


def _bucket_shingles(
    chunk: pa.RecordBatch, shingle_sets: list[np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Partition shingles into buckets by hash, along with the members that contain them.

    A shingle that is frequent within the chunk is emitted only once, flagged as common.
    """
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort()
    run_starts = find_run_starts(shingles[order])
    doc_frequencies = np.diff(run_starts, append=len(shingles))
    is_common = np.repeat(doc_frequencies > _COMMON_SHINGLE_THRESHOLD, doc_frequencies)
    is_emitted = ~is_common
    is_emitted[run_starts] = True

    shingles = shingles[order[is_emitted]]
    rows = sizes_to_segment_ids(list(map(len, shingle_sets)))[order[is_emitted]]
    id_columns = (chunk[name].to_numpy()[rows] for name in ("member", "component_id"))
    bucket = ((shingles >> 32) * num_buckets >> 32).view(np.int64)
    offsets = np.append(find_run_starts(bucket), len(bucket))
    columns = shingles, *id_columns, is_common[is_emitted]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column.astype(np.int64)) for column in columns
    ]
    return pa.record_batch(
        [bucket[offsets[:-1]], *list_arrays], ["bucket", *_ENTRY_COLUMNS]
    )


def _count_exclusive_shingles(bucket: pa.Table) -> pa.Table:
    shingles, members, components, is_common = (
        bucket[name].combine_chunks().flatten().to_numpy() for name in _ENTRY_COLUMNS
    )
    _, first_indices, codes = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(codes, is_common | (components != components[first_indices][codes]))
        > 0
    )
    member_ids, counts = np.unique(members[~is_shared[codes]], return_counts=True)
    return pa.table({"member": member_ids, "own_shingles": counts})


def assign_cross_block_tiles(unresolved: DataFrame, block_documents: int) -> DataFrame:
    """Assign tiles covering all pairs in an oversized group, except within its largest component.

    Members outside the largest component fill the first blocks, and each tile pairs one of those
    blocks with itself or any later block. The output nodes are the current component ids.
    """
    members = unresolved.selectExpr(
        "explode(crowds) AS anchor",
        "member",
        "component_id",
        f"{TILE_WEIGHT_EXPR} AS seats",
    )
    group_stats = (
        members.groupBy("anchor", "component_id")
        .agg(*exprs("sum(seats) AS seats"))
        .groupBy("anchor")
        .agg(
            *exprs(
                "max(struct(seats, component_id)).component_id AS largest",
                f"int(ceil(max(seats) / {block_documents})) AS settled",
                f"int(ceil((sum(seats) - max(seats)) / {block_documents})) AS strays",
            )
        )
        .filter("strays > 0")
    )
    block_expr = """IF(component_id = largest,
                  strays + pmod(hash(member), settled), pmod(hash(member), strays))"""
    partners_expr = "sequence(0, strays - 1 + IF(component_id = largest, 0, settled))"
    tile_expr = (
        "concat_ws(' ', anchor, least(block, partner), greatest(block, partner))"
    )
    assignments = (
        members.join(lookup_side(group_stats), "anchor")
        .selectExpr(
            "member",
            "anchor",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .groupBy("member")
        .agg(*exprs(f"collect_list({tile_expr}) AS tiles"))
    )
    return unresolved.selectExpr("member", "component_id AS node", "text").join(
        assignments, "member"
    )
