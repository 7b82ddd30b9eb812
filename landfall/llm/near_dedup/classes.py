"""Cluster near-duplicate documents with locality-sensitive hashing (LSH).

1. Documents with identical shingle sets are deduplicated into a single candidate.
2. Candidates whose sketches match in a band share an LSH bucket. Buckets with the same minimum
   member (the anchor) are merged into a candidate group.
3. Each group is split into blocks, which are verified on their full shingle sets. Nearly all
   groups fit in one block and need no further work.
4. In an oversized group the blocks overlap, which connects a large cluster of near duplicates in
   linear time. The `crowds` module then finds any missing edges, so bucket size is never capped.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs
from landfall.llm.arrays import sizes_to_offsets
from landfall.llm.corpus import select_id_and_text, configure_arrow_batch_size
from landfall.llm.groups import with_group_aggregates
from landfall.llm.near_dedup.crowds import (
    assign_cross_block_tiles,
    prune_unmatchable_members,
)
from landfall.llm.near_dedup.sketches import (
    SimilarityConfig,
    compute_band_keys,
    compute_shingle_sets,
    sketch,
)
from landfall.llm.near_dedup.verification import TILE_WEIGHT_EXPR, verify_tiles
from landfall.llm.texts import split_batches
from landfall.operators.components import connected_components
from landfall.operators.snapshots import (
    Snapshot,
    checkpoint,
    lookup_side,
    create_snapshot,
)

DOCUMENTS_PER_BLOCK = 256

_MAX_CHUNK_BYTES = 2**19


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every input row.

    `component_id` is the smallest id in a connected component of near duplicates, and that document
    is the one kept. ASCII letters are lowercased and words are split on ASCII whitespace.
    `block_documents` bounds task memory and does not affect which candidates are verified.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing
    and get a null component. Rows that share an id are treated as one document with the edges of
    all its texts. Other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents, id_column, text_column)
    signatures = checkpoint(_compute_signatures(texts, config))
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    set_ids = eligible.select("doc_id", "set_id")
    exact_matches = with_group_aggregates(
        set_ids, ["set_id"], "min(doc_id) AS src", having="group_size > 1"
    )
    candidates = _build_candidates(
        texts, eligible, _assign_bucket_anchors(eligible, block_documents)
    )
    verified_edges = verify_tiles(
        candidates.frame.withColumnRenamed("doc_id", "node"), config
    )
    components = _compute_components(
        verified_edges.union(exact_matches.select("src", "doc_id"))
    )

    if total_shingles := candidates.measures["crowded_shingles"]:
        oversized = candidates.frame.filter("size(crowds) > 0").drop("tiles")
        with_components = create_snapshot(
            _with_component_id(oversized, components)
        ).frame
        unresolved = create_snapshot(
            prune_unmatchable_members(with_components, total_shingles, config)
        ).frame
        tiled = assign_cross_block_tiles(unresolved, block_documents)
        components = _merged(components, create_snapshot(verify_tiles(tiled, config)))

    return _with_component_id(signatures, components).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's 128-bit shingle set hash (`set_id`), shingle count and LSH band keys."""

    def compute_batch_signatures(batches):
        for chunk in split_batches(batches, _MAX_CHUNK_BYTES):
            shingle_sets = compute_shingle_sets(chunk["text"], config.shingle_words)
            band_keys = compute_band_keys(
                sketch(shingle_sets, config.coordinates), config
            )
            offsets = sizes_to_offsets(np.full(len(shingle_sets), config.bands))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_hash": chunk["text_hash"],
                    "set_id": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
                }
            )

    return texts.selectExpr("*", "xxhash64(text) AS text_hash").mapInArrow(
        compute_batch_signatures,
        "doc_id long, text_hash long, set_id binary, n_shingles long, bands array<long>",
    )


def _assign_bucket_anchors(signatures: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per shingle set (`member`) and bucket `anchor`, with the anchor's block count."""
    bucketed = signatures.selectExpr(
        "xxhash64(set_id) AS member",
        f"{TILE_WEIGHT_EXPR} AS seats",
        "explode(bands) AS bucket",
    )
    anchored = with_group_aggregates(
        bucketed,
        ["bucket"],
        "min(member) AS anchor",
        "max(member) AS last",
        having="anchor < last",
        spread_by="member",
    )
    members = anchored.select("anchor", "member", "seats").distinct()
    block_count_expr = f"int(ceil(sum(seats) / {block_documents})) AS blocks"
    return with_group_aggregates(
        members, ["anchor"], block_count_expr, spread_by="member"
    )


def _build_candidates(
    texts: DataFrame, signatures: DataFrame, members: DataFrame
) -> Snapshot:
    """Select the lowest-id document of each member's shingle set, with its text, `tiles` and `crowds`.

    Each block is one tile. `crowds` lists the anchors of oversized groups, which span several
    blocks. About a quarter of their members are also hashed to a second block, so blocks overlap.
    """
    primary = "pmod(xxhash64(anchor, member), blocks)"
    secondary = "pmod(hash(member, anchor), blocks)"
    blocks_expr = (
        f"array_distinct(array({primary}, IF(member % 4 = 0, {secondary}, {primary})))"
    )
    assignments = members.groupBy("member").agg(
        *exprs(
            f"flatten(collect_list(transform({blocks_expr}, n -> anchor || ' ' || n))) AS tiles",
            "collect_list(anchor) FILTER (WHERE blocks > 1) AS crowds",
        )
    )
    representatives = (
        signatures.groupBy("set_id")
        .agg(*exprs("min(struct(doc_id, text_hash, n_shingles)) AS first"))
        .selectExpr("xxhash64(set_id) AS member", "first.*")
    )
    joined = texts.join(
        lookup_side(representatives.join(assignments, "member")), "doc_id"
    )
    candidates = (
        joined.filter("xxhash64(text) = text_hash").drop("text_hash").distinct()
    )
    return create_snapshot(
        candidates, crowded_shingles="sum(IF(size(crowds) > 0, n_shingles, 0))"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    return create_snapshot(
        components.selectExpr("node AS doc_id", "first_node AS component_id")
    ).frame


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", *exprs("coalesce(component_id, doc_id)"))


def _merged(components: DataFrame, edges: Snapshot) -> DataFrame:
    """Merge the components that are connected by the given edges."""
    if not edges.rows:
        return components
    merged_components = _compute_components(edges.frame)
    id_mapping = lookup_side(merged_components.toDF("component_id", "larger_id"))
    relabelled = components.join(id_mapping, "component_id", "left").selectExpr(
        "doc_id", "coalesce(larger_id, component_id) AS component_id"
    )
    return relabelled.union(merged_components).distinct()
