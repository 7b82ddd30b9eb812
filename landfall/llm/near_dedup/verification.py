"""Verify candidates by exact Jaccard similarity within tiles (document groups of bounded size).

Every pair in a tile could match, so a tile emits only enough edges to preserve its connected
components. The number of edges is always less than the number of members.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import sizes_to_segment_ids
from landfall.llm.near_dedup.sketches import SimilarityConfig, compute_shingle_sets
from landfall.llm.texts import split_batches

# Weight documents by shingle count so that a tile of long texts still fits in a task's memory.
TILE_WEIGHT_EXPR = "int(ceil(n_shingles / 4096))"

_SHINGLE_BATCH_SIZE = 4096


def verify_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (src, dst) edges connecting the nodes of near duplicates that share a tile.

    Each row of `candidates` has a `node`, its `text` and the keys of its `tiles`.
    """

    def verify_partition(batches):
        sources, targets = [], []
        for _, members in groupby(
            _iter_tile_members(batches, config.shingle_words), key=itemgetter(0)
        ):
            _, nodes, shingle_sets = zip(*members, strict=True)
            roots = _find_component_roots(
                compute_jaccard_matches(shingle_sets, config.percent)
            )
            for node, root in zip(nodes, roots, strict=True):
                if node != nodes[root]:
                    sources.append(nodes[root])
                    targets.append(node)
        yield pa.record_batch(
            [sources, targets], pa.schema({"src": "int64", "dst": "int64"})
        )

    tile_members = candidates.selectExpr("explode(tiles) AS tile", "node", "text")
    sorted_members = tile_members.repartition("tile").sortWithinPartitions(
        "tile", "node"
    )
    return sorted_members.mapInArrow(verify_partition, "src long, dst long")


def compute_jaccard_matches(
    shingle_sets: tuple[np.ndarray, ...], percent: int
) -> np.ndarray:
    """Return a pairwise boolean matrix of the exact test `100 * intersection >= percent * union`."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    elements = np.concatenate(shingle_sets)
    order = elements.argsort()
    elements = elements[order]
    rows = sizes_to_segment_ids(sizes)[order]
    equals_previous = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    rows = rows[is_shared]

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), dtype=np.int64)
    batch_starts = columns.searchsorted(
        np.arange(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE)
    )
    for start, stop in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:stop] - columns[start]
        incidence = np.zeros(
            (len(shingle_sets), batch_columns[-1] + 1), dtype=np.float32
        )
        incidence[rows[start:stop], batch_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def _iter_tile_members(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple]:
    for chunk in split_batches(batches):
        tiles = chunk["tile"].to_pylist()
        nodes = chunk["node"].to_pylist()
        yield from zip(
            tiles,
            nodes,
            compute_shingle_sets(chunk["text"], shingle_words),
            strict=True,
        )


def _find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return, for each member, the smallest index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_neighbour_roots = np.where(adjacency, roots, len(adjacency)).min(axis=1)
        if (min_neighbour_roots == roots).all():
            return roots.tolist()
        roots = min_neighbour_roots[min_neighbour_roots]
