"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node, and every task merges the nodes connected by its local
edges. Nodes that appear in several partitions produce the edges of a smaller graph for the next
iteration. Root priorities are re-randomised each time, so even a long chain shrinks by a constant
factor and the number of iterations is logarithmic in its length.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sqltext import exprs
from landfall.operators.snapshots import lookup_side, create_snapshot

MAX_EDGES_IN_MEMORY = 2_000_000

_MIN_HUB_DEGREE = 100


def connected_components(
    edges_df: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each `node` in the (src, dst) edges with its component's `first_node` and `node_count`.

    Node IDs may be numbers or strings. Edges are undirected. Self-loops and edges with a null
    endpoint are ignored.
    """
    input_snapshot = create_snapshot(
        edges_df.filter("src <> dst").selectExpr("src", "dst")
    )
    edges_df = input_snapshot.frame
    edge_count = input_snapshot.rows
    parent_dfs = []
    for seed in count():
        contracted_df = _contract_edges(
            _partition_edges_by_node(edges_df, edge_count), seed, edges_in_memory
        )
        snapshot = create_snapshot(contracted_df, open_edges="count_if(root <> parent)")
        parent_dfs.append(
            snapshot.frame.filter("is_first").selectExpr("node", "parent")
        )
        if not (edge_count := snapshot.measures["open_edges"]):
            break
        edges_df = snapshot.frame.filter("root <> parent").selectExpr(
            "parent AS src", "root AS dst"
        )

    roots_df = parent_dfs.pop()
    for parents_df in reversed(parent_dfs):
        root_lookup_df = lookup_side(
            roots_df.selectExpr("node AS parent", "parent AS top")
        )
        roots_df = parents_df.join(root_lookup_df, "parent", "left").selectExpr(
            "node", "coalesce(top, parent) AS parent"
        )

    components_df = roots_df.groupBy("parent").agg(
        *exprs("min(node) AS first_node", "count(*) AS node_count")
    )
    return roots_df.join(lookup_side(components_df), "parent").drop("parent")


def _partition_edges_by_node(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Emit each edge in both directions and partition by `src`, salting hub nodes to avoid skew.

    A hub has more edges than the average partition, so there are fewer hubs than partitions.
    """
    directed_df = edges_df.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    num_partitions = int(edges_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hub_threshold = max(2 * edge_count // num_partitions, _MIN_HUB_DEGREE)
    hubs = []
    if edge_count > hub_threshold:
        degrees_df = (
            edges_df.select("src").union(edges_df.select("dst")).groupBy("src").count()
        )
        hubs = [
            hub for hub, _ in degrees_df.filter(f"count > {hub_threshold}").collect()
        ]
    # Include the source partition ID so that duplicate edges between two hubs are spread out too.
    salt = F.when(F.col("src").isin(hubs), F.expr("hash(dst, spark_partition_id())"))
    return directed_df.withColumn("salt", salt).repartition("src", "salt").drop("salt")


def _contract_edges(edges_df: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return one row per node and partition it appears in, with its local `root` and its `parent`.

    The parent is the node's root in a partition that holds its outgoing edges (`at_home`).
    """
    node_type = dict(edges_df.dtypes)["src"]
    output_schema = f"node {node_type}, root {node_type}, at_home boolean"
    ranked_df = edges_df.selectExpr(
        "*", f"xxhash64({seed}, src) AS src_rank", f"xxhash64({seed}, dst) AS dst_rank"
    ).sortWithinPartitions("src_rank")
    local_roots_df = ranked_df.mapInArrow(
        _make_partition_merger(edges_in_memory), output_schema
    )
    window = (
        f"OVER (PARTITION BY node ORDER BY at_home DESC, xxhash64({seed}, root), root)"
    )
    return local_roots_df.selectExpr(
        "node",
        "root",
        f"first(root) {window} AS parent",
        f"row_number() {window} = 1 AS is_first",
    )


def _make_partition_merger(
    edges_in_memory: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that merges connected nodes within a partition.

    Nested functions are pickled by value, so executors do not need this package installed.
    """

    def merge_in_chunks(batches):
        buffered = None
        for batch in batches:
            buffered = pa.Table.from_batches(
                [*buffered.to_batches(), batch] if buffered else [batch]
            )
            while len(buffered) >= edges_in_memory:
                yield find_local_roots(buffered.slice(0, edges_in_memory))
                buffered = buffered.slice(edges_in_memory)
        if buffered:
            yield find_local_roots(buffered)

    def find_local_roots(edges):
        """Map each node to the lowest-ranked node reachable through these edges."""
        endpoints = pa.concat_arrays(
            edges["src"].chunks + edges["dst"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)

        is_source = np.zeros(len(nodes), dtype=bool)
        is_source[src] = True
        roots = np.arange(len(nodes))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
            src, dst = roots[src], roots[dst]
        return pa.record_batch(
            [nodes, nodes.take(roots), is_source], ["node", "root", "at_home"]
        )

    return merge_in_chunks
