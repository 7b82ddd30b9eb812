"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from the hash of the row's key and its
own name, divided by its weight, and the earliest arrival wins. Children are therefore selected in
proportion to their weights, and a weight change only moves rows into or out of the changed subtrees.

A rack may have vacant bays (shard positions). When a key lands on one, its region adds another draw
to its arrival time while the other regions keep theirs. Filling a bay or adding a region therefore
takes rows evenly from all existing shards and moves none between them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.sqltext import exprs, inline_table, quoted
from landfall.llm.arrays import splitmix64
from landfall.llm.groups import get_shuffle_partitions
from landfall.operators.snapshots import lookup_side

_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class ShardPosition:
    """A position (bay) for one shard in a rack. `shard` is None while the position is vacant."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, self.name


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A rack's or region's weight is the sum over its bays, including vacant ones."""

    bays: Sequence[ShardPosition]

    def __post_init__(self):
        if (
            not self.shards
            or len(set(self.shards)) < len(self.shards)
            or min(self.shards) < 0
        ):
            raise ValueError("A tree needs shards, with distinct numbers from 0 up")
        if len({bay.path for bay in self.bays}) < len(self.bays):
            raise ValueError("The bays of a rack need distinct names")
        if not all(0 < bay.weight < np.inf for bay in self.bays):
            raise ValueError("Weights must be positive; vacate a bay to drain it")

    @classmethod
    def even(
        cls, num_shards: int, bays_per_rack: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, filling racks in order.

        Adding a shard moves rows only to the new shard.
        """
        bays_per_region = bays_per_rack * racks_per_region
        return cls(
            tuple(
                ShardPosition(
                    region=f"region-{n // bays_per_region}",
                    rack=f"rack-{n // bays_per_rack}",
                    name=f"bay-{n}",
                    shard=n if n < num_shards else None,
                )
                for n in range(-(-num_shards // bays_per_region) * bays_per_region)
            )
        )

    @property
    def shards(self) -> list[int]:
        return [bay.shard for bay in self.bays if bay.shard is not None]

    def shard_of(self, key: Column) -> Column:
        """Return the shard for each key, hashed as a string. All null keys map to the same shard."""

        @F.arrow_udf("int")
        def resolve_shard(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy()))

        return resolve_shard(F.xxhash64(key.cast("string")))

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard for each key hash."""
        regions = _build_subtrees(self.bays, 1)
        region_hashes = np.tile(hashes.astype(np.uint64), (len(regions), 1))
        arrival_times = np.array([region.wait(hashes) for region in regions])
        shards = np.full(len(hashes), -1, dtype=np.int32)
        while len(unassigned := np.flatnonzero(shards < 0)):
            for index, region, rows in _iter_rendezvous_winners(
                regions, arrival_times[:, unassigned]
            ):
                rows = unassigned[rows]
                shards[rows] = region.descend(region_hashes[index, rows])
                rejected = rows[shards[rows] < 0]
                region_hashes[index, rejected] = splitmix64(
                    region_hashes[index, rejected]
                )
                arrival_times[index, rejected] += region.wait(
                    region_hashes[index, rejected]
                )
        return shards


@dataclass(frozen=True)
class _Subtree:
    path: tuple[str, ...]
    bays: list[ShardPosition]

    def wait(self, hashes: np.ndarray) -> np.ndarray:
        bits = (
            splitmix64(hashes, xxhash.xxh64_intdigest("\0".join(self.path).encode()))
            >> 12
        )
        return -np.log((bits + 0.5) / 2**52) / sum(bay.weight for bay in self.bays)

    def descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard that each hash maps to within this subtree, or -1 for a vacant bay."""
        shards = np.full(len(hashes), -1, dtype=np.int32)
        if len(self.bays) > 1:
            children = _build_subtrees(self.bays, len(self.path) + 1)
            arrival_times = np.array([child.wait(hashes) for child in children])
            for _, child, rows in _iter_rendezvous_winners(children, arrival_times):
                shards[rows] = child.descend(hashes[rows])
        elif self.bays[0].shard is not None:
            shards[:] = self.bays[0].shard
        return shards


def _build_subtrees(bays: Sequence[ShardPosition], depth: int) -> list[_Subtree]:
    bays_by_prefix = {}
    for bay in bays:
        bays_by_prefix.setdefault(bay.path[:depth], []).append(bay)
    return [
        _Subtree(path, subtree_bays) for path, subtree_bays in bays_by_prefix.items()
    ]


def _iter_rendezvous_winners(
    subtrees: list[_Subtree], arrival_times: np.ndarray
) -> Iterator[tuple[int, _Subtree, np.ndarray]]:
    """Yield each subtree's index, the subtree, and the `arrival_times` columns where it is earliest."""
    winners = arrival_times.argmin(axis=0)
    for index, subtree in enumerate(subtrees):
        yield index, subtree, np.flatnonzero(winners == index)


def assign_shards(
    df: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` (a contiguous 0-based index within the shard), replacing any such columns.

    Slots are ordered by key hash, which gives each shard a deterministic pseudo-random order. Each
    shard is split into hash ranges that are numbered in parallel. Rows with duplicate or null keys
    get adjacent slots in the same shard, so the key should be unique. Empty input produces empty
    output.
    """
    key = quoted(key_column)
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(df) // len(tree.shards) + 1
    ).bit_length()
    assigned = df.select(
        tree.shard_of(F.col(key)).alias("shard"),
        *exprs("struct(*) AS row", f"xxhash64('slot', string({key})) AS rank"),
    ).selectExpr("*", f"shiftright(rank, {64 - slice_bits}) AS slice")
    slice_offsets = (
        assigned.groupBy("shard", "slice")
        .agg(*exprs("count(*) AS size"))
        .selectExpr(
            "shard",
            "slice",
            "sum(size) OVER (PARTITION BY shard ORDER BY slice) - size AS start",
        )
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY shard, slice ORDER BY rank, row.{key})"
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned.join(
        lookup_side(slice_offsets), ["shard", "slice"], "left"
    ).selectExpr(
        *(f"row.{quoted(name)}" for name in passthrough_columns),
        "shard",
        f"start + {row_number_expr} - 1 AS slot",
    )


def write_shards(
    df: DataFrame, tree: ShardTree, output_dir: str, key_column: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, each file sorted by slot."""
    shard_locations = [
        (bay.region, bay.rack, bay.shard) for bay in tree.bays if bay.shard is not None
    ]
    partition_columns = ["region", "rack", "shard"]
    locations_df = df.sparkSession.sql(inline_table(shard_locations, partition_columns))
    sharded = assign_shards(df, tree, key_column).drop("region", "rack")
    sorted_df = sharded.join(F.broadcast(locations_df), "shard").sortWithinPartitions(
        *partition_columns, "slot"
    )
    sorted_df.write.partitionBy(*partition_columns).parquet(output_dir)
