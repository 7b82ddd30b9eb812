import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.sharding import ShardPosition, ShardTree, assign_shards, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, get_edge_case_texts, read_parquet_rows

KEYS = np.arange(60_000)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots((row.shard, row.slot) for row in rows)


def test_adding_a_shard_stays_balanced_and_moves_keys_only_to_new_shard():
    before = ShardTree.even(1).place(KEYS)
    for num_shards in range(2, 27):
        after = ShardTree.even(num_shards).place(KEYS)
        assert set(after[after != before]) == {num_shards - 1}
        assert np.bincount(after) * num_shards / len(KEYS) == pytest.approx(1, abs=0.08)
        before = after


def test_key_distribution_follows_shard_weights():
    positions = [
        ShardPosition("north", "a", "1", 0, weight=4),
        ShardPosition("south", "a", "1", 1, weight=1),
        ShardPosition("south", "a", "2", None, weight=5),
        ShardPosition("south", "b", "1", 2, weight=2),
        ShardPosition("south", "b", "2", 3, weight=3),
    ]
    shard_ids = ShardTree(positions).place(KEYS)
    assert np.bincount(shard_ids) / len(KEYS) == pytest.approx(
        [0.4, 0.1, 0.2, 0.3], abs=0.01
    )
    assert (ShardTree(positions[::-1]).place(KEYS) == shard_ids).all()


def test_increasing_weight_moves_keys_only_into_reweighted_subtrees():
    tree = ShardTree.even(24)
    reweighted_tree = ShardTree(
        [replace(pos, weight=3) if pos.shard == 9 else pos for pos in tree.bays]
    )
    moves = Counter(zip(tree.place(KEYS), reweighted_tree.place(KEYS), strict=True))
    for source, target in (move for move in moves if move[0] != move[1]):
        old_path, new_path, reweighted_path = (
            tree.bays[shard].path for shard in (source, target, 9)
        )
        branch_level = next(
            level for level in range(3) if old_path[level] != new_path[level]
        )
        assert new_path[: branch_level + 1] == reweighted_path[: branch_level + 1]


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_rows_keep_columns_and_assignments_under_any_partitioning(
    spark, configure
):
    texts = get_edge_case_texts() * 20
    df = documents(spark, texts, [None, None, 7, 7, *range(len(texts) - 4)])
    sharded_df = assign_shards(df, ShardTree.even(3))
    assert sorted(sharded_df.columns) == sorted(df.columns)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "text", "rank"
    ) == collect_sorted_rows(df, "doc_id", "text", "rank")
    assignments = collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")
    assert_contiguous_slots(row[1:] for row in assignments)
    assert len({row[:2] for row in assignments}) == len({row[0] for row in assignments})

    configure("spark.sql.shuffle.partitions", "3")
    resharded_df = assign_shards(df.repartition(2), ShardTree.even(3))
    assert collect_sorted_rows(resharded_df, "doc_id", "shard", "slot") == assignments
    assert assign_shards(documents(spark, []), ShardTree.even(3)).count() == 0


def test_output_is_partitioned_by_region_rack_and_shard(spark, tmp_path):
    write_shards(
        documents(spark, ["x"] * 200), ShardTree.even(9), str(tmp_path / "out")
    )
    assert (tmp_path / "out/region=region-1/rack=rack-2/shard=8").is_dir()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


@pytest.mark.parametrize(
    "bays",
    [
        [],
        [ShardPosition("r", "a", "1", None)],
        [ShardPosition("r", "a", "1", 0, 0)],
        [ShardPosition("r", "a", "1", 0)] * 2,
    ],
)
def test_rejects_invalid_trees(bays):
    with pytest.raises(ValueError):
        ShardTree(bays)
