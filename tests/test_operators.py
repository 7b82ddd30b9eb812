"""Test distributed operators against brute-force results, with skewed keys and many partitions."""

import bisect
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from landfall.functions.sqltext import exprs
from landfall.operators import profile, quantiles
from landfall.operators.clustering import cluster_rows
from landfall.operators.components import connected_components
from landfall.operators.fuzzy import join_within_one_edit
from landfall.operators.ordering import with_previous_row
from landfall.operators.partitioning import assign_range_slices, rebalance_for_write
from landfall.operators.sampling import stratified_sample
from landfall.operators.snapshots import BROADCAST_LIMIT_CONF, create_snapshot
from tests.builders import (
    reference_connected_components,
    edit_distance,
    frame,
    plan_of,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows


def test_snapshot_is_broadcast_only_below_size_limit(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_CONF, "10000")
    snapshot = create_snapshot(
        spark.range(100).selectExpr("id", "array(struct(repeat('x', 500))) AS nested")
    )
    assert snapshot.rows == 100
    assert "Broadcast" in plan_of(spark.range(9).join(snapshot.join_side("id"), "id"))
    assert "Broadcast" not in plan_of(spark.range(9).join(snapshot.join_side(), "id"))


def test_skew_join_is_used_when_snapshot_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_LIMIT_CONF, "0")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS key", "id"
    )
    joined_df = df.join(
        create_snapshot(df.groupBy("key").count()).join_side(), "key", "left"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_snapshot_is_computed_once(spark):
    nondeterministic_df = spark.range(5).selectExpr(
        "reflect('java.lang.Math', 'random') AS r"
    )
    snapshot = create_snapshot(nondeterministic_df, top="max(r)")
    assert collect_sorted_rows(snapshot.frame) == collect_sorted_rows(snapshot.frame)
    assert snapshot.measures == {"top": collect_sorted_rows(snapshot.frame)[-1][0]}


@pytest.mark.usefixtures("like_a_cluster")
def test_rebalance_splits_hot_key_and_colocates_most_other_keys(spark, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_key_expr = "IF(id % 2 = 0, 0, id % 200) AS key"
    df = spark.range(0, 8000, 1, 16).selectExpr(
        skewed_key_expr, "sha2(string(id), 512) AS v"
    )
    assignments = (
        rebalance_for_write(df, ["key"])
        .selectExpr("key", "spark_partition_id()", "v")
        .collect()
    )
    assignments = [(key, partition_id) for key, partition_id, _ in assignments]
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 2000
    assert list(Counter(key for key, _ in set(assignments)).values()).count(1) > 70


@pytest.mark.usefixtures("like_a_cluster")
def test_range_slices_split_a_single_key(spark):
    sliced_df = assign_range_slices(
        spark.range(4000).selectExpr("1 AS key", "id"), ["key", "id"]
    )
    slice_ids = [
        slice_id for _, slice_id in collect_sorted_rows(sliced_df, "id", "slice")
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 1000


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("hot_group_rows", [0, 50, 10_000])
def test_previous_row_is_independent_of_hot_group_threshold(spark, hot_group_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice([7, 8, rng.randrange(300)]), rng.randrange(3), n)
        for n in range(1500)
    ]
    expected = []
    for _, group_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        ids = [n for _, _, n in group_rows]
        expected += zip(ids, itertools.count(1), [None, *ids])
    df = frame(spark, {"key": "int", "day": "int", "n": "int"}, rows)
    result = with_previous_row(df, "key", ["day", "n"], hot_group_rows)
    assert collect_sorted_rows(result, "n", "position", "previous.n") == sorted(
        expected
    )


def test_quantiles_of_low_cardinality_values(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-5, 40) for _ in range(size)]
        for size in (1, 2, 11, 20, 101)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    counts_df = quantiles.cumulative_counts(
        frame(spark, {"g": "int", "v": "int"}, rows), ["g"], "v"
    )
    result = counts_df.groupBy("g").agg(
        *exprs(quantiles.interpolated_quantile("v", 0.9)),
        *exprs(quantiles.nearest_rank_quantile("v", 0.95)),
    )
    expected = [
        (
            size,
            float(np.quantile(values, 0.9)),
            sorted(values)[-(-95 * size // 100) - 1],
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("size", [2, 8, 3001])
def test_exact_quartiles_across_slices(spark, size):
    rng = random.Random(size)
    values = [rng.choice([5.0, rng.gauss(0, 1e6), rng.random()]) for _ in range(size)]
    rows = [(value, None) for value in [*values, math.nan, math.inf, None]]
    result = profile.describe_numeric(
        frame(spark, {"v": "double", "blank": "int"}, rows)
    )
    stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, np.linspace(0, 1, 5)),
    ]
    expected = [("v", size, *map(float, stats)), ("blank", 0, *[None] * 7)]
    assert_same_rows(result.collect(), expected)


def test_approx_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(0, 300_000, 1, 300).selectExpr(
        "IF(id % 3 = 0, 1D, exp(randn(1))) AS skewed", "double('NaN') AS blank"
    )
    values = sorted(df.toArrow()["skewed"].to_pylist())
    blank_stats, skewed_stats = collect_sorted_rows(profile.approx_describe_numeric(df))
    assert blank_stats == ("blank", 0, *[None] * 5)
    assert (skewed_stats[1], skewed_stats[2], skewed_stats[6]) == (
        len(values),
        values[0],
        values[-1],
    )
    for fraction, estimate in zip((0.25, 0.5, 0.75), skewed_stats[3:6], strict=True):
        assert bisect.bisect_left(values, estimate) <= (fraction + 0.001) * len(values)
        assert bisect.bisect_right(values, estimate) >= (fraction - 0.001) * len(values)


@pytest.mark.parametrize("percent", [1, 7, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, percent):
    stratum_sizes = {None: 1, "a": 100, "b": 101, "hot": 20_000}
    strata = [stratum for stratum, size in stratum_sizes.items() for _ in range(size)]
    df = frame(spark, {"id": "bigint", "kind": "string"}, list(enumerate(strata)))
    hashed_rows = collect_sorted_rows(
        df, "shiftrightunsigned(xxhash64(5L, id), 12)", "id", "kind"
    )
    expected = []
    for stratum, size in stratum_sizes.items():
        sample_size = -(-size * percent // 100)
        expected += [
            (n, stratum, size / sample_size)
            for _, n, kind in hashed_rows
            if kind == stratum
        ][:sample_size]
    sample_df = stratified_sample(
        df.repartition(5), ["kind"], "id", percent / 100, seed=5
    )
    assert_same_rows(sample_df.collect(), expected)


def test_different_seeds_produce_different_samples(spark):
    df = spark.range(1000).selectExpr("id", "0 AS kind")
    first, second = (
        collect_sorted_rows(stratified_sample(df, ["kind"], "id", 0.1, seed))
        for seed in (1, 2)
    )
    assert len(set(first) & set(second)) < 30


def test_fuzzy_join_returns_exactly_the_pairs_within_one_edit(spark):
    words = [
        "".join(word)
        for size in range(5)
        for word in itertools.product("aÅ😀", repeat=size)
    ]
    left_df = frame(spark, {"a": "string"}, [(word,) for word in [*words, None]])
    pairs_df = join_within_one_edit(left_df, left_df.selectExpr("a AS b"), "a", "b")
    expected = [
        (a, b, edits)
        for a in words
        for b in words
        if (edits := edit_distance(a, b)) <= 1
    ]
    assert collect_sorted_rows(pairs_df, "a", "b", "edits") == sorted(expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("node_type", "name"), [("bigint", int), ("string", "né{}".format)]
)
def test_connected_components_of_chain_star_and_random_graphs(spark, node_type, name):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(600)]
    star_edges = [(1500, n) for n in range(1000, 1500)]
    random_edges = [tuple(rng.sample(range(2000, 2900), 2)) for _ in range(450)]
    edges = [
        (name(a), name(b))
        for a, b in chain_edges + star_edges + star_edges + random_edges
    ]
    ignored_edges = [(name(1), None), (name(9999), name(9999))]
    edges_df = frame(spark, {"src": node_type, "dst": node_type}, edges + ignored_edges)
    result = connected_components(edges_df)
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert collect_sorted_rows(result, "node", "first_node", "node_count") == expected


def test_connected_components_when_edges_exceed_in_memory_limit(spark):
    edges = [(0, n) for n in range(1, 6000)] + [(n, -n) for n in range(1, 6000, 7)]
    edges_df = frame(spark, {"src": "bigint", "dst": "bigint"}, edges)
    result = connected_components(edges_df, edges_in_memory=1000)
    assert set(collect_sorted_rows(result, "first_node", "node_count")) == {
        (-5993, len(edges) + 1)
    }


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(frame(spark, {"src": "int", "dst": "int"}, [])).count()
        == 0
    )


def test_clusters_are_numbered_in_ascending_centroid_order(spark):
    points_df = spark.sql("SELECT explode(array(0D, 2D, 100D, 100D, -50D)) AS v")
    result = cluster_rows(points_df.selectExpr("v", "array(v, 1D) AS features"), 3)
    expected = [(-50, 0, 0), (0, 1, 1), (2, 1, 1), (100, 2, 0), (100, 2, 0)]
    assert collect_sorted_rows(result, "v", "cluster", "distance") == expected


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_distinct_points_than_clusters(spark, count):
    result = cluster_rows(spark.range(count).selectExpr("array(1D, 2D) AS features"), 4)
    assert collect_sorted_rows(result, "cluster", "distance") == [(0, 0)] * count
