"""Compare sketch and sample estimates with exact results."""

import math
from collections import Counter

import pytest

from landfall.plans.travel import queries as travel
from landfall.plans.travel import sketches
from tests.builders import collect_sorted_rows
from tests.comparison import fetch_rows


def assert_approx_counts(estimated, exact):
    """Assert that estimated distinct counts are within tolerance of the exact counts.

    Both inputs contain (port, year, arrivals, distinct admissions) rows.
    """
    expected = {row[:3]: row[3] for row in exact}
    assert {row[:3] for row in estimated} == set(expected) and len(estimated) == len(
        expected
    )
    assert all(
        abs(row[3] - expected[row[:3]]) <= max(2, 0.05 * expected[row[:3]])
        for row in estimated
    )


def assert_frequent_route_estimates(routes, exact):
    total = sum(exact.values())
    estimates = {row[:3]: row[3] for row in routes}
    assert len(estimates) == len(routes) and {row[4] for row in routes} == {total}
    assert {route for route, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for route, estimate in estimates.items():
        assert exact[route] >= 0.0008 * total
        assert abs(estimate - exact[route]) <= 0.0002 * total


def test_approx_distinct_admissions_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        "clean_immigration",
        """SELECT port_code, arrival_year, count(*), count(DISTINCT admision_num)
           FROM clean_immigration WHERE port_code IS NOT NULL AND admision_num > 0
           GROUP BY CUBE (port_code, arrival_year)""",
    )
    assert_approx_counts(
        collect_sorted_rows(travel.approx_distinct_admissions(spark, data_dir)), exact
    )


def test_merges_stored_sketches_from_overlapping_batches(spark, warehouse):
    for start_id in (1, 100_001):
        batch_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "'AAA' AS port_code", "2016 AS arrival_year", "id AS admision_num"
        )
        warehouse.write(
            sketches.ADMISSION_SKETCHES, sketches.sketch_admissions(batch_df)
        )
    sketches_df = warehouse.read(sketches.ADMISSION_SKETCHES)
    exact = [
        (port, year, 400_000, 300_000)
        for port in ("AAA", None)
        for year in (2016, None)
    ]
    assert_approx_counts(
        collect_sorted_rows(sketches.estimate_distinct_admissions(sketches_df)), exact
    )
    assert max(collect_sorted_rows(sketches_df, "length(sketch)")) < (9000,)


def test_approx_frequent_routes_within_tolerance(spark, data_dir):
    routes = fetch_rows(
        data_dir,
        "clean_immigration",
        """SELECT residence_code, port_code, addr_code FROM clean_immigration
           WHERE residence_code <> 0 AND port_code IS NOT NULL AND addr_code IS NOT NULL""",
    )
    assert_frequent_route_estimates(
        collect_sorted_rows(travel.approx_frequent_routes(spark, data_dir)),
        Counter(routes),
    )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    arrivals_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "int(IF(id % 4 = 0, exp(rand(1) * 6), -id)) AS residence_code",
        "'a:é' AS port_code",
        "'' AS addr_code",
    )
    exact = Counter(map(tuple, arrivals_df.collect()))
    assert_frequent_route_estimates(
        collect_sorted_rows(sketches.find_frequent_routes(arrivals_df)), exact
    )
    assert (
        sketches.find_frequent_routes(arrivals_df.filter("residence_code = 0")).count()
        == 0
    )


def test_sample_covers_every_stratum_and_preserves_port_distribution(spark, sample_dir):
    records = fetch_rows(
        sample_dir, "current_immigration_records", "FROM current_immigration_records"
    )
    sample = travel.sample_immigration(spark, sample_dir).collect()
    assert len({row[:-1] for row in sample} & set(records)) == len(sample)

    stratum_sizes = Counter((row[1], row[2], row[11]) for row in records)
    sample_counts = Counter()
    stratum_weights = Counter()
    port_weights = Counter()
    for row in sample:
        stratum = (row.arrival_year, row.arrival_month, row.visa_type)
        sample_counts[stratum] += 1
        stratum_weights[stratum] += row.weight
        port_weights[row.port_code] += row.weight
    assert sample_counts == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert dict(stratum_weights) == pytest.approx(dict(stratum_sizes))
    for port, count in Counter(row[5] for row in records).items():
        assert abs(port_weights[port] - count) / len(records) <= 2.5 / math.sqrt(
            len(sample)
        )
