"""Test spatial joins against brute force, covering dense clusters, the antimeridian and a pole."""

import itertools
import random

import pytest

from landfall.functions.geo import point
from landfall.operators.spatial import join_nearest_target, build_proximity_edges
from tests.builders import (
    reference_connected_components,
    frame,
    haversine_km,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows

DEGREES_PER_KM = 1 / 111.195


def generate_nearby_positions(rng, count, latitude, longitude, spread_km):
    def jitter(centre):
        return centre + rng.uniform(-spread_km, spread_km) * DEGREES_PER_KM

    return [
        (min(90, jitter(latitude)), (jitter(longitude) + 180) % 360 - 180)
        for _ in range(count)
    ]


def make_points_df(spark, id_col, positions):
    schema = {id_col: "int", "lat": "double", "lon": "double"}
    df = frame(spark, schema, [(n, *position) for n, position in enumerate(positions)])
    return df.selectExpr(id_col, f"{point('lat', 'lon')} AS point")


@pytest.mark.parametrize("crowded_cell_points", [8, 10_000])
def test_nearest_target_join_matches_brute_force(spark, crowded_cell_points):
    rng = random.Random(4)
    polar_positions = [
        (89.8 + rng.random() / 5, rng.uniform(-180, 180)) for _ in range(40)
    ]
    targets = [
        *generate_nearby_positions(rng, 300, 40, -100, 0.3),
        *generate_nearby_positions(rng, 40, 40, -100, 300),
        *generate_nearby_positions(rng, 60, 0, 180, 60),
        *polar_positions[:20],
        *[(10.0, 10.0)] * 30,
    ]
    origins = [
        *generate_nearby_positions(rng, 100, 40, -100, 0.5),
        *generate_nearby_positions(rng, 200, 40, -100, 120),
        *generate_nearby_positions(rng, 50, 0, 180, 120),
        *polar_positions[20:],
        *generate_nearby_positions(rng, 10, 10, 10, 50),
    ]
    expected = []
    for origin_id, position in enumerate(origins):
        distance, target_id = min(
            (haversine_km(position, p), n) for n, p in enumerate(targets)
        )
        if distance <= 50:
            expected.append((origin_id, target_id, distance))
    result = join_nearest_target(
        make_points_df(spark, "origin", origins),
        make_points_df(spark, "site", targets),
        radius_km=50,
        crowded_cell_points=crowded_cell_points,
    )
    assert 0 < len(expected) < len(origins)
    assert_same_rows(result.collect(), expected)


def test_proximity_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(5)
    positions = [
        *generate_nearby_positions(rng, 400, 40, -100, 0.4),
        *generate_nearby_positions(rng, 200, 0, 180, 4),
        *[(90.0, longitude) for longitude in (0, 120, -77)],
        *[(10.0, 10.0)] * 50,
    ]
    # Add pairs of dense clusters separated by roughly the 500 m distance threshold.
    for step in range(12):
        positions += generate_nearby_positions(rng, 15, step, 30, 0.03)
        positions += generate_nearby_positions(
            rng, 15, step + (0.53 + step * 0.004) * DEGREES_PER_KM, 30, 0.03
        )
    close_pairs = [
        (a, b)
        for a, b in itertools.combinations(range(len(positions)), 2)
        if haversine_km(positions[a], positions[b]) <= 0.5
    ]
    edges = set(
        collect_sorted_rows(
            build_proximity_edges(make_points_df(spark, "name", positions), 0.5)
        )
    )
    nodes = range(len(positions))
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, close_pairs)
    assert len(edges) < 2 * len(positions) < len(close_pairs) / 10
