"""Exact geospatial distance joins that avoid all-pairs comparison, even for dense clusters.

Rows store their position in a `point` column, as built by `functions.geo`. Points are joined on
the cubic cells of a 3D grid. Cells too dense to join directly are subdivided, and subcells are
pruned by bounding-box distance.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from landfall.functions.geo import (
    AXES,
    chord,
    great_circle_to_chord_km,
    chord_to_great_circle_km,
)
from landfall.functions.sqltext import exprs, identifier_list, literal, quoted
from landfall.operators.columns import union_all
from landfall.operators.snapshots import checkpoint, lookup_side, create_snapshot

DENSE_CELL_THRESHOLD = 64

# Points within 0.01 mm are treated as the same position.
_POSITION_TOLERANCE_KM = 1e-8
# Must be a power of two so that subcells nest exactly in floating point.
_SPLITS_PER_AXIS = 4


def join_nearest_target(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    crowded_cell_points: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each origin to its nearest target within the radius, and add `distance_km`.

    An origin is keyed by all columns except `point` and may have several points. It only matches
    targets with equal `on` columns, and is dropped if none is within the radius. Ties between
    targets at the same position are broken by their other columns, in ascending order.
    """
    origin_keys = [name for name in origins.columns if name != "point"]
    target_cols = [name for name in targets.columns if name not in ("point", *on)]
    max_chord_km = great_circle_to_chord_km(radius_km)
    cell_size = 2 * max_chord_km

    snapped_position = _axis_struct_expr(
        lambda axis: f"floor(point.{axis} / {literal(_POSITION_TOLERANCE_KM)} + 0.5)"
    )
    distinct_targets = (
        targets.groupBy(*on, *exprs(f"{snapped_position} AS position"))
        .agg(*exprs(f"min(struct({identifier_list(target_cols)}, point)) AS target"))
        .selectExpr(*on, "target", f"{_cell_expr('target.point', cell_size)} AS cell")
    )
    min_corner = _axis_struct_expr(
        lambda axis: f"floor((point.{axis} - {literal(max_chord_km)}) / {literal(cell_size)})"
    )
    probes = origins.distinct().selectExpr(
        "*", f"explode({_cell_block_expr(min_corner)}) AS cell"
    )
    join_keys = [*on, "cell"]

    candidate_dfs = []
    remaining_targets = create_snapshot(distinct_targets)
    while True:
        cell_counts = remaining_targets.frame.groupBy(*join_keys).count()
        dense_cells = create_snapshot(
            cell_counts.filter(f"count > {crowded_cell_points}").drop("count")
        )
        if not dense_cells.rows or cell_size < _POSITION_TOLERANCE_KM:
            candidate_dfs.append(probes.join(remaining_targets.join_side(), join_keys))
            break
        sparse_targets = remaining_targets.frame.join(
            dense_cells.join_side(), join_keys, "left_anti"
        )
        candidate_dfs.append(probes.join(lookup_side(sparse_targets), join_keys))

        cell_size /= _SPLITS_PER_AXIS
        dense_targets = remaining_targets.frame.join(
            dense_cells.join_side(), join_keys, "left_semi"
        )
        remaining_targets = create_snapshot(
            dense_targets.selectExpr(
                *on, "target", f"{_cell_expr('target.point', cell_size)} AS cell"
            )
        )
        probes = checkpoint(
            _refine_probes(
                probes, remaining_targets.frame, origin_keys, on, max_chord_km
            )
        )

    nearest_expr = (
        f"min(struct({chord('point', 'target.point')} AS chord, target)) AS best"
    )
    return (
        union_all(candidate_dfs)
        .filter(f"{chord('point', 'target.point')} <= {literal(max_chord_km)}")
        .groupBy(*origin_keys)
        .agg(*exprs(nearest_expr))
        .selectExpr(
            *map(quoted, origin_keys),
            *(f"best.target.{quoted(name)}" for name in target_cols),
            f"{chord_to_great_circle_km('best.chord')} AS distance_km",
        )
    )


def _refine_probes(
    probes: DataFrame,
    targets: DataFrame,
    origin_keys: Sequence[str],
    on: Sequence[str],
    max_chord_km: float,
) -> DataFrame:
    """Reassign each probe to the subcells that could contain its nearest target."""
    subcells = (
        targets.groupBy(*on, "cell")
        .agg(*exprs(f"{_bounding_box_expr('target.point')} AS box"))
        .selectExpr(*on, "cell AS part", f"{_parent_cell_expr('cell')} AS cell", "box")
    )
    probe_key = f"{identifier_list(origin_keys)}, point.x, point.y, point.z"
    upper_bound = f"min({chord('point', 'box.sample')}) OVER (PARTITION BY {probe_key})"
    lower_bound = _box_distance_expr("point", "point", "box.low", "box.high")
    return (
        probes.join(lookup_side(subcells), [*on, "cell"])
        .filter(f"{lower_bound} <= {literal(max_chord_km)}")
        .selectExpr(
            *map(quoted, origin_keys),
            "point",
            "part AS cell",
            f"{lower_bound} <= {upper_bound} AS near",
        )
        .filter("near")
        .drop("near")
    )


def build_proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Build (src, dst) edges that connect `name`s whose points are within the radius.

    Not every nearby pair gets an edge, but the connected components match those of the full
    proximity graph. Cells are small enough that all their points are within the radius, so each
    point is linked to the cell's minimum name. Two cells get a single edge as soon as any pair of
    their points is found to be within the radius.
    """
    max_chord_km = great_circle_to_chord_km(radius_km)
    cell_size = math.nextafter(max_chord_km / math.sqrt(3), 0)
    points = checkpoint(points.distinct()).selectExpr(
        "*", f"{_cell_expr('point', cell_size)} AS cell"
    )
    cells = create_snapshot(
        points.groupBy("cell").agg(
            *exprs("min(name) AS anchor", f"{_bounding_box_expr('point')} AS box")
        )
    )
    anchored_points = points.join(cells.join_side("cell", "anchor"), "cell")
    edge_dfs = [anchored_points.selectExpr("name AS src", "anchor AS dst")]

    # Cells in range are at most two steps apart per axis, so a block of parent cells covers them.
    min_corner = _parent_cell_expr(_axis_struct_expr(lambda axis: f"cell.{axis} - 2"))
    src_cells = cells.frame.selectExpr(
        "anchor AS src",
        "cell AS cell_a",
        "box AS a",
        f"explode({_cell_block_expr(min_corner)}) AS area",
    )
    dst_cells = cells.join_side().selectExpr(
        "anchor AS dst",
        "cell AS cell_b",
        "box AS b",
        f"{_parent_cell_expr('cell')} AS area",
    )
    candidate_pairs = src_cells.join(dst_cells, "area").filter("src < dst")

    while True:
        within_radius = f"{chord('a.sample', 'b.sample')} <= {literal(max_chord_km)}"
        evaluated_pairs = checkpoint(
            candidate_pairs.filter(
                f"{_box_distance_expr('a.low', 'a.high', 'b.low', 'b.high')} <= {literal(max_chord_km)}"
            ).selectExpr(
                "src", "dst", "cell_a", "cell_b", f"{within_radius} AS is_close"
            )
        )
        new_edges = create_snapshot(
            evaluated_pairs.filter("is_close").selectExpr("src", "dst").distinct()
        )
        edge_dfs.append(new_edges.frame)
        unresolved = create_snapshot(
            evaluated_pairs.join(new_edges.join_side(), ["src", "dst"], "left_anti")
        )
        if not unresolved.rows or cell_size < _POSITION_TOLERANCE_KM:
            return union_all(edge_dfs)

        cell_size /= _SPLITS_PER_AXIS
        unresolved_pairs = unresolved.frame
        cells_to_split = unresolved_pairs.selectExpr(
            "explode(array(cell_a, cell_b)) AS cell"
        ).distinct()
        points = checkpoint(
            points.join(lookup_side(cells_to_split), "cell", "left_semi").selectExpr(
                "point", f"{_cell_expr('point', cell_size)} AS cell"
            )
        )
        candidate_pairs = _expand_to_subcell_pairs(unresolved_pairs, points)


def _expand_to_subcell_pairs(cell_pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Expand each pair of cells into all pairs of their non-empty subcells."""
    subcells = lookup_side(
        points.groupBy("cell").agg(*exprs(f"{_bounding_box_expr('point')} AS box"))
    )
    pairs = cell_pairs.selectExpr(
        "src", "dst", "cell_a AS whole_a", "cell_b AS whole_b"
    )
    for suffix in "ab":
        aliased_subcells = subcells.selectExpr(
            f"{_parent_cell_expr('cell')} AS whole_{suffix}",
            f"cell AS cell_{suffix}",
            f"box AS {suffix}",
        )
        pairs = pairs.join(aliased_subcells, f"whole_{suffix}")
    return pairs


def _axis_struct_expr(axis_expr: Callable[[str], str]) -> str:
    return f"named_struct({', '.join(f'{literal(axis)}, {axis_expr(axis)}' for axis in AXES)})"


def _cell_expr(point: str, cell_size: float) -> str:
    return _axis_struct_expr(
        lambda axis: f"floor({point}.{axis} / {literal(cell_size)})"
    )


def _parent_cell_expr(cell: str) -> str:
    return _axis_struct_expr(lambda axis: f"floor({cell}.{axis} / {_SPLITS_PER_AXIS})")


def _cell_block_expr(min_corner: str) -> str:
    """Build a SQL array of the cells in the 2x2x2 block starting at `min_corner`."""
    offset_cell = _axis_struct_expr(
        lambda axis: f"{min_corner}.{axis} + getbit(step, {AXES.index(axis)})"
    )
    return f"transform(sequence(0, 7), step -> {offset_cell})"


def _bounding_box_expr(point: str) -> str:
    """Build a SQL aggregate for the points' bounding box, including one sample point."""
    low = _axis_struct_expr(lambda axis: f"min({point}.{axis})")
    high = _axis_struct_expr(lambda axis: f"max({point}.{axis})")
    return f"named_struct('low', {low}, 'high', {high}, 'sample', min({point}))"


def _box_distance_expr(low_a: str, high_a: str, low_b: str, high_b: str) -> str:
    """Build a SQL expression for the distance between two boxes, a lower bound for their points."""
    squared_gaps = (
        f"pow(greatest(0, {low_a}.{axis} - {high_b}.{axis}, {low_b}.{axis} - {high_a}.{axis}), 2)"
        for axis in AXES
    )
    return f"sqrt({' + '.join(squared_gaps)})"
