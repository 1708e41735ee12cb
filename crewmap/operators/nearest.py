"""Exact geospatial nearest-neighbour search whose cost does not grow with target density.

A grid join with cells as wide as the search radius pairs each point with every nearby target, which
becomes quadratic in dense regions. Instead, targets are indexed in a hierarchical grid of cubes, and
each point descends only into cubes that could contain its nearest target. Using 3D Cartesian
coordinates avoids special cases at the poles and the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crewmap.functions.geo import distance_km, in_space, is_finite
from crewmap.operators.keyed import first_per_key, lookup_join, aggregate_by_key
from crewmap.session import materialize

_AXES = "xyz"
_BITS_PER_LEVEL = 2
_MAX_LEVEL = 12
_TARGETS_PER_CUBE = 128

# Prevents rounding errors from pruning a target that ties for nearest.
_TOLERANCE_KM = 1e-6


def find_nearest_within(
    points_df: DataFrame,
    targets_df: DataFrame,
    radius_km: float,
    per_cube: int = _TARGETS_PER_CUBE,
) -> DataFrame:
    """Return ``point_id, target_id, distance_km`` for each point's nearest target within the radius, if any.

    Each input needs its ID column, ``latitude`` and ``longitude``. Ties are broken by the lowest target
    ID. Cubes are subdivided until none contains more than ``per_cube`` distinct positions.
    """
    max_distance_km = radius_km + _TOLERANCE_KM
    distinct_df = aggregate_by_key(
        targets_df, ["latitude", "longitude"], "min(target_id) AS target_id"
    )
    sites_df = materialize(_with_cartesian_coords(distinct_df, max_distance_km))
    index_df = materialize(_build_cube_index(sites_df))
    max_overfull_level = (
        index_df.where(f"sites > {per_cube}").selectExpr("max(level)").first()[0]
    )
    depth = 0 if max_overfull_level is None else min(max_overfull_level + 1, _MAX_LEVEL)

    candidates_df = _with_cartesian_coords(points_df, max_distance_km).selectExpr(
        "point_id", "latitude", "longitude", *_AXES, f"{_cube_key_expr(0)} AS cube"
    )
    for level in range(depth + 1):
        candidates_df = _prune_candidates(
            lookup_join(
                candidates_df, _cube_transitions(index_df, level), "cube", "inner"
            ),
            max_distance_km,
        )

    leaves_df = sites_df.selectExpr(
        f"{_cube_key_expr(depth)} AS cube",
        "target_id",
        "latitude AS north",
        "longitude AS east",
    )
    distances_df = lookup_join(candidates_df, leaves_df, "cube", "inner").select(
        "point_id", "target_id", distance_km("north", "east").alias("distance_km")
    )
    within_radius_df = distances_df.where(f"distance_km <= {radius_km}")
    return first_per_key(within_radius_df, "point_id", ["distance_km", "target_id"])


def _with_cartesian_coords(df: DataFrame, top_level_width: float) -> DataFrame:
    """Add 3D Cartesian coordinates in kilometres and their grid indices at the finest level."""
    finest_width = top_level_width / 2 ** (_BITS_PER_LEVEL * _MAX_LEVEL)
    return (
        df.where(is_finite())
        .withColumns(in_space())
        .selectExpr(
            "*", *(f"floor({axis} / {finest_width}D) AS grid_{axis}" for axis in _AXES)
        )
    )


def _axis_struct_expr(template: str) -> str:
    return (
        "struct(" + ", ".join(f"{template.format(axis=a)} AS {a}" for a in _AXES) + ")"
    )


def _cube_key_expr(level: int | str) -> str:
    return _axis_struct_expr(
        f"shiftright(grid_{{axis}}, {_BITS_PER_LEVEL} * ({_MAX_LEVEL} - {level}))"
    )


def _build_cube_index(sites_df: DataFrame) -> DataFrame:
    """Compute the site count, bounding box and one sample site for each non-empty cube at every level."""
    exploded_df = sites_df.selectExpr(
        "*", f"explode(sequence(0, {_MAX_LEVEL})) AS level"
    )
    return aggregate_by_key(
        exploded_df.withColumn("cube", expr(_cube_key_expr("level"))),
        ["level", "cube"],
        "count(*) AS sites",
        *(f"min({axis}) AS low_{axis}" for axis in _AXES),
        *(f"max({axis}) AS high_{axis}" for axis in _AXES),
        *(f"min_by({axis}, target_id) AS sample_{axis}" for axis in _AXES),
    )


def _cube_transitions(index_df: DataFrame, level: int) -> DataFrame:
    """Map each source ``cube`` to the cubes reachable from it at the given level (``next``).

    Top-level cubes are reachable from themselves and adjacent cubes; all others from their parent.
    """
    transitions_df = index_df.where(f"level = {level}").selectExpr("struct(*) AS next")
    if level:
        parent_expr = _axis_struct_expr(
            f"shiftright(next.cube.{{axis}}, {_BITS_PER_LEVEL})"
        )
        return transitions_df.selectExpr("next", f"{parent_expr} AS cube")
    for axis in _AXES:
        transitions_df = transitions_df.selectExpr(
            "*", f"explode(array(-1, 0, 1)) AS step_{axis}"
        )
    return transitions_df.selectExpr(
        "next", f"{_axis_struct_expr('next.cube.{axis} + step_{axis}')} AS cube"
    )


def _prune_candidates(candidates_df: DataFrame, max_distance_km: float) -> DataFrame:
    """Drop cubes whose bounding box is farther from the point than its nearest sample site or ``max_distance_km``."""
    box_dist_sq = " + ".join(
        f"pow(greatest(next.low_{a} - {a}, {a} - next.high_{a}, 0), 2)" for a in _AXES
    )
    sample_dist_sq = " + ".join(f"pow(next.sample_{a} - {a}, 2)" for a in _AXES)
    return (
        candidates_df.withColumns(
            {
                "at_least": expr(f"sqrt({box_dist_sq})"),
                "seen": expr(f"sqrt({sample_dist_sq})"),
                "cube": expr("next.cube"),
            }
        )
        .where(f"at_least <= {max_distance_km}")
        .withColumn("seen", expr("min(seen) OVER (PARTITION BY point_id)"))
        .where(f"at_least <= seen + {_TOLERANCE_KM}")
        .drop("next", "at_least", "seen")
    )
