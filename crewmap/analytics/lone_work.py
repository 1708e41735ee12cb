"""Measure how long technicians who may not work alone were stopped with no qualified colleague nearby."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, greatest, sequence, struct

from crewmap.functions.access import can_work_alone
from crewmap.functions.geo import EARTH_RADIUS_KM, distance_km, in_space
from crewmap.functions.times import SECOND
from crewmap.operators.intervals import merge_intervals, range_join_on_start
from crewmap.operators.keyed import first_per_key, lookup_join, aggregate_by_key
from crewmap.operators.timeline import Timeline, as_of_join, max_before
from crewmap.session import materialize

_STOP_KEY = ["asset_id", "start_time"]
_CUBE_KEY = ["cube_x", "cube_y", "cube_z"]

# Safety margin for floating-point error in cube sizes and distance bounds.
_TOLERANCE_FACTOR = 1.001

# Cells per edge of a cube whose side is twice the search radius. A power of two, so the division is exact.
_CELLS_PER_CUBE = 16


def compute_lone_work_time(
    stops: DataFrame, drivers: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Compute the total and longest unaccompanied time per stop for technicians who may not work alone.

    A stop is accompanied while a companion (a qualified colleague's vehicle) is stopped within ``radius_km``.

    A pairwise join would be quadratic at depots. Instead, stops are bucketed into cubes small enough that
    all stops in a cube are within the radius of each other. Merging each cube's companion intervals
    resolves most depot stops, and any remaining time is passed to ``find_companion_candidates``.
    """
    qualifications = first_per_key(drivers, "external_id", "driver_id").select(
        "external_id",
        "driver_id",
        "is_montor",
        can_work_alone("access_group_short").alias("qualified"),
    )
    driver_stops = lookup_join(
        stops.where("end_time > start_time"), qualifications, "external_id", "inner"
    )
    driver_stops = materialize(
        _explode_to_cubes(
            driver_stops, _chord_length(radius_km) / math.sqrt(3) / _TOLERANCE_FACTOR
        )
    )
    companions = driver_stops.where("qualified")
    monitored_stops = driver_stops.where("is_montor = 1 AND NOT qualified")

    companion_intervals = merge_intervals(companions, _CUBE_KEY).withColumnRenamed(
        "end_time", "company_until"
    )
    monitored_stops = as_of_join(
        monitored_stops, companion_intervals, _CUBE_KEY, "start_time"
    )
    monitored_stops = materialize(
        monitored_stops.withColumn("open_from", greatest("start_time", "company_until"))
    )
    unresolved_stops = monitored_stops.where("open_from < end_time")

    gaps = _aggregate_gaps(
        unresolved_stops,
        find_companion_candidates(unresolved_stops, companions, radius_km)
        .where("near")
        .drop("near"),
    )
    return monitored_stops.join(gaps, _STOP_KEY, "left").selectExpr(
        *_STOP_KEY,
        "end_time",
        "driver_id",
        f"coalesce(alone, 0) DIV {SECOND} AS alone_seconds",
        f"coalesce(longest, 0) DIV {SECOND} AS longest_alone_seconds",
    )


def find_companion_candidates(
    unresolved_stops: DataFrame, companions: DataFrame, radius_km: float
) -> DataFrame:
    """Return candidate companion intervals (``since``, ``until``) per stop, flagged ``near`` if in range.

    Companions are bucketed into small cells. If a cell's bounding box is entirely within a stop's radius,
    the stop joins only the cell's merged intervals; if it is entirely outside, the cell is pruned.
    Individual companions are joined only when the bounding box straddles the radius.
    """
    padded_radius = radius_km * _TOLERANCE_FACTOR
    chord = _chord_length(radius_km)
    stop_struct = f"struct({', '.join(_STOP_KEY)}) AS stop"
    companion_cells = _explode_to_cubes(
        companions, 2 * padded_radius / _CELLS_PER_CUBE
    ).withColumns(in_space())
    bound_exprs = (
        f"{agg}({axis}) AS {agg}_{axis}" for axis in "xyz" for agg in ("min", "max")
    )
    bounding_boxes = aggregate_by_key(
        companion_cells, _CUBE_KEY, *bound_exprs
    ).withColumn("cell", struct(*_CUBE_KEY))
    bounding_boxes = bounding_boxes.withColumns(
        {name: floor(col(name) / _CELLS_PER_CUBE) for name in _CUBE_KEY}
    )

    min_dist_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in "xyz"
    )
    stop_cell_pairs = lookup_join(
        _explode_to_cubes(
            unresolved_stops, 2 * padded_radius, padded_radius
        ).withColumns(in_space()),
        bounding_boxes,
        _CUBE_KEY,
        "inner",
    )
    stop_cols = "end_time", "latitude", "longitude", stop_struct
    probes = stop_cell_pairs.where(
        f"sqrt({min_dist_sq}) <= {chord * _TOLERANCE_FACTOR}"
    ).selectExpr(
        "cell.*",
        f"sqrt({max_dist_sq}) <= {chord / _TOLERANCE_FACTOR} whole",
        "true AS seeks",
        "open_from start_time",
        *stop_cols,
    )
    individual_intervals = companion_cells.selectExpr(
        *_CUBE_KEY, "false AS whole", "false AS seeks", "start_time", *stop_cols
    )
    merged_intervals = merge_intervals(companion_cells, _CUBE_KEY).selectExpr(
        "*", "true AS whole", "false AS seeks"
    )
    all_intervals = probes.unionByName(individual_intervals).unionByName(
        merged_intervals, allowMissingColumns=True
    )
    interval_struct = "struct(start_time, end_time, latitude, longitude, stop)"
    cell_key = [*_CUBE_KEY, "whole"]
    ranges = materialize(
        all_intervals.selectExpr(*cell_key, "seeks", f"{interval_struct} AS a")
    )

    # Two intervals overlap if either starts within the other, so join each side to the other's start times.
    starts = ranges.selectExpr(*cell_key, "NOT seeks AS seeks", "a AS b")
    distance = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    overlapping = range_join_on_start(ranges, starts, [*cell_key, "seeks"]).withColumns(
        {
            "near": col("whole") | (distance <= radius_km),
            "stop": expr("IF(seeks, a.stop, b.stop)"),
        }
    )
    overlap_bounds = "b.start_time AS since", "least(a.end_time, b.end_time) AS until"
    return overlapping.selectExpr("stop.*", *overlap_bounds, "near")


def _chord_length(arc_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / EARTH_RADIUS_KM / 2)


def _explode_to_cubes(
    df: DataFrame, side_km: float, buffer_km: float = 0.0
) -> DataFrame:
    """Replicate each row to every cube within ``buffer_km`` of it along all axes."""
    for name, coord in zip(_CUBE_KEY, in_space().values()):
        cube_indices = sequence(
            floor((coord - buffer_km) / side_km), floor((coord + buffer_km) / side_km)
        )
        df = df.withColumn(name, explode(cube_indices))
    return df


def _aggregate_gaps(
    unresolved_stops: DataFrame, companion_intervals: DataFrame
) -> DataFrame:
    """Return the total and longest gap in each stop's companion coverage, in microseconds."""
    boundaries = unresolved_stops.selectExpr(
        *_STOP_KEY, "stack(2, open_from, open_from, end_time, end_time)"
    )
    timeline = Timeline.of(
        companion_intervals.union(boundaries).distinct(), _STOP_KEY, ["since", "until"]
    )
    gap_expr = "greatest(unix_micros(since) - unix_micros(reached), 0)"
    with_max_end = timeline.look(reached=max_before("until")).rows
    return aggregate_by_key(
        with_max_end,
        _STOP_KEY,
        f"sum({gap_expr}) AS alone",
        f"max({gap_expr}) AS longest",
    )
