"""Geographic coverage: nearest safety leaders, technician density and work sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.functions.access import can_work_alone, is_safety_leader
from crewmap.functions.geo import OVERVIEW_GRID, SITE_GRID, Grid
from crewmap.operators.components import connected_components
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.operators.nearest import find_nearest_within
from crewmap.session import materialize

# Cell ids are row-major (row * _CELLS_PER_ROW + column), so neighbours are at fixed offsets.
_CELLS_PER_ROW = 2**31


def find_nearest_leaders(points: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Find the nearest active safety leader within the radius for each technician who may not work alone."""
    access_col = "access_group_short"
    technicians = materialize(
        points.select("driver_id", "latitude", "longitude", "is_active", access_col)
    )
    coord_cols = ("latitude", "longitude")
    supervised = technicians.where(~can_work_alone(access_col)).selectExpr(
        "driver_id AS point_id", *coord_cols
    )
    leaders = technicians.where("is_active = 1").where(is_safety_leader(access_col))
    nearest_leaders = find_nearest_within(
        supervised, leaders.selectExpr("driver_id AS target_id", *coord_cols), radius_km
    )
    return supervised.join(nearest_leaders, "point_id", "left").selectExpr(
        "point_id AS driver_id", "target_id AS leader_id", "distance_km"
    )


def build_density_grid(points: DataFrame, grid: Grid = OVERVIEW_GRID) -> DataFrame:
    """Count technicians per grid cell and compute their centroid for marker placement."""
    return aggregate_by_key(
        points.withColumns(
            {**grid.cell(), "leads": is_safety_leader("access_group_short")}
        ),
        ["cell_y", "cell_x"],
        "count(*) AS technicians",
        "count_if(is_active = 1) AS active",
        "count_if(has_shift = 1) AS on_shift",
        "count_if(is_active = 1 AND leads) AS active_leaders",
        "avg(latitude) AS latitude",
        "avg(longitude) AS longitude",
    )


def detect_work_sites(
    history: DataFrame, grid: Grid = SITE_GRID, min_fixes: int = 3
) -> DataFrame:
    """Cluster adjacent cells with frequent stationary fixes into sites, identified by their lowest cell."""
    stationary_fixes = history.where("is_moving = 0").withColumns(grid.cell())
    visits = materialize(
        aggregate_by_key(
            stationary_fixes,
            ["cell_y", "cell_x", "asset_id"],
            "count(*) AS fixes",
            "sum(latitude) AS latitudes",
            "sum(longitude) AS longitudes",
        ).selectExpr("*", f"cell_y * {_CELLS_PER_ROW} + cell_x AS node")
    )
    cell_counts = aggregate_by_key(visits, "node", "sum(fixes) AS fixes")
    dense_cells = materialize(cell_counts.where(f"fixes >= {min_fixes}").select("node"))

    # Check only the east cell and the three cells to the north, so each edge is generated once.
    offsets = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    neighbours_expr = (
        f"explode(array({', '.join(f'node + {offset}' for offset in offsets)})) AS b"
    )
    edges = (
        dense_cells.selectExpr("node AS a", neighbours_expr)
        .join(dense_cells.toDF("b"), "b")
        .select("a", "b")
    )
    sites = dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        "node", "coalesce(component, node) AS site"
    )
    return aggregate_by_key(
        lookup_join(visits, sites, "node", "inner"),
        "site",
        "min_by(cell_y, node) AS site_y",
        "min_by(cell_x, node) AS site_x",
        "count(DISTINCT node) AS cells",
        "sum(fixes) AS fixes",
        "count(DISTINCT asset_id) AS assets",
        "sum(latitudes) / sum(fixes) AS latitude",
        "sum(longitudes) / sum(fixes) AS longitude",
    ).drop("site")
