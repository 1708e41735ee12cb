"""Choose standby centres close to all technicians by clustering their positions with k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc

from crewmap.functions.geo import is_finite
from crewmap.operators.keyed import aggregate_by_key
from crewmap.session import materialize_with_count

# Kilometres per degree at the centre of the region, which is small enough for a planar approximation.
KM_PER_LONGITUDE = 52.2
KM_PER_LATITUDE = 111.2

# A centre has converged when it is within this distance of its technicians' centroid.
_CONVERGENCE_TOLERANCE_KM = 0.5

Centre = tuple[float, float]

_PROJECTION_EXPRS = (
    f"longitude * {KM_PER_LONGITUDE} AS x",
    f"latitude * {KM_PER_LATITUDE} AS y",
)


def fit_centres(positions_df: DataFrame, k: int = 12, seed: int = 1) -> DataFrame:
    """Return ``centre_no, x, y`` for ``k`` centres, or one per distinct position if there are fewer.

    k-means may stop early or leave a cluster empty, so its result is validated and refined until
    every cluster is non-empty and has converged.
    """
    projected_df = positions_df.where(is_finite()).selectExpr(*_PROJECTION_EXPRS)
    points_df, num_points = materialize_with_count(
        aggregate_by_key(projected_df, ["x", "y"], "count(*) AS people")
    )
    k = min(k, num_points)
    centres: list[Centre] = [(0.0, 0.0)][:k]
    if k > 1:
        kmeans = KMeans(
            k=k,
            weightCol="people",
            seed=seed,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE_KM,
        )
        model = kmeans.fit(
            points_df.withColumn("features", array_to_vector(array("x", "y")))
        )
        centres = [(float(x), float(y)) for x, y in model.clusterCenters()]
    while centres and (refined_centres := _refine_centres(points_df, centres, k)):
        centres = refined_centres
    return positions_df.sparkSession.sql(
        f"SELECT inline({_centres_to_sql(sorted(centres))})"
    )


def _refine_centres(
    points_df: DataFrame, centres: list[Centre], k: int
) -> list[Centre] | None:
    """Recompute centroids and reseed empty clusters. Return ``None`` if no update is needed."""
    assigned_df = _with_nearest_centre(points_df, centres)
    centroids = aggregate_by_key(
        assigned_df.selectExpr("*", "nearest.centre_no"),
        "centre_no",
        "sum(x * people) / sum(people)",
        "sum(y * people) / sum(people)",
    ).collect()
    converged = all(
        math.dist((x, y), centres[i]) <= _CONVERGENCE_TOLERANCE_KM
        for i, x, y in centroids
    )
    if len(centroids) == k:
        return None if converged else [(x, y) for _, x, y in centroids]
    farthest_points = assigned_df.orderBy(desc("nearest.distance_km"), "x", "y").take(
        k - len(centroids)
    )
    return [(x, y) for _, x, y in centroids] + [
        (point.x, point.y) for point in farthest_points
    ]


def assign_centres(positions_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Return each ``driver_id`` with its nearest centre and distance. The centres are few enough to collect."""
    centres = [
        (x, y) for _, x, y in sorted(centres_df.select("centre_no", "x", "y").collect())
    ]
    return _with_nearest_centre(
        positions_df.selectExpr("driver_id", *_PROJECTION_EXPRS), centres
    ).selectExpr(
        "driver_id",
        "nearest.centre_no",
        f"nearest.y / {KM_PER_LATITUDE} AS centre_latitude",
        f"nearest.x / {KM_PER_LONGITUDE} AS centre_longitude",
        "nearest.distance_km",
    )


def _centres_to_sql(centres: list[Centre]) -> str:
    structs_sql = ", ".join(
        f"struct({i}, {x!r}D, {y!r}D)" for i, (x, y) in enumerate(centres)
    )
    return f"CAST(array({structs_sql}) AS ARRAY<STRUCT<centre_no INT, x DOUBLE, y DOUBLE>>)"


def _with_nearest_centre(points_df: DataFrame, centres: list[Centre]) -> DataFrame:
    distance_lambda = (
        "c -> struct(hypot(x - c.x, y - c.y) AS distance_km, c.centre_no, c.x, c.y)"
    )
    return points_df.selectExpr(
        "*",
        f"array_min(transform({_centres_to_sql(centres)}, {distance_lambda})) AS nearest",
    )
