"""Repair the stored tables by deduplicating keys and clearing dangling driver references."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.fleet.drivers import build_driver_id_lookup
from crewmap.operators.keyed import last_per_key, lookup_join

REPAIRS_SCHEMA = (
    "entity STRING, row_id BIGINT, kept_id BIGINT, driver_id BIGINT, action STRING"
)


def with_canonical_driver_ids(drivers: DataFrame) -> DataFrame:
    """Add each driver's canonical id as ``kept_id``: the lowest id for its key, which the feeds link to."""
    canonical_ids = build_driver_id_lookup(drivers.where("external_id != ''")).toDF(
        "external_id", "keeper"
    )
    joined = lookup_join(drivers, canonical_ids, "external_id")
    return joined.selectExpr(*drivers.columns, "coalesce(keeper, driver_id) AS kept_id")


def with_canonical_vehicle_ids(
    vehicles: DataFrame, resolved_drivers: DataFrame
) -> DataFrame:
    """Add each vehicle's canonical id as ``kept_id`` and its canonical driver id as ``kept_driver``.

    The most recently updated vehicle of each asset is canonical, with ties broken by lowest id.
    """
    candidates = vehicles.where("asset_id != ''").selectExpr(
        "asset_id", "last_updated", "vehicle_id AS keeper"
    )
    canonical_ids = last_per_key(
        candidates, "asset_id", ["last_updated", "~keeper"]
    ).drop("last_updated")
    driver_lookup = resolved_drivers.selectExpr("driver_id", "kept_id AS kept_driver")
    joined = lookup_join(
        lookup_join(vehicles, canonical_ids, "asset_id"), driver_lookup, "driver_id"
    )
    return joined.selectExpr(
        *vehicles.columns, "coalesce(keeper, vehicle_id) AS kept_id", "kept_driver"
    )


def plan_repairs(
    resolved_drivers: DataFrame, resolved_vehicles: DataFrame
) -> DataFrame:
    """Return the repair action for every stored row: 'kept', 'merged', 'relinked' or 'unlinked'."""
    vehicle_repairs = resolved_vehicles.selectExpr(
        "'vehicle' AS entity",
        "vehicle_id AS row_id",
        "kept_id",
        "IF(kept_id = vehicle_id, kept_driver, NULL) AS driver_id",
        """CASE WHEN kept_id != vehicle_id THEN 'merged'
                WHEN kept_driver <=> driver_id THEN 'kept'
                WHEN kept_driver IS NULL THEN 'unlinked'
                ELSE 'relinked' END AS action""",
    )
    action_sql = "IF(kept_id = driver_id, 'kept', 'merged')"
    return vehicle_repairs.union(
        resolved_drivers.selectExpr(
            "'driver'", "driver_id", "kept_id", "NULL", action_sql
        )
    )
