"""Build map points with each technician's current position and shift status."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from crewmap.fleet.state import id_rank_sql
from crewmap.functions.geo import in_region, visible
from crewmap.functions.times import as_utc
from crewmap.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    flag_matched_keys,
    aggregate_by_key,
)
from crewmap.rules import DEFAULT_RULES, Rules

_DRIVER_COLUMNS = (
    "external_id",
    "name",
    "phone_number",
    "email",
    "job_position",
    "base_location",
    "company",
    "is_montor",
    "access_group_name",
    "access_group_short",
    "courses",
    "created_at",
)

_VEHICLE_COLUMNS = (
    "latitude",
    "longitude",
    "direction",
    "last_updated",
    "unit_type",
    "color",
    "license_plate",
    "make",
    "model",
    "status",
)

_NEWEST_FIRST = ("last_updated IS NULL", "-unix_micros(last_updated)", "vehicle_rank")

_HAS_KEYS = "external_id != '' AND asset_id != ''"


def get_technician_positions(
    drivers: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each technician to their most recently updated vehicle in the region.

    The region filter runs first, so an older vehicle is used if the newest is out of region.
    Vehicles are deduplicated by driver before the join to avoid skew from shared accounts.
    ``vehicle_rank`` is kept as a downstream tiebreaker.
    """
    candidates = vehicles.where(in_region(rules)).selectExpr(
        "driver_id",
        "vehicle_id",
        "asset_id",
        *_VEHICLE_COLUMNS,
        f"{id_rank_sql(vehicles, 'vehicle_id', 'asset_id')} AS vehicle_rank",
    )
    technicians = drivers.where("is_montor = 1").selectExpr(
        "driver_id", *_DRIVER_COLUMNS
    )
    return technicians.join(
        first_per_key(candidates, "driver_id", _NEWEST_FIRST), "driver_id"
    )


def get_active_shifts(
    schedules: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the shifts active at ``as_of`` per ``external_id``, with the location of the earliest one."""
    wall_time = as_utc(as_of).astimezone(ZoneInfo(rules.time_zone))
    as_of_literal = f"TIMESTAMP_NTZ '{wall_time:%Y-%m-%d %H:%M:%S}'"
    return aggregate_by_key(
        schedules.where(
            f"is_deleted = 0 AND start_time <= {as_of_literal} AND end_time >= {as_of_literal}"
        ),
        "external_id",
        "count(*) AS shift_count",
        "min(struct(start_time, vakt_location)).vakt_location AS vakt_location",
    )


def build_map_points(
    drivers: DataFrame,
    vehicles: DataFrame,
    schedules: DataFrame,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one point per technician in the region, marked active if they are on shift or available."""
    positions = get_technician_positions(drivers, vehicles, rules)
    return lookup_join(
        positions, get_active_shifts(schedules, run_time, rules), "external_id"
    ).selectExpr(
        "driver_id",
        "vehicle_id",
        "asset_id",
        *_DRIVER_COLUMNS,
        *_VEHICLE_COLUMNS,
        "coalesce(shift_count, 0) AS shift_count",
        "vakt_location",
        "IF(shift_count > 0, 1, 0) AS has_shift",
        "IF(shift_count > 0 OR status = 'active', 1, 0) AS is_active",
        "vehicle_rank",
    )


def sort_newest_first(points: DataFrame) -> DataFrame:
    """Sort points for display by ``last_updated`` descending, with nulls last."""
    return points.orderBy(desc_nulls_last("last_updated"), "vehicle_rank").drop(
        "vehicle_rank"
    )


def deduplicate_points_by_asset(points: DataFrame) -> DataFrame:
    """Drop points with missing keys and keep the oldest point per ``asset_id``, the layer's key."""
    return last_per_key(points.where(_HAS_KEYS), "asset_id", _NEWEST_FIRST)


def get_exclusion_reasons(
    drivers: DataFrame, vehicles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first rule that excludes each driver from the map, or 'shown' if none applies."""
    positions = get_technician_positions(drivers, vehicles, rules).select(
        "driver_id",
        "vehicle_id",
        "asset_id",
        "external_id",
        "last_updated",
        "vehicle_rank",
        visible(rules).alias("visible"),
    )
    asset_holders = deduplicate_points_by_asset(positions).selectExpr(
        "driver_id", "true AS holds_asset"
    )
    flagged_drivers = flag_matched_keys(
        drivers.select("driver_id", "is_montor"), vehicles, "driver_id", "drives"
    )
    return (
        flagged_drivers.join(positions, "driver_id", "left")
        .join(asset_holders, "driver_id", "left")
        .selectExpr(
            "driver_id",
            "vehicle_id",
            f"""CASE WHEN NOT is_montor <=> 1 THEN 'not_technician'
                     WHEN NOT drives THEN 'no_vehicle'
                     WHEN vehicle_id IS NULL THEN 'out_of_region'
                     WHEN ({_HAS_KEYS}) IS NOT TRUE THEN 'missing_key'
                     WHEN holds_asset IS NULL THEN 'shared_asset'
                     WHEN last_updated IS NULL THEN 'no_time'
                     WHEN visible = 0 THEN 'hidden'
                     ELSE 'shown' END AS reason""",
        )
    )
