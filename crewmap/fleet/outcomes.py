"""Report the changes that a run made, or would make, to drivers and vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.fleet.state import RUN_COLUMNS, Fleet, get_max_ids, stored_id
from crewmap.operators.keyed import lookup_join, aggregate_by_key, anti_join
from crewmap.operators.upsert import with_surrogate_ids
from crewmap.sources.telematics import get_valid_reports, extract_reported_drivers
from crewmap.storage.versions import Version


def get_driver_outcomes(version: Version | Fleet) -> DataFrame:
    """Return every driver in a version with the columns written by feeds and the run's ``action``."""
    return version["drivers"].selectExpr(
        f"{stored_id('driver_id')} AS stored_id",
        "external_id",
        "name",
        "email",
        "phone_number",
        "job_position",
        "base_location",
        "company",
        "is_montor",
        "prevent_update",
        "created_at",
        "updated_at",
        "action",
    )


def join_vehicles_with_drivers(version: Version | Fleet) -> DataFrame:
    """Return every vehicle in a version with its driver and the run's ``action``.

    ``stored_id`` and ``stored_driver_id`` are null for rows that the run inserted.
    """
    drivers = version["drivers"].selectExpr(
        "driver_id",
        "external_id AS driver_key",
        "name AS driver_name",
        "company AS driver_company",
        "action = 'inserted' AS driver_is_new",
    )
    vehicles = version["vehicles"]
    excluded_columns = {
        "vehicle_id",
        "asset_id",
        "driver_id",
        "report_seq",
        "stream_actions",
    }
    return lookup_join(vehicles, drivers, "driver_id").selectExpr(
        f"{stored_id('vehicle_id')} AS stored_id",
        "asset_id",
        "IF(driver_is_new, NULL, driver_id) AS stored_driver_id",
        "driver_key",
        "driver_name",
        "driver_company",
        *(name for name in vehicles.columns if name not in excluded_columns),
    )


def get_vehicle_outcomes(version: Version | Fleet) -> DataFrame:
    """Return the output of ``join_vehicles_with_drivers`` without the driver's name and company."""
    return join_vehicles_with_drivers(version).drop("driver_name", "driver_company")


def diff_vehicles(old_vehicles: DataFrame, new_vehicles: DataFrame) -> DataFrame:
    """Return vehicles inserted or changed between two versions, with the names of the changed columns.

    Differences in ``RUN_COLUMNS`` are ignored.
    """
    compared_columns = sorted(set(old_vehicles.columns) - {"vehicle_id", *RUN_COLUMNS})
    before = old_vehicles.selectExpr(
        "vehicle_id", f"struct({', '.join(compared_columns)}) AS before"
    )
    changed_columns_sql = ", ".join(
        f"IF(before.{name} <=> {name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        new_vehicles.join(before, "vehicle_id", "left")
        .selectExpr(
            "IF(before IS NULL, NULL, vehicle_id) AS stored_id",
            "asset_id",
            "IF(before IS NULL, 'inserted', 'changed') AS change",
            f"IF(before IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
        .where("NOT changed_columns <=> ''")
    )


def find_new_keys(
    drivers: DataFrame, vehicles: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the driver and vehicle keys that merging the reports would insert, with their surrogate ids."""

    def find_inserts(
        entity: str, source: DataFrame, target: DataFrame, key: str, max_id: int
    ) -> DataFrame:
        first_seen = aggregate_by_key(source, key, "min(seq) AS first_seq")
        new_keys = with_surrogate_ids(
            anti_join(first_seen, target, key), key, "new_id", max_id
        )
        return new_keys.selectExpr(
            f"'{entity}' AS entity", f"{key} AS natural_key", "first_seq", "new_id"
        )

    max_driver_id, max_vehicle_id = get_max_ids(drivers, vehicles)
    return find_inserts(
        "driver",
        extract_reported_drivers(reports),
        drivers,
        "external_id",
        max_driver_id,
    ).union(
        find_inserts(
            "vehicle", get_valid_reports(reports), vehicles, "asset_id", max_vehicle_id
        )
    )
