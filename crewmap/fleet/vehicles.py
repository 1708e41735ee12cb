"""Merge each feed into the vehicle table.

For each key, the last record to arrive takes precedence, even if its position is older than the stored one.
Drivers must be merged first so that vehicles can reference them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from crewmap.fleet.drivers import NEWER_REPORT, build_driver_id_lookup
from crewmap.operators.keyed import last_per_key, lookup_join
from crewmap.operators.upsert import update, upsert
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.availability import filter_unit_records
from crewmap.sources.telematics import get_valid_reports

# Vehicle columns provided by the contractor feed. All other columns keep their stored values.
CONTRACTOR_COLUMNS = (
    "license_plate",
    "make",
    "status",
    "latitude",
    "longitude",
    "speed",
    "direction",
    "location_timestamp",
)

VALID_CONTRACTOR_ENTRY = "skilled AND reject_reason IS NULL"

ROSTER_UNIT_TYPE = "CsvImport"

# People on a roster have no tracked vehicle, so their position is stored on a placeholder with these defaults.
_PLACEHOLDER_DEFAULTS = {
    "license_plate": "",
    "make": "",
    "model": "",
    "vin": "",
    "serial_no": "",
    "fuel_type": "",
    "color": "",
    "speed": 0.0,
    "direction": 0.0,
    "odometer": 0.0,
    "accuracy": 0.0,
    "is_moving": 0,
    "unit_type": ROSTER_UNIT_TYPE,
    "signal_source": ROSTER_UNIT_TYPE,
    "notes": None,
    "fuel_consumption": None,
}


def upsert_vehicles(
    vehicles: DataFrame,
    changes: DataFrame,
    ids_above: int,
    *,
    allowed: str = "true",
    values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert changes into the vehicle table. Expects one change per ``asset_id``."""
    return upsert(
        vehicles,
        changes,
        "asset_id",
        id_column="vehicle_id",
        ids_above=ids_above,
        allowed=allowed,
        values=values,
    )


def build_telematics_changes(
    latest_reports: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Build changes to every column except status from flattened reports. A missing driver clears ``driver_id``."""
    return lookup_join(
        latest_reports, build_driver_id_lookup(drivers), "external_id"
    ).selectExpr(
        "* EXCEPT (seq, external_id)",
        "seq AS report_seq",
        "0D AS speed",
        "STRING(NULL) AS notes",
        "location_timestamp AS last_updated",
    )


def get_latest_accepted_reports(reports: DataFrame) -> DataFrame:
    """Return the latest accepted report for each asset as a flattened row."""
    return last_per_key(get_valid_reports(reports).drop("polled_at"), "asset_id", "seq")


def merge_telematics_vehicles(
    vehicles: DataFrame,
    drivers: DataFrame,
    latest_reports: DataFrame,
    ids_above: int,
    is_streaming: bool = False,
) -> DataFrame:
    """Upsert vehicles from the output of ``get_latest_accepted_reports``."""
    changes = build_telematics_changes(latest_reports, drivers)
    if not is_streaming:
        return upsert_vehicles(vehicles, changes.drop("report_seq"), ids_above)
    return upsert_vehicles(vehicles, changes, ids_above, allowed=NEWER_REPORT)


def filter_contractor_vehicles(entries: DataFrame) -> DataFrame:
    """Filter contractor entries to valid vehicle records of skilled workers."""
    return entries.where(VALID_CONTRACTOR_ENTRY)


def build_contractor_changes(
    entries: DataFrame, contractors: DataFrame, now: Column
) -> DataFrame:
    """Return each asset's latest valid entry that matches a driver in ``contractors``."""
    matched = lookup_join(
        filter_contractor_vehicles(entries),
        build_driver_id_lookup(contractors),
        "external_id",
        "inner",
    ).select(
        "asset_id",
        "payload_id",
        "pos",
        "driver_id",
        *CONTRACTOR_COLUMNS,
        now.alias("last_updated"),
    )
    return last_per_key(matched, "asset_id", ["payload_id", "pos"])


def merge_contractor_vehicles(
    vehicles: DataFrame,
    drivers: DataFrame,
    entries: DataFrame,
    now: Column,
    ids_above: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert contractor vehicles, dropping records whose driver key belongs to another company."""
    contractors = drivers.where(col("company") == rules.contractor_company)
    return upsert_vehicles(
        vehicles, build_contractor_changes(entries, contractors, now), ids_above
    )


def merge_minute_changes(
    vehicles: DataFrame,
    availability: DataFrame,
    contractor_changes: DataFrame,
    telematics_changes: DataFrame,
    ids_above: int,
) -> DataFrame:
    """Apply availability, contractor and telematics changes, in that order, in a single pass.

    Telematics overwrites every contractor column except status. Availability is joined on the vehicle's
    pre-merge serial number and only takes effect where the contractor provides no status.
    """
    shared_columns = {"driver_id", "last_updated", *CONTRACTOR_COLUMNS} - {"status"}
    telematics_only_columns = (
        set(telematics_changes.columns) - shared_columns - {"asset_id", "report_seq"}
    )
    joined = telematics_changes.join(
        contractor_changes.selectExpr("asset_id", "struct(*) AS listed"),
        "asset_id",
        "full",
    )
    changes = joined.selectExpr(
        "asset_id",
        "report_seq IS NOT NULL AS is_reported",
        "listed.status",
        *sorted(telematics_only_columns),
        *(
            f"IF(report_seq IS NULL, listed.{name}, {name}) AS {name}"
            for name in sorted(shared_columns)
        ),
    )
    values = {
        name: f"IF(change.is_reported, change.{name}, {name})"
        for name in telematics_only_columns
    }
    values |= {
        "status": "coalesce(change.status, status)",
        "unit": "IF(change.status IS NULL, unit, NULL)",
    }
    merged = upsert_vehicles(
        vehicles.selectExpr("*", "serial_no AS unit"), changes, ids_above, values=values
    )
    statuses = _get_latest_per_unit(availability, "status").toDF("unit", "status")
    return update(merged, statuses, "unit").drop("unit")


def merge_roster_vehicles(
    vehicles: DataFrame,
    drivers: DataFrame,
    entries: DataFrame,
    now: Column,
    ids_above: int,
) -> DataFrame:
    """Upsert one placeholder vehicle for each person on a roster, keyed by phone number."""
    valid_entries = entries.where("reject_reason IS NULL").selectExpr(
        "phone AS external_id", "file_id", "pos", "latitude", "longitude"
    )
    latest = last_per_key(valid_entries, "external_id", ["file_id", "pos"])
    placeholder_columns = {
        name: lit(value) for name, value in _PLACEHOLDER_DEFAULTS.items()
    }
    changes = (
        lookup_join(latest, build_driver_id_lookup(drivers), "external_id")
        .withColumnRenamed("external_id", "asset_id")
        .withColumns(
            {**placeholder_columns, "location_timestamp": now, "last_updated": now}
        )
    )
    return upsert_vehicles(vehicles, changes, ids_above)


def _get_latest_per_unit(entries: DataFrame, *columns: str) -> DataFrame:
    records = filter_unit_records(entries).select(
        "serial_no", "payload_id", "pos", *columns
    )
    return last_per_key(records, "serial_no", ["payload_id", "pos"]).drop(
        "payload_id", "pos"
    )


def filter_vehicles_by_unit(vehicles: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the vehicles whose tracking unit appears in the availability feed."""
    return vehicles.join(
        filter_unit_records(entries).select("serial_no").distinct(), "serial_no", "semi"
    )


def merge_availability(vehicles: DataFrame, entries: DataFrame) -> DataFrame:
    """Update vehicle statuses by tracking unit serial number. No vehicles are inserted."""
    return update(vehicles, _get_latest_per_unit(entries, "status"), "serial_no")


def merge_unit_positions(
    vehicles: DataFrame, entries: DataFrame, now: Column
) -> DataFrame:
    """Like ``merge_availability``, but also update the position. Null numeric values default to 0."""
    numeric_columns = ("latitude", "longitude", "direction")
    latest = _get_latest_per_unit(
        entries, "status", "location_timestamp", *numeric_columns
    )
    filled_columns = {name: expr(f"coalesce({name}, 0)") for name in numeric_columns}
    return update(
        vehicles,
        latest.withColumns({**filled_columns, "last_updated": now}),
        "serial_no",
    )


def diff_statuses(vehicles: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the old and new status of each vehicle that ``merge_availability`` would change."""
    latest = _get_latest_per_unit(entries, "status").withColumnRenamed(
        "status", "new_status"
    )
    stored = vehicles.selectExpr("vehicle_id", "serial_no", "status AS old_status")
    return lookup_join(stored, latest, "serial_no", "inner").where(
        "NOT old_status <=> new_status"
    )
