"""Queries on the driver and vehicle tables, before and after ingesting each feed."""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crewmap.analytics import audits
from crewmap.fleet.outcomes import (
    get_driver_outcomes,
    find_new_keys,
    diff_vehicles,
    get_vehicle_outcomes,
)
from crewmap.functions.times import timestamp_literal
from crewmap.layer.points import build_map_points
from crewmap.operators.keyed import lookup_join
from crewmap.plans import ingest
from crewmap.plans.feeds import ContractorStep, RosterStep, TelematicsStep
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run
from crewmap.staff.matching import match_employees
from crewmap.storage.database import Database
from crewmap.storage.retention import Retention


def ingest_telematics(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles after ingesting the telematics feed."""
    return get_vehicle_outcomes(
        ingest.ingest_telematics(create_scratch_run(spark, folder, setup))
    )


def ingest_contractor(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles after ingesting the contractor feed."""
    return get_vehicle_outcomes(
        ingest.ingest_contractor(create_scratch_run(spark, folder, setup))
    )


def ingest_roster(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles after ingesting the partner's rosters."""
    return get_vehicle_outcomes(
        ingest.ingest_roster(create_scratch_run(spark, folder, setup))
    )


def merge_drivers_telematics(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the drivers after upserting the telematics feed."""
    return get_driver_outcomes(
        ingest.ingest_drivers(create_scratch_run(spark, folder, setup), TelematicsStep)
    )


def merge_drivers_contractor(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the drivers after upserting the contractor feed."""
    return get_driver_outcomes(
        ingest.ingest_drivers(create_scratch_run(spark, folder, setup), ContractorStep)
    )


def merge_drivers_roster(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the drivers after upserting the partner's rosters."""
    return get_driver_outcomes(
        ingest.ingest_drivers(create_scratch_run(spark, folder, setup), RosterStep)
    )


def refresh_availability(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each vehicle's status after applying the availability feed, and whether it changed."""
    run = create_scratch_run(spark, folder, setup)
    vehicles = ingest.refresh_availability(run)["vehicles"]
    status_changes = run.outputs.read(
        "changed_statuses", "vehicle_id BIGINT, new_status STRING"
    )
    return vehicles.join(status_changes, "vehicle_id", "left").selectExpr(
        "vehicle_id",
        "serial_no",
        "status",
        "last_updated",
        "new_status IS NOT NULL AS changed",
    )


def update_position_by_serial(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each vehicle's position and status after updating both from the availability feed."""
    return ingest.update_positions(create_scratch_run(spark, folder, setup))[
        "vehicles"
    ].selectExpr(
        "vehicle_id",
        "serial_no",
        "status",
        "latitude",
        "longitude",
        "direction",
        "location_timestamp",
        "last_updated",
        "action = 'updated' AS updated",
    )


def rebuild_state_from_feeds(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Rebuild drivers and vehicles from the feeds alone, and return their map points."""
    run = create_scratch_run(spark, folder, setup)
    state = ingest.rebuild_state(run)
    points = build_map_points(
        state["drivers"],
        state["vehicles"],
        run.inputs["schedules"],
        run.time,
        run.rules,
    )
    return points.selectExpr(
        "external_id",
        "asset_id",
        "name",
        "email",
        "company",
        "job_position",
        "access_group_short",
        "courses",
        "latitude",
        "longitude",
        "last_updated",
        "status",
        "shift_count",
        "vakt_location",
        "has_shift",
        "is_active",
    )


def assign_surrogate_ids(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the surrogate IDs assigned to new drivers and vehicles in the telematics feed."""
    run = create_scratch_run(spark, folder, setup)
    return find_new_keys(
        run.inputs["drivers"], run.inputs["vehicles"], run.inputs["telematics_reports"]
    )


def diff_state_versions(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Diff the vehicle table versions from before and after ingesting the telematics feed."""
    run = create_scratch_run(spark, folder, setup)
    old_version = ingest.adopt_state(run)
    new_version = ingest.ingest_telematics(run)
    return diff_vehicles(old_version["vehicles"], new_version["vehicles"])


def expire_state_versions(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Ingest reports in four batches, expire old versions, and return the vehicles in each retained version.

    Version 0 is the stored fleet. Batches are split at the last three UTC midnights up to the run time.
    The latest two versions are retained, and the first batch's version is pinned.
    """
    run = create_scratch_run(spark, folder, setup)
    reports = run.inputs["telematics_reports"]
    midnight = run.time.replace(hour=0, minute=0, second=0, microsecond=0)
    cutoffs = [
        timestamp_literal(midnight - timedelta(days=days_ago)) for days_ago in range(3)
    ]
    batch_id_col = sum(
        (reports["polled_at"] >= cutoff).cast("int") for cutoff in cutoffs
    )
    base_version = ingest.adopt_state(run).number
    for batch_id in range(len(cutoffs) + 1):
        ingest.apply_steps(
            run,
            f"load{batch_id}",
            TelematicsStep(run, reports.where(batch_id_col == batch_id)),
        )
    stored_ids = run.inputs["vehicles"].selectExpr(
        "vehicle_id", "vehicle_id AS stored_id"
    )

    def read_vehicles(version_number: int) -> DataFrame:
        version = run.store().version(version_number)
        drivers = version["drivers"].selectExpr(
            "driver_id", "external_id driver_key", "name driver_name"
        )
        vehicle_columns = (
            "asset_id",
            "serial_no",
            "status",
            "latitude",
            "longitude",
            "last_updated",
        )
        joined = lookup_join(
            version["vehicles"].join(stored_ids, "vehicle_id", "left"),
            drivers,
            "driver_id",
        )
        return joined.selectExpr(
            f"{version_number - base_version} version",
            "stored_id",
            *vehicle_columns,
            "driver_key",
            "driver_name",
        )

    retained_versions = ingest.expire_state(
        run, Retention(keep=2, pinned=[base_version + 1])
    )
    return reduce(DataFrame.union, map(read_vehicles, retained_versions))


def sync_state_database(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Export drivers and vehicles to a database, read them back, and join each vehicle to its driver.

    If the session configures a database, its two tables are actually overwritten. Otherwise, a
    single-process session uses an embedded database.
    """
    database = Database.from_session(spark) or Database.embedded(
        spark, f"db-{uuid.uuid4().hex}"
    )
    drivers, vehicles = ingest.export_state(
        create_scratch_run(spark, folder, setup), database
    )
    return vehicles.join(drivers, "driver_id").selectExpr(
        "vehicle_id",
        "driver_id",
        "asset_id",
        "external_id",
        "name",
        "date_of_birth",
        "is_montor",
        "status",
        "latitude",
        "longitude",
        "notes",
        "last_updated",
    )


def vehicle_for_driver(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each driver's vehicle count and first vehicle."""
    run = create_scratch_run(spark, folder, setup)
    return audits.summarize_driver_vehicles(
        run.inputs["drivers"], run.inputs["vehicles"]
    )


def state_integrity_audit(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find stored rows with a missing key, a duplicate key or a broken foreign key."""
    inputs = create_scratch_run(spark, folder, setup).inputs
    return audits.find_integrity_violations(
        inputs["drivers"], inputs["vehicles"], inputs["layer_features"]
    )


def repair_state_tables(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the repair action for each stored driver and vehicle."""
    return ingest.repair_state(create_scratch_run(spark, folder, setup))


def dormant_drivers(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find stored drivers no longer referenced by any feed, employee record or upcoming shift."""
    run = create_scratch_run(spark, folder, setup)
    inputs = run.inputs
    return audits.find_unreferenced_drivers(
        inputs["drivers"],
        inputs["vehicles"],
        audits.get_active_keys(
            inputs["telematics_reports"],
            inputs.contractor_entries(),
            inputs.roster_entries(),
            inputs["schedules"],
            run.time,
            run.rules,
        ),
        match_employees(inputs["employees"], inputs["drivers"], run.rules),
        run.rules,
    )


def unknown_tracking_units(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find units in the availability feed that match no vehicle, with the most likely vehicle for each."""
    inputs = create_scratch_run(spark, folder, setup).inputs
    return audits.find_unknown_units(
        inputs.availability_entries(), inputs["vehicles"], inputs["telematics_reports"]
    )
