"""Jobs that update the driver and vehicle tables. Each publishes one new version of both."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from crewmap.fleet import repair
from crewmap.fleet.quarantine import get_availability_rejects, get_telematics_rejects
from crewmap.fleet.state import RUN_COLUMNS, Fleet
from crewmap.fleet.vehicles import filter_vehicles_by_unit, merge_unit_positions
from crewmap.plans.feeds import (
    AvailabilityStep,
    ContractorStep,
    EnrichmentStep,
    RosterStep,
    Step,
    TelematicsStep,
    UpsertStep,
)
from crewmap.plans.run import Run
from crewmap.plans.settlement import get_outbox
from crewmap.session import run_concurrently, materialize, ensure_parallelism
from crewmap.sources.inputs import FEEDS, OUTBOX
from crewmap.sources.telematics import flatten_reports, parse_telematics
from crewmap.storage.database import Database
from crewmap.storage.retention import Retention, expire, unneeded
from crewmap.storage.versions import Version


def apply_steps(
    run: Run, job_name: str, *steps: Step, from_nothing: bool = False
) -> Version:
    """Apply steps in order and publish the result. An interrupted run resumes after its last completed step."""

    def apply_pending_steps(fleet: Fleet) -> None:
        pending_steps = [
            step for step in steps if not fleet.draft.resume_after(step.name)
        ]
        run_concurrently(run.spark, *(step.prepare for step in pending_steps))
        for step in pending_steps:
            step.apply(fleet, f"{fleet.draft.run}-{step.name}")
            fleet.draft.mark_done(step.name)

    datasets = (name for step in steps for name in step.datasets)
    return run.update_fleet(
        job_name, apply_pending_steps, *datasets, from_nothing=from_nothing
    )


def adopt_state(run: Run) -> Version:
    """Bootstrap the first state version from the input driver and vehicle tables."""
    return apply_steps(run, "adopt")


def start_empty(run: Run) -> Version:
    """Publish a version with empty driver and vehicle tables for the feeds to populate."""
    return apply_steps(run, "start", from_nothing=True)


def ingest_telematics(run: Run) -> Version:
    """Upsert the telematics feed into drivers and vehicles."""
    return apply_steps(run, "telematics", TelematicsStep(run))


def ingest_contractor(run: Run) -> Version:
    """Upsert the contractor's skilled, logged-in staff and their vehicles."""
    return apply_steps(run, "contractor", ContractorStep(run))


def ingest_roster(run: Run) -> Version:
    """Load the partner's rosters as technicians at fixed positions."""
    return apply_steps(run, "roster", RosterStep(run))


def refresh_availability(run: Run) -> Version:
    """Set known vehicles to active or inactive."""
    return apply_steps(run, "availability", AvailabilityStep(run))


def enrich_qualifications(run: Run) -> Version:
    """Enrich drivers with titles, bases, access levels and courses from the staff system."""
    return apply_steps(run, "enrichment", EnrichmentStep(run))


def rebuild_state(run: Run) -> Version:
    """Build drivers and vehicles from the feeds alone, for an initial load or recovery from data loss."""
    steps = [
        step_cls(run)
        for step_cls in (
            RosterStep,
            ContractorStep,
            TelematicsStep,
            AvailabilityStep,
            EnrichmentStep,
        )
    ]
    return apply_steps(run, "rebuild", *steps, from_nothing=True)


def ingest_drivers(run: Run, step_cls: type[UpsertStep]) -> Version:
    """Upsert only the drivers from a feed."""
    return run.update_fleet(
        f"{step_cls.name}-drivers", step_cls(run).merge_only_drivers, *step_cls.datasets
    )


def update_positions(run: Run) -> Version:
    """Update positions from the availability feed, as a fallback when the telematics feed is down."""
    entries = run.inputs.availability_entries()

    def merge_positions(fleet: Fleet) -> None:
        fleet = fleet.holding(stored=[filter_vehicles_by_unit(fleet.vehicles, entries)])
        fleet.write_vehicles(merge_unit_positions(fleet.vehicles, entries, run.now))

    return run.update_fleet("unit-positions", merge_positions, "availability_payloads")


def expire_state(run: Run, retention: Retention, store: str = "fleet") -> list[int]:
    """Expire all but the most recent and pinned state versions, and return the retained version numbers.

    Expired data written by this run is deleted immediately. Unreferenced paths written by earlier runs
    are listed, one per line, in a manifest under ``unneeded_state`` in the output location.
    The 'outbox' store lives in the output location; its latest version still contains every send.
    """
    version_store = get_outbox(run).store if store == OUTBOX else run.store(store)
    retained_versions = expire(version_store, retention)
    manifest = "".join(f"{path}\n" for path in unneeded(version_store))
    run.outputs.write_text(
        f"unneeded_state/{store}/{run.label('expiry')}.txt", manifest
    )
    return retained_versions


def repair_state(run: Run) -> DataFrame:
    """Deduplicate drivers and vehicles, and repair the foreign keys between them."""

    def apply_repairs(fleet: Fleet) -> None:
        # Record the used IDs first so that IDs from removed rows and cleared foreign keys are not reused.
        fleet.used_ids()
        drivers = materialize(repair.with_canonical_driver_ids(fleet.drivers))
        vehicles = materialize(
            repair.with_canonical_vehicle_ids(fleet.vehicles, drivers)
        )
        reports = {
            "repairs": repair.plan_repairs(drivers, vehicles),
            "removed_drivers": drivers.where("kept_id != driver_id").drop(*RUN_COLUMNS),
            "removed_vehicles": vehicles.where("kept_id != vehicle_id").drop(
                "kept_driver", *RUN_COLUMNS
            ),
        }

        def write_state() -> None:
            remapped_vehicles = vehicles.withColumn(
                "driver_id", vehicles["kept_driver"]
            )
            fleet.write_drivers(drivers.where("kept_id = driver_id").drop("kept_id"))
            fleet.write_vehicles(
                remapped_vehicles.where("kept_id = vehicle_id").drop(
                    "kept_id", "kept_driver"
                )
            )

        write_tasks = (
            partial(run.outputs.write, name, fleet.draft.run, df)
            for name, df in reports.items()
        )
        run_concurrently(run.spark, write_state, *write_tasks)

    version = run.update_fleet("repair", apply_repairs)
    return run.outputs.read("repairs", repair.REPAIRS_SCHEMA, [version.run]).drop("run")


def check_feeds(run: Run) -> DataFrame:
    """Validate the four feeds and quarantine their rejects without changing the state."""
    fleet = run.fleet()
    upsert_steps = [
        step_cls(run) for step_cls in (TelematicsStep, ContractorStep, RosterStep)
    ]
    rejects = [step.rejects(fleet) for step in upsert_steps]
    rejects.append(get_availability_rejects(run.inputs.availability_entries()))
    return run.quarantine(
        run.label("check", *FEEDS.values()), reduce(DataFrame.unionByName, rejects)
    )


def check_telematics_responses(run: Run) -> DataFrame:
    """Parse raw telematics responses into flat records, and quarantine the malformed and rejected ones."""
    reports = materialize(
        parse_telematics(ensure_parallelism(run.inputs["telematics_payloads"]))
    )
    run.quarantine(
        run.label("check-telematics", "telematics_payloads"),
        get_telematics_rejects(reports),
    )
    return flatten_reports(reports, key=["sent.payload_id", "sent.pos"])


def export_state(run: Run, database: Database | None = None) -> list[DataFrame]:
    """Export drivers and vehicles to a relational database, then read back and return both tables."""
    database = database or Database.from_session(run.spark)
    if database is None:
        raise ValueError("Set spark.crewmap.database.url to the database to export to.")
    fleet = run.fleet()

    def export_table(table: str, df: DataFrame, id_column: str) -> DataFrame:
        database.replace(table, df.drop(*RUN_COLUMNS))
        min_id, max_id = df.selectExpr(f"min({id_column})", f"max({id_column})").first()
        return database.read(run.spark, table, id_column, (min_id or 0, max_id or 0))

    return run_concurrently(
        run.spark,
        partial(export_table, "drivers", fleet.drivers, "driver_id"),
        partial(export_table, "vehicles", fleet.vehicles, "vehicle_id"),
    )
