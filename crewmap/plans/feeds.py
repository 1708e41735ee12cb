"""Pipeline steps that apply each feed to the fleet, individually or in sequence.

A step resolves its input on construction, so a job that creates all its steps first fails on a missing
feed before it has written anything.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame

from crewmap.fleet import drivers, quarantine, vehicles
from crewmap.fleet.state import Fleet
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize
from crewmap.staff.matching import match_employees
from crewmap.staff.qualifications import enrich_drivers


class Step(ABC):
    """Applies one input to the fleet. Streaming jobs pass their own ``rows`` and ``now``."""

    name: str
    datasets: tuple[str, ...]

    def __init__(
        self, run: Run, rows: DataFrame | None = None, now: Column | None = None
    ) -> None:
        self.run = run
        self.now = run.now if now is None else now
        self.rows = self.read() if rows is None else rows

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the step's input."""

    def prepare(self) -> None:
        """Run stateless work, such as parsing, once before ``apply``."""
        self.rows = materialize(self.rows)

    @abstractmethod
    def apply(self, fleet: Fleet, partition: str) -> None:
        """Update the fleet, and write rejects and reports to the output ``partition``."""


class UpsertStep(Step):
    """Upserts a feed's drivers and the vehicles that reference them."""

    def reach(self, fleet: Fleet) -> Fleet:
        """Return a subset of the fleet that includes every row the feed can update or reference."""
        return fleet.holding([self.rows], [self.rows])

    @abstractmethod
    def merge_drivers(self, fleet: Fleet, max_id: int) -> DataFrame:
        """Return the fleet's drivers with the feed merged in."""

    @abstractmethod
    def merge_vehicles(self, fleet: Fleet, max_id: int) -> DataFrame:
        """Return the fleet's vehicles with the feed merged in. Drivers must be merged first."""

    @abstractmethod
    def rejects(self, fleet: Fleet) -> DataFrame:
        """Return the feed's rejected records as quarantine rows."""

    def merge(self, fleet: Fleet) -> None:
        """Merge and write the drivers, then the vehicles that reference them."""
        max_driver_id, max_vehicle_id = fleet.used_ids()
        fleet = self.reach(fleet)
        fleet.write_drivers(self.merge_drivers(fleet, max_driver_id))
        fleet.write_vehicles(self.merge_vehicles(fleet, max_vehicle_id))

    def merge_only_drivers(self, fleet: Fleet) -> None:
        """Merge and write the drivers, leaving the vehicles unchanged."""
        max_driver_id, _ = fleet.used_ids()
        fleet = self.reach(fleet)
        fleet.write_drivers(self.merge_drivers(fleet, max_driver_id))

    def apply(self, fleet: Fleet, partition: str) -> None:
        rejects = self.rejects(fleet)
        run_concurrently(
            self.run.spark,
            lambda: self.merge(fleet),
            lambda: self.run.quarantine(partition, rejects),
        )


class TelematicsStep(UpsertStep):
    """Upserts telematics reports from the company's own vehicles."""

    name = "telematics"
    datasets = ("telematics_reports",)
    streamed = False

    def read(self) -> DataFrame:
        return self.run.inputs["telematics_reports"]

    @cached_property
    def people(self) -> DataFrame:
        """The latest report for each driver."""
        return drivers.get_latest_reported_drivers(self.rows)

    @cached_property
    def assets(self) -> DataFrame:
        """The latest accepted report for each asset."""
        return vehicles.get_latest_accepted_reports(self.rows)

    def prepare(self) -> None:
        """For table input, materialize only the latest report per key, as this is by far the largest feed."""
        if not self.run.inputs.has_table("telematics_reports"):
            super().prepare()
        self.store_last_reports()

    def store_last_reports(self) -> None:
        """Materialize ``people`` and ``assets``, since a merge reads them several times."""
        self.people, self.assets = run_concurrently(
            self.run.spark,
            lambda: materialize(self.people),
            lambda: materialize(self.assets),
        )

    def reach(self, fleet: Fleet) -> Fleet:
        return fleet.holding([self.people], [self.assets])

    def merge_drivers(self, fleet: Fleet, max_id: int) -> DataFrame:
        return drivers.merge_telematics_drivers(
            fleet.drivers, self.people, self.now, max_id, self.run.rules, self.streamed
        )

    def merge_vehicles(self, fleet: Fleet, max_id: int) -> DataFrame:
        return vehicles.merge_telematics_vehicles(
            fleet.vehicles, fleet.drivers, self.assets, max_id, self.streamed
        )

    def rejects(self, fleet: Fleet) -> DataFrame:
        return quarantine.get_telematics_rejects(self.rows)


class StreamingTelematicsStep(TelematicsStep):
    """Upserts one micro-batch. Late-arriving reports never overwrite newer ones from earlier batches."""

    streamed = True


class ContractorStep(UpsertStep):
    """Upserts the contractor's vehicles and the drivers logged in to them."""

    name = "contractor"
    datasets = ("contractor_payloads",)

    def read(self) -> DataFrame:
        return self.run.inputs.contractor_entries()

    def merge_drivers(self, fleet: Fleet, max_id: int) -> DataFrame:
        return drivers.merge_contractor_drivers(
            fleet.drivers, self.rows, self.now, max_id, self.run.rules
        )

    def merge_vehicles(self, fleet: Fleet, max_id: int) -> DataFrame:
        return vehicles.merge_contractor_vehicles(
            fleet.vehicles, fleet.drivers, self.rows, self.now, max_id, self.run.rules
        )

    def rejects(self, fleet: Fleet) -> DataFrame:
        return quarantine.get_contractor_rejects(
            self.rows, fleet.drivers, self.run.rules
        )


class RosterStep(UpsertStep):
    """Upserts the partner's technicians and their fixed positions."""

    name = "roster"
    datasets = ("roster_files",)

    def read(self) -> DataFrame:
        return self.run.inputs.roster_entries()

    def reach(self, fleet: Fleet) -> Fleet:
        keys_df = self.rows.selectExpr("phone AS external_id", "phone AS asset_id")
        return fleet.holding([keys_df], [keys_df])

    def merge_drivers(self, fleet: Fleet, max_id: int) -> DataFrame:
        return drivers.merge_roster_drivers(
            fleet.drivers, self.rows, self.now, max_id, self.run.rules
        )

    def merge_vehicles(self, fleet: Fleet, max_id: int) -> DataFrame:
        return vehicles.merge_roster_vehicles(
            fleet.vehicles, fleet.drivers, self.rows, self.now, max_id
        )

    def rejects(self, fleet: Fleet) -> DataFrame:
        return quarantine.get_roster_rejects(self.rows)


class AvailabilityStep(Step):
    """Applies statuses from the tracking units and reports the vehicles whose status changed."""

    name = "availability"
    datasets = ("availability_payloads",)

    def read(self) -> DataFrame:
        return self.run.inputs.availability_entries()

    def apply(self, fleet: Fleet, partition: str) -> None:
        fleet = fleet.holding(
            stored=[vehicles.filter_vehicles_by_unit(fleet.vehicles, self.rows)]
        )
        existing_vehicles = fleet.vehicles
        status_changes = vehicles.diff_statuses(existing_vehicles, self.rows)
        run_concurrently(
            self.run.spark,
            lambda: fleet.write_vehicles(
                vehicles.merge_availability(existing_vehicles, self.rows)
            ),
            lambda: self.run.quarantine(
                partition, quarantine.get_availability_rejects(self.rows)
            ),
            lambda: self.run.outputs.write(
                "changed_statuses", partition, status_changes
            ),
        )


class EnrichmentStep(Step):
    """Enriches drivers with qualifications from the staff system and reports employees blocked by a lock."""

    name = "enrichment"
    datasets = ("employees", "safety_cards", "course_completions")

    def __init__(self, run: Run, now: Column | None = None) -> None:
        super().__init__(run, now=now)
        self.cards = run.inputs["safety_cards"]
        self.completions = run.inputs["course_completions"]

    def read(self) -> DataFrame:
        return self.run.inputs["employees"]

    def prepare(self) -> None:
        """Materialize raw completions so that a malformed page fails before anything is written."""
        if not self.run.inputs.has_table("course_completions"):
            self.completions = materialize(self.completions)

    def apply(self, fleet: Fleet, partition: str) -> None:
        run, existing_drivers = self.run, fleet.drivers
        matches = materialize(match_employees(self.rows, existing_drivers, run.rules))
        locked_employees = matches.where("outcome = 'locked'").select(
            "seq", "employee_id", "driver_id"
        )
        enriched_drivers = enrich_drivers(
            existing_drivers, matches, self.cards, self.completions, self.now, run.rules
        )
        run_concurrently(
            run.spark,
            lambda: fleet.write_drivers(enriched_drivers),
            lambda: run.outputs.write("locked_employees", partition, locked_employees),
        )
