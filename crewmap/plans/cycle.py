"""Apply the three minute feeds in a single merge that writes drivers and vehicles once each."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col

from crewmap.fleet import interleaved, quarantine, vehicles
from crewmap.fleet.drivers import get_latest_reported_drivers
from crewmap.fleet.state import Fleet
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize

MINUTE_DATASETS = ("availability_payloads", "contractor_payloads", "telematics_reports")

_FEEDS_READ = "feeds"
_CHANGE_DATASETS = (
    "availability_entries",
    "contractor_entries",
    "reported_people",
    "reported_assets",
)


class MinuteFeedsStep:
    """Equivalent to running the availability, contractor and telematics jobs in that order.

    The feeds are first parsed, reduced and staged concurrently. A run interrupted after that resumes
    from the staged data without rereading the feeds. Inputs are resolved on construction.
    """

    def __init__(self, run: Run) -> None:
        self.run = run
        self.availability = run.inputs.availability_entries()
        self.contractor = run.inputs.contractor_entries()
        self.reports = run.inputs["telematics_reports"]

    def apply(self, fleet: Fleet) -> None:
        """Update the fleet, quarantine rejected rows and write the status changes."""
        run, draft = self.run, fleet.draft
        is_staged = draft.resume_after(_FEEDS_READ)
        max_ids, *_ = run_concurrently(
            run.spark,
            fleet.used_ids,
            *([] if is_staged else [partial(self.read, fleet)]),
        )
        if not is_staged:
            draft.mark_done(_FEEDS_READ)
        availability = draft["availability_entries"]
        contractor = draft["contractor_entries"]
        existing_drivers = fleet.drivers
        existing_vehicles = fleet.vehicles

        def write_reports() -> None:
            rejects = quarantine.get_contractor_rejects(
                contractor, existing_drivers, run.rules
            )
            rejects = rejects.union(quarantine.get_availability_rejects(availability))
            run.quarantine(f"{draft.run}-payloads", rejects)
            status_changes = vehicles.diff_statuses(existing_vehicles, availability)
            run.outputs.write("changed_statuses", draft.run, status_changes)

        run_concurrently(run.spark, partial(self.merge, fleet, *max_ids), write_reports)
        for name in _CHANGE_DATASETS:
            del draft.tables[name]

    def read(self, fleet: Fleet) -> None:
        """Stage each feed's changes in the draft and quarantine rejected telematics reports."""
        run, draft = self.run, fleet.draft
        reports = (
            self.reports
            if run.inputs.has_table("telematics_reports")
            else materialize(self.reports)
        )
        people = get_latest_reported_drivers(reports)
        assets = vehicles.get_latest_accepted_reports(reports)
        changes = zip(
            _CHANGE_DATASETS, (self.availability, self.contractor, people, assets)
        )
        run_concurrently(
            run.spark,
            *(partial(draft.write, name, df) for name, df in changes),
            lambda: run.quarantine(
                f"{draft.run}-telematics", quarantine.get_telematics_rejects(reports)
            ),
        )

    def merge(self, fleet: Fleet, max_driver_id: int, max_vehicle_id: int) -> None:
        """Merge the staged changes into the drivers, then into the vehicles."""
        availability, contractor, people, assets = (
            fleet.draft[name] for name in _CHANGE_DATASETS
        )
        matched_vehicles = vehicles.filter_vehicles_by_unit(
            fleet.vehicles, availability
        )
        fleet = fleet.holding(
            [people, contractor], [assets, contractor], [matched_vehicles]
        )
        now = self.run.now
        rules = self.run.rules
        existing_drivers = fleet.drivers
        polled_feeds = (df.withColumn("polled_at", now) for df in (people, contractor))
        observations = interleaved.aggregate_driver_observations(*polled_feeds, rules)
        fleet.write_drivers(
            interleaved.merge_driver_observations(
                existing_drivers, observations, max_driver_id
            )
        )

        # The contractor feed applies before telematics can claim a driver, so its new drivers are still contractors.
        merged_drivers = fleet.drivers
        contractor_drivers = existing_drivers.where(
            col("company") == rules.contractor_company
        )
        contractor_drivers = contractor_drivers.unionByName(
            merged_drivers.where("action = 'inserted'")
        )
        contractor_changes = vehicles.build_contractor_changes(
            contractor, contractor_drivers, now
        )
        telematics_changes = vehicles.build_telematics_changes(assets, merged_drivers)
        fleet.write_vehicles(
            vehicles.merge_minute_changes(
                fleet.vehicles,
                availability,
                contractor_changes,
                telematics_changes,
                max_vehicle_id,
            )
        )
