"""Streams that keep the shared driver and vehicle tables up to date."""

from __future__ import annotations

from abc import abstractmethod
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewmap.analytics.activity import detect_status_changes
from crewmap.fleet import interleaved, quarantine
from crewmap.fleet.outcomes import get_vehicle_outcomes, join_vehicles_with_drivers
from crewmap.fleet.state import Fleet
from crewmap.fleet.vehicles import filter_vehicles_by_unit, merge_availability
from crewmap.plans.feeds import ContractorStep, StreamingTelematicsStep
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize, ensure_parallelism
from crewmap.sources.availability import parse_availability
from crewmap.sources.contractor import parse_contractor
from crewmap.sources.telematics import extract_reported_drivers
from crewmap.storage.versions import DraftVersion, VersionStore
from crewmap.streaming.base import Backlog, MicroBatchStream, advance_feed_watermarks

MINUTE_FEEDS = ("availability", "contractor", "telematics")


class FleetStream(MicroBatchStream):
    """Base class for streams that commit the driver and vehicle tables together after each micro-batch."""

    def open_store(self) -> VersionStore:
        return self.run.store()

    @abstractmethod
    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        """Merge one micro-batch into the fleet state."""

    def apply(self, batch: DataFrame, draft: DraftVersion, partition: str) -> None:
        fleet = Fleet(draft, self.run.inputs)
        fleet.begin_stream()
        self.merge(batch, fleet, partition)
        fleet.complete()

    def fleet(self) -> Fleet:
        """Return the latest drivers and vehicles, with each row's merge outcome since this stream started."""
        return Fleet(DraftVersion(self.store, self.name), self.run.inputs)

    def result(self) -> DataFrame:
        return get_vehicle_outcomes(self.fleet())


class TelematicsUpserts(FleetStream):
    """Upsert telematics reports into the fleet tables. The highest ``seq`` per key wins across batches."""

    name = "telematics_upserts"
    quarantines = ("telematics",)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.run.inputs.stream("telematics_reports", files_per_batch)

    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        step = StreamingTelematicsStep(self.run, batch)
        step.prepare()
        step.apply(fleet, partition)


class ContractorUpserts(FleetStream):
    """Upsert contractor payloads into the fleet tables, each as of its poll time."""

    name = "contractor_upserts"
    quarantines = ("contractor",)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.run.inputs.stream("contractor_payloads", files_per_batch)

    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        entries = parse_contractor(ensure_parallelism(batch), self.run.rules)
        step = ContractorStep(self.run, entries, now=col("polled_at"))
        step.prepare()
        step.apply(fleet, partition)


class StatusChanges(FleetStream):
    """Apply the availability feed and log an event for each vehicle status change."""

    name = "status_changes"
    quarantines = ("availability",)

    EVENTS = """
        vehicle_id BIGINT, payload_id BIGINT, pos INT, serial_no STRING, polled_at TIMESTAMP,
        old_status STRING, new_status STRING
    """

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.run.inputs.stream("availability_payloads", files_per_batch)

    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        entries = materialize(parse_availability(ensure_parallelism(batch)))
        fleet = fleet.holding(stored=[filter_vehicles_by_unit(fleet.vehicles, entries)])
        previous_vehicles = fleet.vehicles
        run_concurrently(
            self.run.spark,
            lambda: self.run.outputs.write(
                self.name, partition, detect_status_changes(previous_vehicles, entries)
            ),
            lambda: self.run.quarantine(
                partition, quarantine.get_availability_rejects(entries)
            ),
            lambda: fleet.write_vehicles(
                merge_availability(previous_vehicles, entries)
            ),
        )

    def result(self) -> DataFrame:
        return self.logged(self.EVENTS)


class AllFeeds(FleetStream):
    """Merge the three per-minute feeds into a single fleet state, in poll order.

    One feed may run ahead of the others, so rows are buffered until every feed's watermark passes their poll time.
    ``finish`` flushes the backlog; also call it when a feed is known to be down.
    """

    name = "all_feeds"
    quarantines = MINUTE_FEEDS

    def source(self, files_per_batch: int | None) -> DataFrame:
        return read_minute_feeds(self.run, files_per_batch)

    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        backlog = Backlog(fleet.draft)
        watermarks = advance_feed_watermarks(
            backlog.add(batch), fleet.draft, *MINUTE_FEEDS
        )
        if (
            None not in watermarks
            and (due_rows := backlog.take(until=min(watermarks) - 1)) is not None
        ):
            merge_in_poll_order(self.run, due_rows, fleet, partition)

    def finish(self) -> Self:
        def flush_backlog(draft: DraftVersion) -> None:
            partition = f"{self.part(draft.position(self.name))}-finish"
            buffered_rows = Backlog(draft).take(until=None)
            merge_in_poll_order(
                self.run, buffered_rows, Fleet(draft, self.run.inputs), partition
            )

        if Backlog(DraftVersion(self.store, self.name)):
            self.between_batches(flush_backlog)
        return self

    def result(self) -> DataFrame:
        return join_vehicles_with_drivers(self.fleet())


def read_minute_feeds(run: Run, files_per_batch: int | None) -> DataFrame:
    """Union the three feeds into one stream. Each row has its ``feed`` and either a ``body`` or a ``report``."""
    availability, contractor = (
        run.inputs.stream(f"{feed}_payloads", files_per_batch).selectExpr(
            "*", f"'{feed}' AS feed"
        )
        for feed in ("availability", "contractor")
    )
    reports = run.inputs.stream("telematics_reports", files_per_batch).selectExpr(
        "polled_at", "struct(*) AS report", "'telematics' AS feed"
    )
    return availability.union(contractor).unionByName(reports, allowMissingColumns=True)


def merge_in_poll_order(
    run: Run, feed_rows: DataFrame, fleet: Fleet, partition: str
) -> None:
    """Merge rows from ``read_minute_feeds`` into the fleet and quarantine rejects under ``partition``."""
    spark, rules = run.spark, run.rules
    rows_by_feed = {feed: feed_rows.where(f"feed = '{feed}'") for feed in MINUTE_FEEDS}
    reports = rows_by_feed["telematics"].select("report.*")

    def repartition_payloads(feed: str) -> DataFrame:
        # One feed's payloads are skewed into a few input splits, regardless of the total split count.
        return rows_by_feed[feed].repartition(
            spark.sparkContext.defaultParallelism, "payload_id"
        )

    def prepare_driver_inputs() -> tuple[DataFrame, DataFrame]:
        entries = materialize(
            parse_contractor(repartition_payloads("contractor"), rules)
        )
        return entries, materialize(
            interleaved.aggregate_driver_observations(
                extract_reported_drivers(reports), entries, rules
            )
        )

    position_columns = "latitude", "longitude", "direction", "location_timestamp"
    (
        availability,
        (contractor, observations),
        (assets, serial_runs),
        (driver_id, vehicle_id),
    ) = run_concurrently(
        spark,
        lambda: materialize(
            parse_availability(repartition_payloads("availability")).drop(
                *position_columns
            )
        ),
        prepare_driver_inputs,
        lambda: interleaved.reported_assets(reports),
        fleet.used_ids,
    )
    fleet = fleet.holding(
        [observations],
        [assets, contractor],
        [filter_vehicles_by_unit(fleet.vehicles, availability)],
    )
    previous_drivers = fleet.drivers
    fleet.write_drivers(
        interleaved.merge_driver_observations(previous_drivers, observations, driver_id)
    )
    linked = interleaved.link_contractor_records(
        contractor, observations, previous_drivers, fleet.drivers, rules
    )
    linked = materialize(linked)
    company_mismatches = quarantine.mark_company_mismatch(
        linked, "driver_id IS NULL"
    ).drop("driver_id")
    rejects = (
        quarantine.get_telematics_rejects(reports),
        quarantine.get_availability_rejects(availability),
        quarantine.entries_to_quarantine_rows(
            contractor.unionByName(company_mismatches), "contractor"
        ),
    )
    run_concurrently(
        spark,
        lambda: run.quarantine(partition, reduce(DataFrame.unionByName, rejects)),
        lambda: fleet.write_vehicles(
            interleaved.merge_vehicles_in_poll_order(
                fleet.vehicles,
                fleet.drivers,
                assets,
                serial_runs,
                linked,
                availability,
                vehicle_id,
            )
        ),
    )
