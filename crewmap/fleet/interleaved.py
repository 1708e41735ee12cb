"""Merge the three per-minute feeds as if their records were applied one at a time in poll order.

For equal poll times the order is availability, then contractor, then telematics. The feeds
interact in only two ways, each determined by a per-key timestamp:

* A contractor record links to a contractor driver until telematics first reassigns that driver.
* An availability record applies to the vehicles that have its serial number at that time.

The final state can therefore be computed from aggregates, without replaying the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from crewmap.fleet.drivers import UNLOCKED, filter_contractor_drivers, upsert_drivers
from crewmap.fleet.vehicles import (
    CONTRACTOR_COLUMNS,
    filter_contractor_vehicles,
    build_telematics_changes,
    upsert_vehicles,
)
from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key
from crewmap.operators.sieve import BloomFilter
from crewmap.operators.timeline import as_of_join, value_runs
from crewmap.operators.upsert import update
from crewmap.rules import Rules
from crewmap.session import run_concurrently, materialize, materialize_observed
from crewmap.sources.availability import filter_unit_records
from crewmap.sources.telematics import get_valid_reports


def aggregate_driver_observations(
    reported_drivers: DataFrame, contractor: DataFrame, rules: Rules
) -> DataFrame:
    """Return the latest details, ``first_seen`` and ``claimed_at`` for each driver key.

    ``claimed_at`` is the poll time of the driver's first telematics report.
    """
    telematics_drivers = reported_drivers.selectExpr(
        "*", "true AS is_report", "0 AS pos"
    )
    telematics_drivers = telematics_drivers.withColumnRenamed("seq", "source_id")
    contractor_drivers = filter_contractor_drivers(contractor).selectExpr(
        "polled_at",
        "external_id",
        "name",
        "'' AS email",
        "phone_number",
        "false AS is_report",
        "payload_id AS source_id",
        "pos",
    )
    latest = last_per_key(
        telematics_drivers.unionByName(contractor_drivers),
        "external_id",
        ["polled_at", "is_report", "source_id", "pos"],
        "min(polled_at) AS first_seen",
        "min(IF(is_report, polled_at, NULL)) AS claimed_at",
    )
    company = when(isnull("claimed_at"), rules.contractor_company).otherwise(
        rules.own_company
    )
    return latest.withColumnRenamed("polled_at", "updated_at").withColumn(
        "company", company
    )


def merge_driver_observations(
    drivers: DataFrame, sightings: DataFrame, ids_above: int
) -> DataFrame:
    """Upsert driver observations from both feeds. Only telematics changes an existing driver's company."""
    return upsert_drivers(
        drivers,
        sightings,
        ids_above,
        allowed=UNLOCKED,
        values={"company": "IF(change.claimed_at IS NULL, company, change.company)"},
        created_at=expr("first_seen"),
    )


def link_contractor_records(
    contractor: DataFrame,
    sightings: DataFrame,
    before: DataFrame,
    after: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return each valid contractor record with its ``driver_id`` as of its poll time, or null if unmatched."""
    is_contractor = col("company").eqNullSafe(rules.contractor_company)
    previous_drivers = before.select("driver_id", is_contractor.alias("was_contractor"))
    current_drivers = after.select(
        "driver_id", "external_id", is_contractor.alias("is_contractor")
    )
    # A new driver not yet reported by telematics can only have come from the contractor feed.
    driver_ids = aggregate_by_key(
        current_drivers.join(previous_drivers, "driver_id", "left"),
        "external_id",
        "min(IF(was_contractor IS NOT FALSE, driver_id, NULL)) AS id_until_claim",
        "min(IF(is_contractor, driver_id, NULL)) AS id_after_claim",
    )
    driver_lookup = driver_ids.join(
        sightings.select("external_id", "claimed_at"), "external_id"
    )
    return lookup_join(
        filter_contractor_vehicles(contractor), driver_lookup, "external_id"
    ).selectExpr(
        *contractor.columns,
        "IF(polled_at > claimed_at, id_after_claim, id_until_claim) AS driver_id",
    )


def reported_assets(reports: DataFrame) -> list[DataFrame]:
    """Materialize each asset's latest report and serial number validity periods for the vehicle merge."""
    valid_reports = get_valid_reports(reports)
    return run_concurrently(
        reports.sparkSession,
        lambda: materialize(
            last_per_key(valid_reports, "asset_id", ["polled_at", "seq"])
        ),
        lambda: _compute_serial_periods(valid_reports),
    )


def merge_vehicles_in_poll_order(
    vehicles: DataFrame,
    drivers: DataFrame,
    latest_reports: DataFrame,
    serial_periods: DataFrame,
    linked_contractor: DataFrame,
    availability: DataFrame,
    ids_above: int,
) -> DataFrame:
    """Merge all three feeds into the vehicle table, using each record's poll time as its run time."""
    changes = materialize(
        _build_vehicle_changes(latest_reports, linked_contractor, drivers)
    )
    shared_columns = {"asset_id", "driver_id", "last_updated", *CONTRACTOR_COLUMNS}
    values = {
        name: f"IF(change.polled_at IS NULL, {name}, change.{name})"
        for name in set(changes.columns) - shared_columns
    }
    values["status"] = "coalesce(change.status, status)"
    merged = upsert_vehicles(vehicles, changes, ids_above, values=values)

    # A reported serial is newer than the stored one, so its status is applied last.
    statuses = materialize(
        _get_latest_statuses(vehicles, changes, serial_periods, availability)
    )
    by_stored_serial = statuses.select("vehicle_id", "status")
    by_reported_serial = last_per_key(
        statuses.where("vehicle_id IS NULL"), "asset_id", "heard_at"
    )
    merged = update(merged, by_stored_serial, "vehicle_id")
    return update(merged, by_reported_serial.select("asset_id", "status"), "asset_id")


def _build_vehicle_changes(
    latest_reports: DataFrame, linked_contractor: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return each asset's latest report, overlaid with its latest contractor record if that is newer."""
    telematics_changes = build_telematics_changes(latest_reports, drivers)
    contractor_changes = last_per_key(
        linked_contractor.where("driver_id IS NOT NULL").withColumn(
            "last_updated", expr("polled_at")
        ),
        "asset_id",
        ["polled_at", "payload_id", "pos"],
    ).selectExpr("asset_id", "struct(*) AS listed")
    report_is_latest = "listed IS NULL OR listed.polled_at <= polled_at"
    shared_columns = {"driver_id", "last_updated", *CONTRACTOR_COLUMNS}
    return telematics_changes.join(contractor_changes, "asset_id", "full").selectExpr(
        *(
            (
                f"IF({report_is_latest}, {name}, listed.{name}) AS {name}"
                if name in shared_columns
                else name
            )
            for name in telematics_changes.columns
        ),
        "listed.status",
        "listed.polled_at AS listed_at",
    )


def _compute_serial_periods(valid_reports: DataFrame) -> DataFrame:
    """Compute the validity periods (``since``, ``until``) of each asset's reported serial numbers.

    An asset with one serial has a single period, so only reports of assets with several are sorted.
    """
    serials = valid_reports.select("asset_id", "polled_at", "seq", "serial_no")
    asset_serials = aggregate_by_key(
        serials, ["asset_id", "serial_no"], "min(polled_at) AS since"
    )
    aggs = "min(serial_no) AS serial_no", "min(since) AS since", "count(*) > 1 AS swaps"
    assets, metrics = materialize_observed(
        aggregate_by_key(asset_serials, "asset_id", *aggs), "count_if(swaps) AS swaps"
    )
    single_periods = assets.selectExpr(
        "asset_id", "serial_no", "since", "TIMESTAMP(NULL) AS until"
    )
    if not metrics["swaps"]:
        return single_periods
    multi_serial_filter = BloomFilter.of(assets.where("swaps").select("asset_id"))
    latest_per_poll = last_per_key(
        multi_serial_filter.caught(serials), ["polled_at", "asset_id"], "seq"
    )
    serial_runs = value_runs(
        latest_per_poll, "asset_id", "polled_at", "serial_no", "polled_at"
    )
    periods = serial_runs.selectExpr(
        "asset_id", "serial_no", "polled_at AS since", "run_end AS until"
    )
    return materialize(periods.union(multi_serial_filter.rest(single_periods)))


def _get_latest_statuses(
    vehicles: DataFrame,
    changes: DataFrame,
    serial_periods: DataFrame,
    availability: DataFrame,
) -> DataFrame:
    """Return the latest availability status in each serial period, unless the contractor status is newer.

    Periods of a stored serial are keyed by ``vehicle_id``, and those of a reported serial by ``asset_id``.
    The first report closes the stored serial's period, unless all reports have that same serial.
    """
    stored_serials = vehicles.select("vehicle_id", "asset_id", "serial_no")
    all_serials = stored_serials.unionByName(
        serial_periods, allowMissingColumns=True
    ).where("serial_no != ''")
    assets = aggregate_by_key(
        serial_periods.unionByName(
            changes.select("asset_id", "listed_at"), allowMissingColumns=True
        ),
        "asset_id",
        "max(listed_at) AS listed_at",
        "min(since) AS first_reported",
        "IF(count(until) = 0, min(serial_no), NULL) AS only_serial",
    )
    until_sql = "IF(vehicle_id IS NULL, until, IF(serial_no = only_serial, NULL, first_reported))"
    periods = lookup_join(all_serials, assets, "asset_id").withColumn(
        "until", expr(until_sql)
    )
    periods, metrics = materialize_observed(periods, "count(until) AS ended")

    records = filter_unit_records(availability).selectExpr(
        "serial_no", "payload_id", "pos", "polled_at AS heard_at", "status"
    )
    order_by = ["heard_at", "payload_id", "pos"]
    statuses = lookup_join(
        periods.where("until IS NULL"),
        last_per_key(records, "serial_no", order_by),
        "serial_no",
    )
    if metrics["ended"]:
        closed_periods = periods.where("until IS NOT NULL")
        candidate_records = BloomFilter.of(closed_periods.select("serial_no")).caught(
            records
        )
        latest_per_poll = last_per_key(
            candidate_records, ["heard_at", "serial_no"], order_by
        )
        status_history = latest_per_poll.selectExpr("*", "heard_at AS until")
        statuses = statuses.unionByName(
            as_of_join(closed_periods, status_history, "serial_no", "until")
        )
    is_newer = (
        "heard_at IS NOT NULL AND (heard_at <= greatest(since, listed_at)) IS NOT TRUE"
    )
    return statuses.where(is_newer).select(
        "vehicle_id", "asset_id", "heard_at", "status"
    )
