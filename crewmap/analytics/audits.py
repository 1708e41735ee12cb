"""Data quality audits for the stored tables and source feeds."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from crewmap.fleet.drivers import filter_contractor_drivers
from crewmap.fleet.quarantine import reject_other_company_drivers
from crewmap.functions.times import (
    HOUR,
    MINUTE,
    timestamp_literal,
    period_start,
    to_wall_clock,
)
from crewmap.layer.points import get_technician_positions
from crewmap.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    flag_matched_keys,
    aggregate_by_key,
    anti_join,
)
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.availability import filter_unit_records
from crewmap.sources.payloads import WHOLE_PAYLOAD
from crewmap.sources.roster import filter_entries_with_phone
from crewmap.sources.telematics import (
    get_valid_reports,
    reports_to_entries,
    extract_reported_drivers,
)


def summarize_driver_vehicles(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return every driver with their vehicle count and their vehicle with the lowest id."""
    driver_vehicles = vehicles.select(
        "driver_id", "vehicle_id", "asset_id", "license_plate"
    )
    first_vehicles = first_per_key(
        driver_vehicles, "driver_id", "vehicle_id", "count(*) AS vehicles"
    )
    return drivers.join(first_vehicles, "driver_id", "left").selectExpr(
        "driver_id",
        "external_id",
        "coalesce(vehicles, 0) AS vehicle_count",
        "vehicle_id",
        "asset_id",
        "license_plate",
    )


def _with_duplicate_count(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_rows``: the number of rows sharing this row's value, or null if it is not duplicated."""
    counts = aggregate_by_key(
        df.where(f"{column} != ''"), column, f"count(*) AS {column}_rows"
    )
    return lookup_join(df, counts.where(f"{column}_rows > 1"), column)


def _run_checks(df: DataFrame, entity: str, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per violation. Each check is a (failure condition, ``sharing_rows``) SQL pair."""
    checks = {
        "missing_key": ("coalesce(key, '') = ''", "NULL"),
        "repeated_key": ("key_rows > 1", "key_rows"),
        **checks,
    }
    stack_args = ", ".join(
        f"'{name}', {condition}, {count}" for name, (condition, count) in checks.items()
    )
    return (
        _with_duplicate_count(df, "key")
        .selectExpr(
            "row_id",
            f"stack({len(checks)}, {stack_args}) AS (finding, found, sharing_rows)",
        )
        .where("found")
        .selectExpr(f"'{entity}' AS entity", "row_id", "finding", "sharing_rows")
    )


def find_integrity_violations(
    drivers: DataFrame, vehicles: DataFrame, features: DataFrame
) -> DataFrame:
    """Find missing or duplicate keys, orphaned foreign keys and missing positions in the stored tables."""
    vehicle_rows = vehicles.selectExpr(
        "vehicle_id AS row_id",
        "asset_id AS key",
        "driver_id",
        "serial_no",
        "latitude",
        "longitude",
    )
    vehicle_violations = _run_checks(
        flag_matched_keys(
            _with_duplicate_count(vehicle_rows, "serial_no"),
            drivers,
            "driver_id",
            "linked",
        ),
        "vehicle",
        repeated_serial=("serial_no_rows > 1", "serial_no_rows"),
        unknown_driver=("driver_id IS NOT NULL AND NOT linked", "NULL"),
        no_position=("(latitude != 0 AND longitude != 0) IS NOT TRUE", "NULL"),
    )
    driver_violations = _run_checks(
        drivers.selectExpr("driver_id AS row_id", "external_id AS key"), "driver"
    )
    feature_rows = features.selectExpr(
        "object_id AS row_id", "attributes.asset_id AS key"
    )
    return driver_violations.union(vehicle_violations).union(
        _run_checks(feature_rows, "feature")
    )


def find_key_collisions(
    drivers: DataFrame,
    reports: DataFrame,
    contractor: DataFrame,
    roster: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find driver keys used by more than one company, with row counts per source."""
    reported_drivers = (
        extract_reported_drivers(reports).select("seq", "external_id").distinct()
    )
    sources = {
        "stored": drivers.where("company IS NOT NULL").select("external_id", "company"),
        "telematics": reported_drivers.select("external_id", lit(rules.own_company)),
        "contractor": filter_contractor_drivers(contractor).select(
            "external_id", lit(rules.contractor_company)
        ),
        "roster": filter_entries_with_phone(roster).select(
            "phone", lit(rules.partner_company)
        ),
    }
    source_keys = reduce(
        DataFrame.union,
        (df.selectExpr("*", f"'{name}' AS source") for name, df in sources.items()),
    )
    count_cols = [f"{name}_rows" for name in sources]
    per_company = aggregate_by_key(
        source_keys.where("external_id != ''"),
        ["external_id", "company"],
        *(f"count_if(source = '{name}') AS {name}_rows" for name in sources),
    )
    per_key = aggregate_by_key(
        per_company,
        "external_id",
        "sort_array(collect_list(company)) AS claimants",
        *(f"sum({column}) AS {column}" for column in count_cols),
    )
    return per_key.where("size(claimants) > 1").selectExpr(
        "external_id", "array_join(claimants, ',') AS companies", *count_cols
    )


def get_active_keys(
    reports: DataFrame,
    contractor: DataFrame,
    roster: DataFrame,
    schedules: DataFrame,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return every ``external_id`` that appears in a feed or has a current or future shift."""
    not_ended = col("end_time") >= to_wall_clock(
        timestamp_literal(run_time), rules.time_zone
    )
    sources = (
        extract_reported_drivers(reports),
        filter_contractor_drivers(contractor),
        filter_entries_with_phone(roster).withColumnRenamed("phone", "external_id"),
        schedules.where("is_deleted = 0").where(not_ended),
    )
    return reduce(DataFrame.union, (df.select("external_id") for df in sources))


def find_unreferenced_drivers(
    drivers: DataFrame,
    vehicles: DataFrame,
    active_keys: DataFrame,
    employee_matches: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find drivers with no active key and no matching employee. These have probably left the company.

    Merges never delete drivers, so ``has_point`` flags those who would stay on the map indefinitely.
    """
    unreferenced = anti_join(
        anti_join(drivers, active_keys, "external_id"), employee_matches, "driver_id"
    )
    positions = get_technician_positions(drivers, vehicles, rules)
    return flag_matched_keys(unreferenced, positions, "driver_id", "has_point").select(
        "driver_id", "external_id", "name", "company", "updated_at", "has_point"
    )


def find_unknown_units(
    availability: DataFrame, vehicles: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find serial numbers in the availability feed that match no stored vehicle.

    ``reported_asset`` is the asset in the latest telematics report for the serial (case-insensitive).
    """
    unit_stats = aggregate_by_key(
        filter_unit_records(availability),
        "serial_no",
        "count(*) AS records",
        "max(polled_at) AS last_heard",
    )
    reported_assets = get_valid_reports(reports).selectExpr(
        "upper(serial_no) AS folded", "seq", "asset_id"
    )
    unknown_units = anti_join(unit_stats, vehicles, "serial_no").withColumn(
        "folded", upper("serial_no")
    )
    return lookup_join(
        unknown_units, last_per_key(reported_assets, "folded", "seq"), "folded"
    ).selectExpr(*unit_stats.columns, "asset_id AS reported_asset")


def compute_feed_health(
    polls: dict[str, DataFrame],
    reports: DataFrame,
    contractor: DataFrame,
    availability: DataFrame,
    drivers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count polled minutes, records and rejects per feed and hour, filling missing hours with zeros.

    ``polls`` maps each feed to its raw payload table, so that empty responses still count as polls.
    """
    entries_by_feed = {
        "telematics": reports_to_entries(reports).drop("raw").distinct(),
        "contractor": reject_other_company_drivers(contractor, drivers, rules),
        "availability": availability,
    }
    events = [
        df.selectExpr(f"'{feed}' AS feed", "polled_at", "pos", "reject_reason")
        for feed, df in entries_by_feed.items()
    ] + [
        df.selectExpr(f"'{feed}'", "polled_at", "NULL", "NULL")
        for feed, df in polls.items()
    ]
    minute_of_hour = f"CAST(pmod(unix_micros(polled_at), {HOUR}) DIV {MINUTE} AS INT)"
    hourly_stats = aggregate_by_key(
        reduce(DataFrame.union, events).withColumn(
            "hour", period_start("polled_at", HOUR)
        ),
        ["feed", "hour"],
        f"bit_count(bit_or(shiftleft(1L, {minute_of_hour}))) AS minutes_polled",
        "count_if(pos >= 0) AS records",
        "count_if(pos >= 0 AND reject_reason IS NOT NULL) AS rejected",
        f"count_if(pos = {WHOLE_PAYLOAD}) AS unreadable",
    )
    # The window is cheap: aggregation leaves one row per feed and hour, regardless of feed size.
    next_hour = "lead(unix_micros(hour)) OVER (PARTITION BY feed ORDER BY hour)"
    count_cols = ("minutes_polled", "records", "rejected", "unreadable")
    return (
        hourly_stats.selectExpr(
            "*", f"coalesce(({next_hour} - unix_micros(hour)) DIV {HOUR}, 1) AS span"
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "feed",
            f"timestamp_micros(unix_micros(hour) + later * {HOUR}) AS hour_start",
            *(f"IF(later = 0, {name}, 0L) AS {name}" for name in count_cols),
        )
    )
