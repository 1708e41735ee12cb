"""Merge each feed into the driver table, using the last record to arrive for each key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from crewmap.operators.keyed import last_per_key, aggregate_by_key
from crewmap.operators.upsert import upsert
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.roster import filter_entries_with_phone
from crewmap.sources.telematics import extract_reported_drivers

# A null flag also counts as locked.
UNLOCKED = "prevent_update = 0"

# In a stream, a late report must not overwrite one with a higher sequence number.
NEWER_REPORT = "(report_seq IS NULL OR report_seq < change.report_seq)"

# Defaults for new drivers until the nightly enrichment updates them.
_NEW_DRIVER_DEFAULTS = {
    "job_position": "Driver",
    "base_location": "Unknown",
    "is_montor": 0,
    "prevent_update": 0,
}


def upsert_drivers(
    drivers: DataFrame,
    changes: DataFrame,
    ids_above: int,
    *,
    allowed: str = "true",
    values: Mapping[str, str] | None = None,
    **on_insert: Column,
) -> DataFrame:
    """Upsert one change per ``external_id``; ``on_insert`` overrides the defaults for new drivers."""
    defaults = {name: lit(value) for name, value in _NEW_DRIVER_DEFAULTS.items()}
    return upsert(
        drivers,
        changes,
        "external_id",
        id_column="driver_id",
        ids_above=ids_above,
        allowed=allowed,
        values=values,
        on_insert={**defaults, "created_at": expr("updated_at"), **on_insert},
    )


def get_latest_reported_drivers(reports: DataFrame) -> DataFrame:
    """Return each driver's details from their latest report."""
    return last_per_key(
        extract_reported_drivers(reports).drop("polled_at"), "external_id", "seq"
    )


def merge_telematics_drivers(
    drivers: DataFrame,
    people: DataFrame,
    now: Column,
    ids_above: int,
    rules: Rules = DEFAULT_RULES,
    streamed: bool = False,
) -> DataFrame:
    """Upsert the output of ``get_latest_reported_drivers``.

    Anyone driving a company vehicle is assigned to ``rules.own_company``, unless their row is locked.
    """
    changes = people.withColumns({"company": lit(rules.own_company), "updated_at": now})
    if not streamed:
        return upsert_drivers(drivers, changes, ids_above, allowed=UNLOCKED)
    changes = changes.withColumnRenamed("seq", "report_seq")
    return upsert_drivers(
        drivers, changes, ids_above, allowed=f"{UNLOCKED} AND {NEWER_REPORT}"
    )


def filter_contractor_drivers(entries: DataFrame) -> DataFrame:
    """Return contractor entries that identify a skilled driver, even if the vehicle is rejected."""
    return entries.where("skilled AND external_id IS NOT NULL")


def merge_contractor_drivers(
    drivers: DataFrame,
    entries: DataFrame,
    now: Column,
    ids_above: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert drivers from the contractor feed.

    The feed has no email, so it is set to an empty string. Existing drivers keep their company.
    """
    records = filter_contractor_drivers(entries).select(
        "external_id",
        "payload_id",
        "pos",
        "name",
        "phone_number",
        now.alias("updated_at"),
    )
    first_seen_sql = "min_by(updated_at, struct(payload_id, pos)) AS first_seen"
    latest = last_per_key(records, "external_id", ["payload_id", "pos"], first_seen_sql)
    return upsert_drivers(
        drivers,
        latest.withColumn("email", lit("")),
        ids_above,
        allowed=UNLOCKED,
        company=lit(rules.contractor_company),
        created_at=expr("first_seen"),
    )


def merge_roster_drivers(
    drivers: DataFrame,
    entries: DataFrame,
    now: Column,
    ids_above: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert roster entries keyed by phone number, ignoring locks. New drivers are technicians.

    The company is only set on update, so a new driver gets it from their second roster entry.
    """
    records = filter_entries_with_phone(entries).selectExpr(
        "phone AS external_id", "file_id", "pos", "name"
    )
    latest = last_per_key(
        records, "external_id", ["file_id", "pos"], "count(*) > 1 AS seen_again"
    )
    changes = latest.withColumns(
        {
            "phone_number": expr("external_id"),
            "email": concat("external_id", lit(f"@{rules.partner_email_domain}")),
            "company": lit(rules.partner_company),
            "updated_at": now,
        }
    )
    return upsert_drivers(
        drivers,
        changes,
        ids_above,
        job_position=lit("Montør"),
        is_montor=lit(1),
        company=expr("IF(seen_again, company, NULL)"),
    )


def build_driver_id_lookup(drivers: DataFrame) -> DataFrame:
    """Map each ``external_id`` to its ``driver_id``, using the lowest id for duplicate keys."""
    return aggregate_by_key(drivers, "external_id", "min(driver_id) AS driver_id")
