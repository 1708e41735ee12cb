"""Parser for the contractor feed: JSON arrays of vehicles, each with its logged-in person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    expr,
    from_json,
    inline_outer,
    lit,
)

from crewmap.functions.times import parse_instant
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.payloads import explode_entries, parse_json

# The subset of vehicle fields that we read, using the contractor's field names.
_VEHICLE_SCHEMA = """
    Id BIGINT, RegNumber STRING, Name STRING, Status STRUCT<Id DOUBLE>,
    LastPosition STRUCT<
        Latitude DOUBLE, Longitude DOUBLE, TimestampUtc STRING, SpeedKmh DOUBLE, Bearing DOUBLE>,
    LoggedInPerson STRUCT<
        Id BIGINT, Name STRING, Phone STRING, VehicleLoggedInSinceUtc STRING,
        Properties ARRAY<STRING>>
"""

_REJECT_REASON_EXPR = """
    CASE WHEN unreadable THEN 'unreadable'
         WHEN NOT skilled THEN NULL
         WHEN external_id IS NULL THEN 'no_person_id'
         WHEN asset_id IS NULL THEN 'no_asset'
         WHEN Status IS NULL AND array_contains(json_object_keys(record), 'Status')
             THEN 'null_status'
         WHEN LastPosition.TimestampUtc IS NOT NULL AND location_timestamp IS NULL THEN 'bad_time'
    END
"""


def _zero_if_absent(field: str) -> str:
    """Build SQL for a ``LastPosition`` field that defaults to 0 if missing but preserves an explicit null."""
    keys = "json_object_keys(get_json_object(record, '$.LastPosition'))"
    return f"coalesce(LastPosition.{field}, IF(array_contains({keys}, '{field}'), NULL, 0))"


def parse_contractor(payloads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse contractor responses into one row per entry.

    Each element is parsed separately, so a type mismatch nulls one field rather than the whole
    response. Only people with the required skill are relevant, so only their records can be rejected.
    """
    elements = parse_json("body", "ARRAY<STRING>")
    has_skill = array_contains("LoggedInPerson.Properties", rules.contractor_skill)
    return (
        explode_entries(payloads, elements, "body", "payload_id", "polled_at")
        # Expanding the struct with inline_outer stops predicate pushdown from parsing the JSON twice.
        .select("*", inline_outer(array(from_json("record", _VEHICLE_SCHEMA))))
        .withColumns(
            {
                "asset_id": expr("CAST(nullif(Id, 0) AS STRING)"),
                "external_id": expr("CAST(nullif(LoggedInPerson.Id, 0) AS STRING)"),
                "location_timestamp": parse_instant("LastPosition.TimestampUtc"),
                "logged_in_since": parse_instant(
                    "LoggedInPerson.VehicleLoggedInSinceUtc"
                ),
                "skilled": coalesce(has_skill, lit(False)),
            }
        )
        .withColumn("reject_reason", expr(_REJECT_REASON_EXPR))
        .selectExpr(
            "payload_id",
            "pos",
            "polled_at",
            "asset_id",
            "external_id",
            "coalesce(RegNumber, '') AS license_plate",
            "coalesce(Name, '') AS make",
            "coalesce(LoggedInPerson.Name, '') AS name",
            "coalesce(LoggedInPerson.Phone, '') AS phone_number",
            "IF(Status.Id = 1, 'active', 'inactive') AS status",
            "LastPosition.Latitude AS latitude",
            "LastPosition.Longitude AS longitude",
            f"{_zero_if_absent('SpeedKmh')} AS speed",
            f"{_zero_if_absent('Bearing')} AS direction",
            "location_timestamp",
            "logged_in_since",
            "skilled",
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, coalesce(raw, record)) AS raw",
        )
    )
