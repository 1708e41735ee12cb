"""Tracking unit availability and contractor login sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.functions.times import SECOND
from crewmap.operators.keyed import aggregate_by_key
from crewmap.operators.pairs import tiled_join
from crewmap.operators.timeline import Timeline, previous, value_runs
from crewmap.sources.availability import filter_unit_records

_ARRIVAL_ORDER = ["payload_id", "pos"]


def _statuses(availability: DataFrame) -> DataFrame:
    return filter_unit_records(availability).select(
        "serial_no", *_ARRIVAL_ORDER, "polled_at", "status"
    )


def compute_status_periods(availability: DataFrame) -> DataFrame:
    """Return each unit's periods of constant status. A unit's last period is open-ended."""
    runs = value_runs(
        _statuses(availability), "serial_no", _ARRIVAL_ORDER, "status", "polled_at"
    )
    return runs.selectExpr(
        "serial_no",
        "run_no",
        "status",
        "polled_at AS from_time",
        "run_end AS to_time",
        f"floor((unix_micros(run_end) - unix_micros(polled_at)) / {SECOND}) AS seconds",
        "run_rows AS records",
    )


def detect_status_changes(vehicles: DataFrame, availability: DataFrame) -> DataFrame:
    """Return every record that changes a vehicle's status, starting from its stored status.

    Records that repeat their unit's previous status are dropped before the join with vehicles.
    """
    candidates = (
        Timeline.of(_statuses(availability), "serial_no", _ARRIVAL_ORDER)
        .look(heard_before=previous("status"))
        .rows.where("NOT heard_before <=> status")
    )
    stored_statuses = vehicles.selectExpr(
        "vehicle_id", "serial_no", "status AS stored_status"
    )
    return (
        tiled_join(candidates, stored_statuses, "serial_no")
        .selectExpr(
            "vehicle_id",
            *_ARRIVAL_ORDER,
            "serial_no",
            "polled_at",
            "coalesce(heard_before, stored_status) AS old_status",
            "status AS new_status",
        )
        .where("NOT old_status <=> new_status")
    )


def build_login_sessions(contractor: DataFrame) -> DataFrame:
    """Return one row per driver login to a vehicle. Duplicates within a payload count as one sighting."""
    session_key = ["asset_id", "external_id", "logged_in_since"]
    sightings = aggregate_by_key(
        contractor.dropna(subset=session_key),
        [*session_key, "payload_id", "polled_at"],
        "bool_or(status = 'active') AS active",
        "bool_or(skilled) AS skilled",
    )
    return aggregate_by_key(
        sightings,
        session_key,
        "min(polled_at) AS first_seen",
        "max(polled_at) AS last_seen",
        "count(*) AS sightings",
        "count_if(active) AS active_sightings",
        "bool_or(skilled) AS skilled",
    )
