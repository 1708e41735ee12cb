"""Streaming queries, each run until it has processed all available input in the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.layer.edits import summarize_edits, flat
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run
from crewmap.streaming.alerts import MovingWhileInactive, SilenceAlerts
from crewmap.streaming.layer import LayerEdits, LiveMap
from crewmap.streaming.positions import (
    GeofenceCrossings,
    LatestPositions,
    PositionWindows,
)
from crewmap.streaming.upserts import (
    AllFeeds,
    ContractorUpserts,
    StatusChanges,
    TelematicsUpserts,
)


def stream_telematics_upserts(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles after streaming upserts from the telematics feed."""
    return (
        TelematicsUpserts(create_scratch_run(spark, folder, setup)).catch_up().result()
    )


def stream_contractor_upserts(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles after streaming upserts from the contractor feed."""
    return (
        ContractorUpserts(create_scratch_run(spark, folder, setup)).catch_up().result()
    )


def stream_status_changes(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return every vehicle status change caused by the availability feed."""
    return StatusChanges(create_scratch_run(spark, folder, setup)).catch_up().result()


def stream_all_feeds(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the vehicles and their drivers after applying all three per-minute feeds in poll order."""
    return (
        AllFeeds(create_scratch_run(spark, folder, setup))
        .catch_up()
        .finish()
        .result()
        .selectExpr(
            "stored_id",
            "asset_id",
            "driver_key",
            "driver_name",
            "driver_company",
            "serial_no",
            "status",
            "latitude",
            "longitude",
            "location_timestamp",
            "last_updated",
        )
    )


def stream_layer_edits(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the map layer edits at each twelve-hour tick in the three days up to the run time."""
    stream = LayerEdits(create_scratch_run(spark, folder, setup), setup.ticks)
    return summarize_edits(stream.catch_up().finish().result(), "tick")


def stream_live_map(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the map layer edits at each tick, applying all three per-minute feeds and the midnight enrichment."""
    stream = LiveMap(create_scratch_run(spark, folder, setup), setup.ticks)
    driver_columns = (
        "external_id",
        "name",
        "email",
        "company",
        "access_group",
        "courses",
        "is_safety_leader",
    )
    state_columns = "last_updated", "is_active", "has_shift", "visible", "x", "y"
    edits = flat(stream.catch_up().finish().result())
    return edits.select(
        "tick", "op", "object_id", "asset_id", *driver_columns, *state_columns
    )


def stream_latest_positions(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each vehicle's latest position by event time."""
    return LatestPositions(create_scratch_run(spark, folder, setup)).catch_up().result()


def stream_position_windows(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count reporting and moving vehicles per 15-minute window and grid cell."""
    return PositionWindows(create_scratch_run(spark, folder, setup)).catch_up().result()


def stream_geofence_crossings(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return an event for each time a vehicle enters or exits the visible area."""
    return (
        GeofenceCrossings(create_scratch_run(spark, folder, setup)).catch_up().result()
    )


def stream_silence_alerts(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return reporting gaps longer than two hours, including ongoing ones."""
    return SilenceAlerts(create_scratch_run(spark, folder, setup)).catch_up().result()


def stream_moving_while_inactive(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return availability records that report 'inactive' while the vehicle was moving."""
    return (
        MovingWhileInactive(create_scratch_run(spark, folder, setup))
        .catch_up()
        .result()
    )
