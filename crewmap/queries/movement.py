"""Historical queries over vehicles and tracking units, reconstructed from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.analytics import activity, coverage, lone_work, movement
from crewmap.plans import Run, history, learning
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run


def _build_position_history(run: Run) -> DataFrame:
    return movement.build_position_history(
        movement.extract_position_fixes(run.inputs["telematics_reports"]), run.rules
    )


def position_history(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each vehicle's position fixes from the history table."""
    return history.load_position_history(create_scratch_run(spark, folder, setup))


def late_report_audit(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count, per vehicle, how often late-arriving reports overwrote a newer position."""
    run = create_scratch_run(spark, folder, setup)
    return movement.late_reports(run.inputs["telematics_reports"])


def driver_assignment_history(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return driver-to-vehicle assignments with their start and end times."""
    run = create_scratch_run(spark, folder, setup)
    return movement.assignments(run.inputs["telematics_reports"])


def vehicle_trips(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each vehicle's trips with their driver and length."""
    run = create_scratch_run(spark, folder, setup)
    return movement.detect_trips(_build_position_history(run))


def vehicle_stops(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the location and duration of each vehicle's stops between trips."""
    return movement.detect_stops(
        _build_position_history(create_scratch_run(spark, folder, setup))
    )


def lone_work_audit(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the time per stop that technicians not authorized to work alone spent without a qualified colleague."""
    run = create_scratch_run(spark, folder, setup)
    return lone_work.compute_lone_work_time(
        movement.detect_stops(_build_position_history(run)), run.inputs["drivers"]
    )


def position_spikes(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return outlier fixes where a vehicle's position jumps far away and back."""
    return movement.detect_position_spikes(
        _build_position_history(create_scratch_run(spark, folder, setup))
    )


def daily_vehicle_distance(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the distance driven per vehicle and day, in kilometres."""
    run = create_scratch_run(spark, folder, setup)
    return movement.compute_daily_distance(_build_position_history(run))


def work_site_clusters(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the depots and work sites where vehicles frequently stop."""
    run = create_scratch_run(spark, folder, setup)
    return coverage.detect_work_sites(_build_position_history(run))


def positions_with_activity(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Enrich each historical position with the driver's shift and the unit's status as of that time."""
    run = create_scratch_run(spark, folder, setup)
    availability = run.inputs.availability_entries()
    return movement.enrich_fixes_with_activity(
        _build_position_history(run), run.inputs["schedules"], availability, run.rules
    )


def hourly_map_replay(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return a snapshot of the map at the start of each hour."""
    run = create_scratch_run(spark, folder, setup)
    return movement.build_hourly_snapshots(
        _build_position_history(run),
        run.inputs["drivers"],
        run.inputs["schedules"],
        run.rules,
    )


def silent_vehicles(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return technicians' vehicles whose map position is stale."""
    run = create_scratch_run(spark, folder, setup)
    return movement.find_stale_vehicles(
        run.inputs["vehicles"],
        run.inputs["drivers"],
        run.inputs["telematics_reports"],
        run.inputs.contractor_entries(),
        run.time,
    )


def availability_intervals(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the active and inactive intervals of each tracking unit."""
    run = create_scratch_run(spark, folder, setup)
    return activity.compute_status_periods(run.inputs.availability_entries())


def contractor_login_sessions(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return contractor login sessions by person and vehicle, with the times they were observed."""
    run = create_scratch_run(spark, folder, setup)
    return activity.build_login_sessions(run.inputs.contractor_entries())


def predict_unit_availability(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the last day's availability polls alongside forecasts based on earlier polls."""
    return learning.forecast_availability(
        create_scratch_run(spark, folder, setup)
    ).drop("hour", "mean")
