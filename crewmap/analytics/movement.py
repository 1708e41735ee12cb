"""Vehicle movement analytics, built from the feed because the state stores only the latest position."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from crewmap.analytics.shifts import with_shifts
from crewmap.fleet.vehicles import ROSTER_UNIT_TYPE
from crewmap.functions.geo import distance_km, in_region, visible
from crewmap.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    epoch_micros,
    local_date,
    period_start,
)
from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key
from crewmap.operators.timeline import (
    Timeline,
    as_of_join,
    following,
    last_known,
    max_before,
    previous,
    value_runs,
)
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import materialize
from crewmap.sources.availability import filter_unit_records
from crewmap.sources.telematics import get_valid_reports

_FIX_COLUMNS = (
    "asset_id",
    "fix_time",
    "seq",
    "external_id",
    "serial_no",
    "latitude",
    "longitude",
    "is_moving",
    "odometer",
)


def extract_position_fixes(reports: DataFrame) -> DataFrame:
    """Return accepted reports that have a timestamp and valid coordinates, including ``polled_at``."""
    return (
        get_valid_reports(reports)
        .withColumnRenamed("location_timestamp", "fix_time")
        .where("""latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
               AND latitude != 0 AND longitude != 0 AND fix_time IS NOT NULL""")
        .selectExpr(*_FIX_COLUMNS, "polled_at")
    )


def build_position_history(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate fixes by asset and ``fix_time``, keeping the latest report, and add the local date."""
    return with_local_date(
        last_per_key(fixes.select(*_FIX_COLUMNS), ["fix_time", "asset_id"], "seq"),
        rules,
    )


def with_local_date(fixes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``local_date`` and project the fixes to the position history schema."""
    dated_fixes = fixes.withColumn(
        "local_date", local_date("fix_time", rules.time_zone)
    )
    return dated_fixes.selectExpr(*_FIX_COLUMNS[:2], "local_date", *_FIX_COLUMNS[2:])


def late_reports(reports: DataFrame) -> DataFrame:
    """Count out-of-order reports per asset and measure their maximum lag behind earlier arrivals."""
    event_times = get_valid_reports(reports).selectExpr(
        "asset_id", "seq", "location_timestamp AS time"
    )
    arrivals = Timeline.of(
        event_times.where("time IS NOT NULL").distinct(), "asset_id", "seq"
    )
    lag_micros = "unix_micros(newest_before) - unix_micros(time)"
    return aggregate_by_key(
        arrivals.look(newest_before=max_before("time")).rows,
        "asset_id",
        "count(*) AS reports",
        "count_if(time < newest_before) AS late_reports",
        f"greatest(max({lag_micros}), 0) / {SECOND} AS max_behind_seconds",
        "max(time) AS newest_time",
        "max_by(time, seq) AS last_time",
        "max_by(time, seq) < max(time) AS ends_stale",
    )


def assignments(reports: DataFrame) -> DataFrame:
    """Return each vehicle's driver assignment history, including periods with no driver."""
    driver_reports = get_valid_reports(reports).select(
        "asset_id", "seq", "external_id", "polled_at"
    )
    return value_runs(
        driver_reports.distinct(), "asset_id", "seq", "external_id", "polled_at"
    ).selectExpr(
        "asset_id",
        "seq AS first_seq",
        "external_id",
        "polled_at AS valid_from",
        "run_end AS valid_to",
        "run_rows AS reports",
    )


def detect_trips(history: DataFrame, max_gap_micros: int = 10 * MINUTE) -> DataFrame:
    """Sessionize moving fixes into trips. A stationary fix or a gap over ``max_gap_micros`` ends a trip."""
    fixes = history.select(
        "asset_id", "fix_time", "external_id", "latitude", "longitude", "is_moving"
    )
    gap_expr = "unix_micros(fix_time) - unix_micros(before.fix_time)"
    moving_fixes = (
        Timeline.of(fixes, "asset_id", "fix_time")
        .look(before=previous("struct(fix_time, latitude, longitude, is_moving)"))
        .where("is_moving = 1")
        .with_columns(
            continues=expr(
                f"(before.is_moving = 1 AND {gap_expr} <= {max_gap_micros}) IS TRUE"
            ),
            leg_km=distance_km("before.latitude", "before.longitude"),
        )
        .look(
            start=last_known(
                "IF(continues, NULL, struct(fix_time AS start_time, external_id))"
            )
        )
        .rows.select("asset_id", "start.*", "fix_time", "continues", "leg_km")
    )
    return aggregate_by_key(
        moving_fixes,
        ["asset_id", "start_time", "external_id"],
        "max(fix_time) AS end_time",
        "count(*) AS fixes",
        "sum(IF(continues, leg_km, 0)) AS distance_km",
    ).select(
        "asset_id", "start_time", "end_time", "fixes", "external_id", "distance_km"
    )


def detect_stops(history: DataFrame, max_drift_km: float = 0.5) -> DataFrame:
    """Sessionize stationary fixes into stops. ``left_by`` is the next fix's time, or null if there is none.

    Parked vehicles report rarely, so time gaps do not end a stop, but a jump over ``max_drift_km`` does.
    A stop's position is the centroid of its fixes, and its driver is taken from the first fix.
    """
    fixes = history.select(
        "asset_id", "fix_time", "external_id", "latitude", "longitude", "is_moving"
    )
    same_location = distance_km("before.latitude", "before.longitude") <= max_drift_km
    stationary_fixes = (
        Timeline.of(fixes, "asset_id", "fix_time")
        .look(
            before=previous("struct(latitude, longitude, is_moving)"),
            next_time=following("fix_time"),
        )
        .where("is_moving = 0")
        .with_columns(continues=expr("before.is_moving = 0") & same_location)
        .look(start_time=last_known("IF(continues, NULL, fix_time)"))
    )
    return aggregate_by_key(
        stationary_fixes.rows,
        ["asset_id", "start_time"],
        "max(fix_time) AS end_time",
        "max_by(next_time, fix_time) AS left_by",
        "min_by(external_id, fix_time) AS external_id",
        "count(*) AS fixes",
        "avg(latitude) AS latitude",
        "avg(longitude) AS longitude",
    )


def detect_position_spikes(
    history: DataFrame, max_speed_kmh: float = 200.0, min_jump_km: float = 5.0
) -> DataFrame:
    """Find outlier fixes that are implausibly far from both neighbours while the neighbours are consistent.

    Short jumps are ignored, since normal GPS noise can imply high speeds between fixes close in time.
    """
    fixes = history.select("asset_id", "fix_time", "seq", "latitude", "longitude")
    fix_struct = "struct(latitude, longitude, unix_micros(fix_time) AS micros)"
    with_neighbours = (
        Timeline.of(fixes, "asset_id", "fix_time")
        .look(before=previous(fix_struct), after=following(fix_struct))
        .rows.where("before IS NOT NULL AND after IS NOT NULL")
        .withColumn("own", expr(fix_struct))
    )

    def distance_between(start: str, end: str) -> Column:
        return distance_km(
            f"{end}.latitude",
            f"{end}.longitude",
            f"{start}.latitude",
            f"{start}.longitude",
        )

    def is_jump(earlier: str, later: str) -> Column:
        hours = f"({later}.micros - {earlier}.micros) / {HOUR}"
        return distance_between(earlier, later) > expr(
            f"greatest({hours} * {max_speed_kmh}, {min_jump_km})"
        )

    spikes = with_neighbours.where(
        is_jump("before", "own") & is_jump("own", "after") & ~is_jump("before", "after")
    )
    return spikes.select(
        *fixes.columns, distance_between("before", "own").alias("off_by_km")
    )


def compute_daily_distance(history: DataFrame) -> DataFrame:
    """Sum odometer deltas in kilometres per asset and local day. Negative deltas count as zero."""
    readings = history.where("odometer > 0").select(
        "asset_id", "fix_time", "local_date", "odometer"
    )
    return aggregate_by_key(
        Timeline.of(readings, "asset_id", "fix_time")
        .look(before=previous("odometer"))
        .rows,
        ["asset_id", "local_date"],
        "count(*) AS readings",
        "sum(greatest(odometer - before, 0)) AS distance_km",
        "count_if(odometer < before) AS rollbacks",
        "max_by(odometer, fix_time) AS end_odometer",
    )


def enrich_fixes_with_activity(
    history: DataFrame,
    schedules: DataFrame,
    availability: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich each fix with its driver's shift and its unit's last known status as of the fix time.

    Vehicles with a shared key and a reset clock can produce many fixes with the same timestamp, causing
    skew that partitioning by time cannot split. Each distinct (key, time) pair is therefore looked up once.
    """
    status_records = filter_unit_records(availability).selectExpr(
        "serial_no", "polled_at AS fix_time", "payload_id", "pos", "status"
    )
    statuses = last_per_key(
        status_records, ["fix_time", "serial_no"], ["payload_id", "pos"]
    )
    join_keys = "serial_no", "external_id"
    fixes = materialize(history.select("asset_id", "fix_time", *join_keys))
    unit_times, driver_times = (
        fixes.select(key, "fix_time").dropna().distinct() for key in join_keys
    )
    unit_times = as_of_join(
        unit_times, statuses.drop("payload_id", "pos"), "serial_no", "fix_time"
    )
    on_shift = with_shifts(driver_times, schedules, "fix_time", rules).where(
        "shift_count > 0"
    )
    with_status = lookup_join(fixes, unit_times.dropna(), ["serial_no", "fix_time"])
    return lookup_join(with_status, on_shift, ["external_id", "fix_time"]).selectExpr(
        "asset_id",
        "fix_time",
        "external_id",
        "coalesce(shift_count, 0) AS shift_count",
        "vakt_location",
        "status",
        "IF(shift_count > 0 OR status = 'active', 1, 0) AS is_active",
    )


def build_hourly_snapshots(
    history: DataFrame,
    drivers: DataFrame,
    schedules: DataFrame,
    rules: Rules = DEFAULT_RULES,
    lookback_hours: int = 2,
) -> DataFrame:
    """Return each technician's latest in-region fix within ``lookback_hours`` as of every full hour."""
    fixes = (
        history.where(in_region(rules))
        .select("external_id", "asset_id", "fix_time", "seq", "latitude", "longitude")
        .withColumn("hour", period_start("fix_time", HOUR))
        .selectExpr("*", f"explode(sequence(0, {lookback_hours})) AS ahead")
        .withColumn(
            "at_time", expr(f"timestamp_micros(unix_micros(hour) + ahead * {HOUR})")
        )
        .where(
            f"unix_micros(at_time) - unix_micros(fix_time) BETWEEN 0 AND {lookback_hours * HOUR}"
        )
        .drop("hour", "ahead")
    )
    latest_fixes = last_per_key(fixes, ["at_time", "external_id"], ["fix_time", "seq"])
    technicians = drivers.where("is_montor = 1").select("external_id").distinct()
    snapshots = lookup_join(latest_fixes, technicians, "external_id", "inner").drop(
        "seq"
    )
    return (
        with_shifts(snapshots, schedules, "at_time", rules)
        .withColumn("visible", visible(rules))
        .selectExpr(
            *snapshots.columns, "visible", "IF(shift_count > 0, 1, 0) AS has_shift"
        )
    )


def find_stale_vehicles(
    vehicles: DataFrame,
    drivers: DataFrame,
    reports: DataFrame,
    contractor: DataFrame,
    run_time: datetime,
    max_age_micros: int = 2 * HOUR,
) -> DataFrame:
    """Find technicians' tracked vehicles with no recent position. Future timestamps are ignored."""
    now = epoch_micros(run_time)
    past_time = (
        f"IF(unix_micros(location_timestamp) <= {now}, location_timestamp, NULL)"
    )
    sighting_cols = ["asset_id", "location_timestamp"]
    sightings = (
        get_valid_reports(reports)
        .select(sighting_cols)
        .union(contractor.select(sighting_cols))
    )
    last_reported = aggregate_by_key(
        sightings, "asset_id", f"max({past_time}) AS last_reported"
    )
    technicians = drivers.where("is_montor = 1").select("driver_id")
    tracked_vehicles = vehicles.where(f"NOT unit_type <=> '{ROSTER_UNIT_TYPE}'").join(
        technicians, "driver_id"
    )
    return (
        lookup_join(tracked_vehicles, last_reported, "asset_id")
        .withColumn("last_seen", expr(f"greatest({past_time}, last_reported)"))
        .where(f"last_seen IS NULL OR unix_micros(last_seen) < {now - max_age_micros}")
        .selectExpr(
            "vehicle_id",
            "asset_id",
            "driver_id",
            "last_seen",
            f"({now} - unix_micros(last_seen)) DIV {MINUTE} AS silent_minutes",
        )
    )
