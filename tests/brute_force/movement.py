"""Reference implementations that process each vehicle's and tracking unit's history sequentially."""

from datetime import timedelta
from itertools import accumulate, groupby, pairwise, product

from tests.brute_force import feeds
from tests.brute_force.common import (
    HOUR,
    MINUTE,
    NOW,
    components,
    floor_time,
    get,
    group_rows,
    haversine,
    is_visible,
    select_columns,
    to_local_time,
    works_alone,
)
from tests.brute_force.layer import assign_grid_cells, mean_position
from tests.brute_force.shifts import ShiftSchedule


def fixes(tables):
    return [
        {**row, "fix_time": row["location_timestamp"]}
        for row in feeds.accepted(tables)
        if row["location_timestamp"]
        and 0 < abs(row["latitude"]) <= 90
        and 0 < abs(row["longitude"]) <= 180
    ]


def position_history(tables):
    deduplicated = [
        group[-1] for group in group_rows(fixes(tables), "asset_id fix_time").values()
    ]
    deduplicated.sort(key=lambda fix: fix["fix_time"])
    return [
        {**fix, "local_date": to_local_time(fix["fix_time"]).date()}
        for fix in deduplicated
    ]


def late_report_audit(tables):
    timestamped_reports = [
        row for row in feeds.accepted(tables) if row["location_timestamp"]
    ]
    rows = []
    for asset, reports in group_rows(timestamped_reports, "asset_id").items():
        event_times = [row["location_timestamp"] for row in reports]
        lags = [
            running_max - time
            for running_max, time in zip(accumulate(event_times, max), event_times)
        ]
        rows.append(
            {
                "asset_id": asset,
                "reports": len(event_times),
                "late_reports": sum(map(bool, lags)),
                "max_behind_seconds": max(lags).total_seconds(),
                "newest_time": max(event_times),
                "last_time": event_times[-1],
                "ends_stale": event_times[-1] < max(event_times),
            }
        )
    return rows


def _consecutive_runs(rows, value):
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[value])]
    end_times = [run[0]["polled_at"] for run in runs[1:]] + [None]
    return zip(runs, end_times)


def driver_assignment_history(tables):
    return [
        select_columns(
            run[0],
            "asset_id external_id",
            first_seq=run[0]["seq"],
            valid_from=run[0]["polled_at"],
            valid_to=end,
            reports=len(run),
        )
        for reports in group_rows(feeds.accepted(tables), "asset_id").values()
        for run, end in _consecutive_runs(reports, "external_id")
    ]


def availability_intervals(tables):
    return [
        select_columns(
            run[0],
            "serial_no status",
            run_no=run_no,
            from_time=run[0]["polled_at"],
            to_time=end,
            seconds=end and (end - run[0]["polled_at"]) // timedelta(seconds=1),
            records=len(run),
        )
        for records in group_rows(feeds.unit_records(tables), "serial_no").values()
        for run_no, (run, end) in enumerate(_consecutive_runs(records, "status"), 1)
    ]


def vehicle_trips(tables):
    trips = []
    for asset_fixes in group_rows(position_history(tables), "asset_id").values():
        for prev_fix, fix in pairwise([None, *asset_fixes]):
            if not fix["is_moving"]:
                continue
            if (
                prev_fix
                and prev_fix["is_moving"]
                and fix["fix_time"] - prev_fix["fix_time"] <= 10 * MINUTE
            ):
                trips[-1].append(fix)
            else:
                trips.append([fix])
    return [
        select_columns(
            trip[0],
            "asset_id external_id",
            start_time=trip[0]["fix_time"],
            end_time=trip[-1]["fix_time"],
            fixes=len(trip),
            distance_km=sum(haversine(a, b) for a, b in pairwise(trip)),
        )
        for trip in trips
    ]


def vehicle_stops(tables):
    stops = []
    for asset_fixes in group_rows(position_history(tables), "asset_id").values():
        for prev_fix, fix, next_fix in zip(
            [None, *asset_fixes], asset_fixes, [*asset_fixes[1:], None]
        ):
            if fix["is_moving"]:
                continue
            if not prev_fix or prev_fix["is_moving"] or haversine(prev_fix, fix) > 0.5:
                stops.append([])
            stops[-1].append({**fix, "left_by": get(next_fix, "fix_time")})
    return [
        select_columns(
            stop[-1],
            "asset_id left_by",
            external_id=stop[0]["external_id"],
            start_time=stop[0]["fix_time"],
            end_time=stop[-1]["fix_time"],
            fixes=len(stop),
            **mean_position(stop),
        )
        for stop in stops
    ]


def lone_work_audit(tables):
    return time_alone(vehicle_stops(tables), tables["drivers"])


def time_alone(stops, drivers):
    driver_lookup = {
        row["external_id"]: row
        for row in sorted(drivers, key=lambda row: -row["driver_id"])
    }
    driver_stops = [
        driver_lookup[stop["external_id"]] | stop
        for stop in stops
        if stop["end_time"] > stop["start_time"]
        and stop["external_id"] in driver_lookup.keys() - {None}
    ]
    qualified_stops = [
        stop for stop in driver_stops if works_alone(stop["access_group_short"])
    ]
    rows = []
    for stop in driver_stops:
        if stop["is_montor"] == 1 and not works_alone(stop["access_group_short"]):
            nearby_intervals = [
                (s["start_time"], s["end_time"])
                for s in qualified_stops
                if haversine(stop, s) <= 0.5
            ]
            covered_until, gaps = stop["start_time"], [timedelta()]
            for start, end in [
                *sorted(nearby_intervals),
                (stop["end_time"], stop["end_time"]),
            ]:
                gaps.append(
                    max(min(start, stop["end_time"]) - covered_until, timedelta())
                )
                covered_until = max(covered_until, end)
            total, longest = (
                gap // timedelta(seconds=1)
                for gap in (sum(gaps, timedelta()), max(gaps))
            )
            rows.append(
                {**stop, "alone_seconds": total, "longest_alone_seconds": longest}
            )
    return rows


def position_spikes(tables):
    def is_implausible_move(a, b):
        return haversine(a, b) > max(5, 200 * ((b["fix_time"] - a["fix_time"]) / HOUR))

    return [
        {**fix, "off_by_km": haversine(prev_fix, fix)}
        for asset_fixes in group_rows(position_history(tables), "asset_id").values()
        for prev_fix, fix, next_fix in zip(
            asset_fixes, asset_fixes[1:], asset_fixes[2:]
        )
        if is_implausible_move(prev_fix, fix)
        and is_implausible_move(fix, next_fix)
        and not is_implausible_move(prev_fix, next_fix)
    ]


def daily_vehicle_distance(tables):
    last_odometer, readings = {}, []
    for fix in position_history(tables):
        if fix["odometer"] and fix["odometer"] > 0:
            readings.append(
                {
                    **fix,
                    "step": fix["odometer"]
                    - last_odometer.get(fix["asset_id"], fix["odometer"]),
                }
            )
            last_odometer[fix["asset_id"]] = fix["odometer"]
    return [
        select_columns(
            daily_readings[0],
            "asset_id local_date",
            readings=len(daily_readings),
            distance_km=sum(row["step"] for row in daily_readings if row["step"] > 0),
            rollbacks=sum(row["step"] < 0 for row in daily_readings),
            end_odometer=daily_readings[-1]["odometer"],
        )
        for daily_readings in group_rows(readings, "asset_id local_date").values()
    ]


def work_site_clusters(tables):
    stationary = assign_grid_cells(
        [fix for fix in position_history(tables) if not fix["is_moving"]], 512, 256
    )
    dense_cells = {
        cell: group
        for cell, group in group_rows(stationary, "cell_y cell_x").items()
        if len(group) >= 3
    }
    offsets = list(product((-1, 0, 1), repeat=2))
    rows = []
    for cells in components(
        dense_cells, lambda cell: [(cell[0] + dy, cell[1] + dx) for dy, dx in offsets]
    ):
        site_fixes = [fix for cell in cells for fix in dense_cells[cell]]
        row = dict(
            zip(("site_y", "site_x"), min(cells)),
            cells=len(cells),
            fixes=len(site_fixes),
        )
        rows.append(
            {
                **row,
                "assets": len({fix["asset_id"] for fix in site_fixes}),
                **mean_position(site_fixes),
            }
        )
    return rows


def positions_with_activity(tables):
    schedule, rows = ShiftSchedule(tables), []
    records_by_serial = group_rows(
        sorted(feeds.unit_records(tables), key=lambda row: row["polled_at"]),
        "serial_no",
    )
    for fix in position_history(tables):
        prior_records = [
            row
            for row in records_by_serial[fix["serial_no"]]
            if row["polled_at"] <= fix["fix_time"]
        ]
        row = fix | schedule.at(fix["external_id"], fix["fix_time"])
        row["status"] = prior_records[-1]["status"] if prior_records else None
        rows.append(
            {**row, "is_active": int(row["has_shift"] or row["status"] == "active")}
        )
    return rows


def hourly_map_replay(tables):
    technician_ids = {
        row["external_id"] for row in tables["drivers"] if row["is_montor"] == 1
    } - {None}
    latest_fixes = {}
    for fix in sorted(
        position_history(tables), key=lambda fix: (fix["fix_time"], fix["seq"])
    ):
        if fix["latitude"] > 61 and fix["external_id"] in technician_ids:
            for offset in range(4):
                hour = floor_time(fix["fix_time"], HOUR) + offset * HOUR
                if hour - 2 * HOUR <= fix["fix_time"] <= hour:
                    latest_fixes[fix["external_id"], hour] = fix
    schedule = ShiftSchedule(tables)
    return [
        {
            **fix,
            **schedule.at(external_id, hour),
            "at_time": hour,
            "visible": is_visible(fix),
        }
        for (external_id, hour), fix in latest_fixes.items()
    ]


def silent_vehicles(tables):
    technician_ids = {
        row["driver_id"] for row in tables["drivers"] if row["is_montor"] == 1
    }
    reports = feeds.accepted(tables) + feeds.scan_contractor_json(tables)
    reports_by_asset = group_rows(
        (row for row in reports if row["asset_id"]), "asset_id"
    )
    rows = []
    for vehicle in tables["vehicles"]:
        if (
            vehicle["driver_id"] in technician_ids
            and vehicle["unit_type"] != "CsvImport"
        ):
            event_times = [
                get(row, "location_timestamp")
                for row in [vehicle, *reports_by_asset[vehicle["asset_id"]]]
            ]
            last_seen = max(
                (time for time in event_times if time and time <= NOW), default=None
            )
            if last_seen is None or NOW - last_seen > 2 * HOUR:
                minutes = last_seen and (NOW - last_seen) // MINUTE
                rows.append(
                    {**vehicle, "last_seen": last_seen, "silent_minutes": minutes}
                )
    return rows


def contractor_login_sessions(tables):
    session_columns = "asset_id external_id logged_in_since"
    return [
        select_columns(
            records[0],
            session_columns,
            first_seen=min(row["polled_at"] for row in records),
            last_seen=max(row["polled_at"] for row in records),
            sightings=len({row["payload_id"] for row in records}),
            active_sightings=len(
                {row["payload_id"] for row in records if row["status"] == "active"}
            ),
            skilled=any(row["skilled"] for row in records),
        )
        for key, records in group_rows(
            feeds.scan_contractor_json(tables), session_columns
        ).items()
        if None not in key
    ]
