"""Expected results of the streaming queries, computed in a single pass over the full input."""

from itertools import pairwise

from tests.brute_force import feeds, fleet, layer, staff
from tests.brute_force.common import (
    HOUR,
    MINUTE,
    NOW,
    floor_time,
    group_rows,
    is_visible,
    select_columns,
)
from tests.brute_force.movement import fixes
from tests.brute_force.state import FleetState, driver_rank

TICKS = tuple(NOW - 12 * HOUR * offset for offset in range(6, -1, -1))


def stream_telematics_upserts(tables):
    return fleet.ingest_telematics(tables)


def stream_contractor_upserts(tables):
    state = FleetState(tables)
    for record in feeds.scan_contractor_json(tables):
        state.take_contractor(record, record["polled_at"])
    return state.vehicle_rows()


def stream_status_changes(tables):
    vehicles_by_serial = group_rows(FleetState(tables).vehicles, "serial_no")
    rows = []
    for record in feeds.unit_records(tables):
        for vehicle in vehicles_by_serial[record["serial_no"]]:
            old, new = vehicle["status"], record["status"]
            if old != new:
                rows.append(
                    {
                        **record,
                        **select_columns(
                            vehicle, "vehicle_id", old_status=old, new_status=new
                        ),
                    }
                )
                vehicle["status"] = new
    return rows


def _batches_in_poll_order(tables, state):
    feed_handlers = [
        (feeds.unit_records(tables), lambda record, _: state.take_availability(record)),
        (feeds.scan_contractor_json(tables), state.take_contractor),
        (feeds.reports_in_order(tables), state.take_report),
    ]
    events = [
        (record, handler) for records, handler in feed_handlers for record in records
    ]
    return sorted(events, key=lambda event: event[0]["polled_at"])


def state_after_all_feeds(tables):
    state = FleetState(tables)
    for record, handler in _batches_in_poll_order(tables, state):
        handler(record, record["polled_at"])
    return state


def stream_all_feeds(tables):
    return state_after_all_feeds(tables).vehicle_rows()


def stream_layer_edits(tables, ticks=TICKS):
    features = layer.flatten_features(tables)
    rows = []
    for tick in ticks:
        state = FleetState(tables)
        for report in feeds.reports_in_order(tables):
            if report["polled_at"] <= tick or tick == ticks[-1]:
                state.take_report(report, tick)
        edits, features = layer.edit_layer(
            features, layer.driver_map_points(state.onto(tables), tick)
        )
        rows += [{**edit, "tick": tick} for edit in edits]
    return rows


def confirmed_edits(tables, service, ticks=TICKS):
    """Return layer edits with their outcomes from a simulated service.

    ``service(tick_number, edit)`` returns whether the edit is accepted, its assigned id and the
    response delay in ticks.
    """
    rows, responses = [], []
    features = {
        feature["object_id"]: feature for feature in layer.flatten_features(tables)
    }

    def apply_responses(due):
        for _, row, accepted, assigned_id in (
            response for response in responses if response[0] == due
        ):
            row["outcome"] = "accepted" if accepted else "refused"
            if accepted and row["op"] == "add":
                row["object_id"] = assigned_id
            if accepted and row["op"] == "delete":
                del features[row["object_id"]]
            elif accepted:
                features[row["object_id"]] = row

    for tick_number, tick in enumerate(ticks, 1):
        state = FleetState(tables)
        for report in feeds.reports_in_order(tables):
            if report["polled_at"] <= tick or tick == ticks[-1]:
                state.take_report(report, tick)
        apply_responses(("before", tick_number))
        pending_asset_ids = {
            row["asset_id"] for row in rows if row["outcome"] == "pending"
        }
        points = layer.driver_map_points(state.onto(tables), tick)
        for edit in layer.edit_layer(list(features.values()), points)[0]:
            if edit["asset_id"] not in pending_asset_ids:
                rows.append({**edit, "tick": tick, "outcome": "pending"})
                accepted, assigned_id, delay = service(tick_number, edit)
                due = "before" if delay else "after", tick_number + delay
                responses.append((due, rows[-1], accepted, assigned_id))
        apply_responses(("after", tick_number))
    return rows


def stream_live_map(tables, ticks=TICKS):
    state = FleetState(tables)
    features = layer.flatten_features(tables)
    rows = []
    pending_events = _batches_in_poll_order(tables, state)[::-1]
    for tick in ticks:
        while pending_events and (
            pending_events[-1][0]["polled_at"] <= tick or tick == ticks[-1]
        ):
            record, handler = pending_events.pop()
            handler(record, record["polled_at"])
        if tick.hour == 0:
            enriched = staff.enrich_qualifications(state.onto(tables), driver_rank)
            for driver, values in zip(state.drivers, enriched):
                driver.update(values)
        edits, features = layer.edit_layer(
            features, layer.driver_map_points(state.onto(tables), tick)
        )
        rows += [{**edit, "tick": tick} for edit in edits]
    return rows


def stream_latest_positions(tables):
    latest_fixes = (
        max(asset_fixes, key=lambda fix: (fix["fix_time"], fix["seq"]))
        for asset_fixes in group_rows(fixes(tables), "asset_id").values()
    )
    return [{**fix, "visible": is_visible(fix)} for fix in latest_fixes]


def stream_position_windows(tables):
    windowed_fixes = [
        {**fix, "window_start": floor_time(fix["fix_time"], 15 * MINUTE)}
        for fix in layer.assign_grid_cells(fixes(tables))
        if abs(fix["polled_at"] - fix["fix_time"]) <= HOUR
    ]
    return [
        {
            **group[0],
            "reports": len(group),
            "assets": len({fix["asset_id"] for fix in group}),
            "moving_assets": len(
                {fix["asset_id"] for fix in group if fix["is_moving"]}
            ),
        }
        for group in group_rows(windowed_fixes, "window_start cell_y cell_x").values()
    ]


def stream_geofence_crossings(tables):
    latest_by_asset, rows = {}, []
    for fix in fixes(tables):
        prev_fix = latest_by_asset.get(fix["asset_id"])
        if prev_fix is None or fix["fix_time"] > prev_fix["fix_time"]:
            latest_by_asset[fix["asset_id"]] = fix
            if prev_fix and is_visible(prev_fix) != is_visible(fix):
                rows.append({**fix, "event": "enter" if is_visible(fix) else "exit"})
    return rows


def stream_silence_alerts(tables):
    reports = tables["telematics_reports"]
    max_polled_at = max((report["polled_at"] for report in reports), default=None)
    return [
        {
            "asset_id": asset_id,
            "last_heard": last_seen,
            "alert_at": last_seen + 2 * HOUR,
            "heard_again": next_seen,
        }
        for asset_id, asset_reports in group_rows(reports, "asset_id").items()
        if asset_id
        for last_seen, next_seen in pairwise(
            [*sorted({report["polled_at"] for report in asset_reports}), None]
        )
        if (next_seen or max_polled_at) - last_seen > 2 * HOUR
    ]


def stream_moving_while_inactive(tables):
    moving_by_serial = group_rows(
        (row for row in feeds.accepted(tables) if row["is_moving"]), "serial_no"
    )
    rows = []
    for record in feeds.unit_records(tables):
        candidates = (
            moving_by_serial[record["serial_no"]]
            if record["status"] == "inactive"
            else []
        )
        if matches := [
            row
            for row in candidates
            if abs(row["polled_at"] - record["polled_at"]) <= 10 * MINUTE
        ]:
            last_match = select_columns(
                matches[-1], "asset_id", last_seq=matches[-1]["seq"]
            )
            rows.append({**record, **last_match, "moving_reports": len(matches)})
    return rows
