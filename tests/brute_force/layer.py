"""Reference implementations of map points and layer edits, computed per driver and per feature."""

import math
from datetime import timedelta
from statistics import fmean

from tests.brute_force.common import (
    EPOCH,
    MINUTE,
    NOW,
    coalesce,
    get,
    group_rows,
    haversine,
    is_visible,
    leads,
    to_epoch_millis,
    nulls_first_key,
    select_columns,
    works_alone,
)
from tests.brute_force.shifts import ShiftSchedule
from tests.brute_force.state import FleetState, vehicle_rank

ADD_ATTRIBUTES = """
    asset_id name access_group phone direction last_updated external_id is_active has_shift
    vakt_location x y wkid
"""
TEXT_ATTRIBUTES = """
    name access_group phone email job_position external_id courses base_location vakt_location color
    make model license_plate company
"""
FEATURE_ATTRIBUTES = f"{ADD_ATTRIBUTES} {TEXT_ATTRIBUTES} id visible is_montor is_safety_leader can_work_alone is_learner"


def _sort_latest_first(rows):
    ranked_rows = sorted(rows, key=vehicle_rank)
    return sorted(
        ranked_rows, key=lambda row: nulls_first_key(row["last_updated"]), reverse=True
    )


def _in_region(vehicle):
    return vehicle["longitude"] and vehicle["latitude"] and vehicle["latitude"] > 61


def driver_map_points(tables, now=NOW):
    vehicles_by_driver = group_rows(filter(_in_region, tables["vehicles"]), "driver_id")
    schedule, points = ShiftSchedule(tables), []
    for driver in tables["drivers"]:
        if driver["is_montor"] == 1 and vehicles_by_driver[driver["driver_id"]]:
            point = (
                driver | _sort_latest_first(vehicles_by_driver[driver["driver_id"]])[0]
            )
            point.update(schedule.at(driver["external_id"], now))
            points.append(
                {
                    **point,
                    "is_active": int(point["has_shift"] or point["status"] == "active"),
                }
            )
    return _sort_latest_first(points)


def _index_points_by_asset(points):
    return {
        point["asset_id"]: point
        for point in points
        if point["external_id"] and point["asset_id"]
    }


def flatten_features(tables):
    return [
        {
            **{
                name: get(feature["attributes"], name)
                for name in FEATURE_ATTRIBUTES.split()
            },
            "object_id": feature["object_id"],
            "x": get(feature, "geometry.x"),
            "y": get(feature, "geometry.y"),
        }
        for feature in tables["layer_features"]
    ]


def _point_to_feature(point):
    attributes = {
        **point,
        "id": None,
        "access_group": point["access_group_name"],
        "phone": (point["phone_number"] or "")[-8:],
        "last_updated": point["last_updated"]
        and to_epoch_millis(point["last_updated"]),
        "visible": is_visible(point),
        "is_safety_leader": int(leads(point["access_group_short"])),
        "can_work_alone": int(works_alone(point["access_group_short"])),
        "is_learner": 0,
        "x": point["longitude"],
        "y": point["latitude"],
        "wkid": 4326,
    }
    return select_columns(attributes, FEATURE_ATTRIBUTES)


def _is_outdated(feature, point):
    if feature["last_updated"] is None or point["last_updated"] is None:
        return False
    feature_updated_at = EPOCH + timedelta(milliseconds=feature["last_updated"])
    flags = "is_active has_shift"
    is_stale = point["last_updated"] - feature_updated_at > MINUTE
    return (
        is_stale
        or select_columns(feature, flags) != select_columns(point, flags)
        or feature["visible"] == 0
    )


def edit_layer(features, points):
    """Return the layer edits and the features that result from applying them."""
    points_by_asset = _index_points_by_asset(points)
    null_attributes = dict.fromkeys(FEATURE_ATTRIBUTES.split())
    edits, result_features = [], []
    for feature in features:
        point = points_by_asset.get(feature["asset_id"])
        if point and _is_outdated(feature, point):
            ids = select_columns(
                feature, "object_id", id=coalesce(feature["id"], feature["object_id"])
            )
            edits.append({**_point_to_feature(point), **ids, "op": "update"})
            result_features.append({**edits[-1], "action": "updated"})
        elif point or feature["company"] == "partner":
            result_features.append({**feature, "action": "kept"})
        else:
            edits.append(
                null_attributes
                | select_columns(feature, "object_id asset_id", op="delete")
            )
    for asset in points_by_asset.keys() - {feature["asset_id"] for feature in features}:
        if points_by_asset[asset]["last_updated"]:
            add_edit = select_columns(
                _point_to_feature(points_by_asset[asset]),
                ADD_ATTRIBUTES,
                visible=1,
                object_id=None,
                op="add",
            )
            edits.append(null_attributes | add_edit)
            result_features.append({**edits[-1], "action": "added"})
    return edits, result_features


def reconcile_layer(tables):
    return edit_layer(flatten_features(tables), driver_map_points(tables))[0]


def sync_telematics_to_map(tables):
    return reconcile_layer(
        FleetState(tables).take_feeds(tables, "telematics").onto(tables)
    )


def run_minute_cycle(tables):
    state = FleetState(tables).take_feeds(
        tables, "availability", "contractor", "telematics"
    )
    return reconcile_layer(state.onto(tables))


def project_feature_updates(tables):
    return [edit for edit in reconcile_layer(tables) if edit["op"] == "update"]


def project_feature_adds(tables):
    return [edit for edit in reconcile_layer(tables) if edit["op"] == "add"]


def publish_layer_edits(tables):
    return [
        {
            **edit,
            "send_order": ["add", "delete", "update"].index(edit["op"]) + 1,
            "asset_id": None if edit["op"] == "delete" else edit["asset_id"],
        }
        for edit in reconcile_layer(tables)
    ]


def publish_minute_cycle(tables):
    state = FleetState(tables).take_feeds(
        tables, "availability", "contractor", "telematics"
    )
    return publish_layer_edits(state.onto(tables))


def apply_layer_edits(tables):
    _, result_features = edit_layer(flatten_features(tables), driver_map_points(tables))
    return [
        {**feature, "stored_id": feature["object_id"]} for feature in result_features
    ]


def layer_attribute_drift(tables):
    points_by_asset = _index_points_by_asset(driver_map_points(tables))
    rows = []
    for feature in flatten_features(tables):
        point = points_by_asset.get(feature["asset_id"])
        if point and not _is_outdated(feature, point):
            expected = _point_to_feature(point)
            rows += [
                {
                    **feature,
                    "attribute": name,
                    "layer_value": feature[name],
                    "fresh_value": expected[name],
                }
                for name in TEXT_ATTRIBUTES.split()
                if feature[name] != expected[name]
            ]
    return rows


def map_exclusion_reasons(tables):
    points = driver_map_points(tables)
    points_by_driver = {point["driver_id"]: point for point in points}
    points_by_asset = _index_points_by_asset(points)
    assigned_driver_ids = {vehicle["driver_id"] for vehicle in tables["vehicles"]}

    def get_reason(driver, point):
        if driver["is_montor"] != 1:
            return "not_technician"
        if not point:
            return (
                "out_of_region"
                if driver["driver_id"] in assigned_driver_ids
                else "no_vehicle"
            )
        if not point["external_id"] or not point["asset_id"]:
            return "missing_key"
        if points_by_asset[point["asset_id"]] is not point:
            return "shared_asset"
        if not point["last_updated"]:
            return "no_time"
        return "shown" if is_visible(point) else "hidden"

    driver_points = (
        (driver, points_by_driver.get(driver["driver_id"]))
        for driver in tables["drivers"]
    )
    return [
        select_columns(
            driver,
            "driver_id",
            vehicle_id=get(point, "vehicle_id"),
            reason=get_reason(driver, point),
        )
        for driver, point in driver_points
    ]


def summarize_edit_results(tables):
    return [
        {
            "call_id": call_id,
            "sent_at": min(row["sent_at"] for row in results),
            "sent": len(results),
            "succeeded": sum(row["success"] is True for row in results),
            "failed": sum(not row["success"] for row in results),
        }
        for call_id, results in group_rows(tables["edit_results"], "call_id").items()
    ]


def report_edit_failures(tables):
    return [
        {
            **row,
            "detail_pos": pos,
            "detail": detail,
            "code": get(row, "error.code"),
            "description": get(row, "error.description"),
        }
        for row in tables["edit_results"]
        if not row["success"]
        for pos, detail in list(enumerate(get(row, "error.details") or []))
        or [(-1, None)]
    ]


def failed_edit_backlog(tables):
    features = {row["object_id"]: row for row in flatten_features(tables)}
    rows = []
    sorted_results = sorted(tables["edit_results"], key=lambda row: row["call_id"])
    for object_id, results in group_rows(sorted_results, "object_id").items():
        consecutive_failures = []
        for row in results:
            consecutive_failures = (
                [] if row["success"] else [*consecutive_failures, row]
            )
        if consecutive_failures:
            rows.append(
                {
                    "object_id": object_id,
                    "failures": len(consecutive_failures),
                    "failing_since": consecutive_failures[0]["sent_at"],
                    "last_call_id": consecutive_failures[-1]["call_id"],
                    "last_code": get(consecutive_failures[-1], "error.code"),
                    "in_layer": object_id in features,
                    "asset_id": get(features.get(object_id), "asset_id"),
                }
            )
    return rows


def edit_failure_spells(tables):
    open_intervals, rows = {}, []
    for row in sorted(tables["edit_results"], key=lambda row: row["call_id"]):
        key, sent_at = row["object_id"], row["sent_at"]
        if not row["success"]:
            if key not in open_intervals:
                start = {
                    "object_id": key,
                    "first_call_id": row["call_id"],
                    "failing_since": sent_at,
                }
                open_intervals[key] = dict(
                    start,
                    failures=0,
                    unanswered=0,
                    recovered_at=None,
                    stale_seconds=None,
                )
                rows.append(open_intervals[key])
            open_intervals[key]["failures"] += 1
            open_intervals[key]["unanswered"] += row["success"] is None
            open_intervals[key]["last_code"] = get(row, "error.code")
        elif interval := open_intervals.pop(key, None):
            duration_seconds = (sent_at - interval["failing_since"]) // timedelta(
                seconds=1
            )
            interval.update(
                recovered_at=sent_at, stale_seconds=max(duration_seconds, 0)
            )
    return rows


def nearest_safety_leader(tables):
    points, rows = driver_map_points(tables), []
    leaders = [
        point
        for point in points
        if point["is_active"] and leads(point["access_group_short"])
    ]
    for point in points:
        if not works_alone(point["access_group_short"]):
            distances = (
                (haversine(point, leader), leader["driver_id"]) for leader in leaders
            )
            km, leader_id = min(
                (pair for pair in distances if pair[0] <= 25), default=(None, None)
            )
            rows.append(
                select_columns(point, "driver_id", leader_id=leader_id, distance_km=km)
            )
    return rows


def assign_grid_cells(rows, cells_per_lat_degree=8, cells_per_lon_degree=4):
    return [
        {
            **row,
            "cell_y": math.floor(row["latitude"] * cells_per_lat_degree),
            "cell_x": math.floor(row["longitude"] * cells_per_lon_degree),
        }
        for row in rows
    ]


def mean_position(rows):
    return {
        name: fmean(row[name] for row in rows) for name in ("latitude", "longitude")
    }


def technician_density_grid(tables):
    return [
        select_columns(
            points[0],
            "cell_y cell_x",
            technicians=len(points),
            active=sum(point["is_active"] for point in points),
            on_shift=sum(point["has_shift"] for point in points),
            active_leaders=sum(
                p["is_active"] and leads(p["access_group_short"]) for p in points
            ),
            **mean_position(points),
        )
        for points in group_rows(
            assign_grid_cells(driver_map_points(tables)), "cell_y cell_x"
        ).values()
    ]
