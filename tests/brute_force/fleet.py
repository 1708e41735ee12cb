"""Reference implementations of fleet table ingestion and data quality checks."""

from collections import Counter

from tests.brute_force import feeds, layer, staff
from tests.brute_force.common import (
    NOW,
    coalesce,
    get,
    group_rows,
    select_columns,
    to_local_time,
)
from tests.brute_force.state import (
    VEHICLE_COLUMNS,
    FleetState,
    driver_rank,
    is_inserted,
)


def ingest_telematics(tables):
    return FleetState(tables).take_feeds(tables, "telematics").vehicle_rows()


def ingest_contractor(tables):
    return FleetState(tables).take_feeds(tables, "contractor").vehicle_rows()


def ingest_roster(tables):
    return FleetState(tables).take_feeds(tables, "roster").vehicle_rows()


def merge_drivers_telematics(tables):
    return FleetState(tables).take_feeds(tables, "telematics").driver_rows()


def merge_drivers_contractor(tables):
    return FleetState(tables).take_feeds(tables, "contractor").driver_rows()


def merge_drivers_roster(tables):
    return FleetState(tables).take_feeds(tables, "roster").driver_rows()


def refresh_availability(tables):
    refreshed_vehicles = FleetState(tables).take_feeds(tables, "availability").vehicles
    return [
        {**new, "changed": new["status"] != old["status"]}
        for old, new in zip(tables["vehicles"], refreshed_vehicles)
    ]


def update_position_by_serial(tables):
    latest_by_serial = {row["serial_no"]: row for row in feeds.unit_records(tables)}
    rows = []
    for vehicle in tables["vehicles"]:
        row = {**vehicle, "updated": False}
        if record := latest_by_serial.get(vehicle["serial_no"]):
            row.update(
                select_columns(
                    record, "status location_timestamp", last_updated=NOW, updated=True
                )
            )
            row.update(
                {
                    c: coalesce(record[c], 0)
                    for c in ("latitude", "longitude", "direction")
                }
            )
        rows.append(row)
    return rows


def rebuild_state_from_feeds(tables):
    state = FleetState({"drivers": [], "vehicles": []})
    state.take_feeds(tables, "roster", "contractor", "telematics", "availability")
    state.drivers = staff.enrich_qualifications(state.onto(tables), driver_rank)
    return layer.driver_map_points(state.onto(tables))


def assign_surrogate_ids(tables):
    entity_sources = {
        "driver": (feeds.flatten_telematics_vehicles(tables), "drivers", "external_id"),
        "vehicle": (feeds.accepted(tables), "vehicles", "asset_id"),
    }
    rows = []
    for entity, (reports, table, key_column) in entity_sources.items():
        existing_keys = {row[key_column] for row in tables[table]}
        rows += [
            {"entity": entity, "natural_key": key, "first_seq": group[0]["seq"]}
            for key, group in group_rows(reports, key_column).items()
            if key and key not in existing_keys
        ]
    return rows


def diff_state_versions(tables):
    previous_by_id = {row["vehicle_id"]: row for row in tables["vehicles"]}
    rows = []
    for row in ingest_telematics(tables):
        if is_inserted(row):
            rows.append({**row, "change": "inserted", "changed_columns": None})
        elif changed_columns := [
            c for c in VEHICLE_COLUMNS if row[c] != previous_by_id[row["vehicle_id"]][c]
        ]:
            rows.append(
                {
                    **row,
                    "change": "changed",
                    "changed_columns": ",".join(sorted(changed_columns)),
                }
            )
    return rows


def sync_state_database(tables):
    drivers = {row["driver_id"]: row for row in tables["drivers"]}
    return [
        drivers[row["driver_id"]] | row
        for row in tables["vehicles"]
        if row["driver_id"] in drivers
    ]


def vehicle_for_driver(tables):
    vehicles_by_driver = group_rows(tables["vehicles"], "driver_id")
    rows = []
    for driver in tables["drivers"]:
        vehicles = vehicles_by_driver[driver["driver_id"]]
        first_vehicle = min(
            vehicles, key=lambda vehicle: vehicle["vehicle_id"], default=None
        )
        vehicle_fields = {
            c: get(first_vehicle, c)
            for c in ("vehicle_id", "asset_id", "license_plate")
        }
        rows.append({**driver, **vehicle_fields, "vehicle_count": len(vehicles)})
    return rows


def dormant_drivers(tables):
    unexpired_shifts = [
        s
        for s in tables["schedules"]
        if s["end_time"] and s["end_time"] >= to_local_time(NOW)
    ]
    active_keys = {
        row["external_id"] for row in feeds.flatten_telematics_vehicles(tables)
    }
    active_keys |= {
        row["external_id"]
        for row in feeds.scan_contractor_json(tables)
        if row["skilled"]
    }
    active_keys |= {
        row["phone"]
        for row in feeds.scan_roster_csv(tables)
        if row["reject_reason"] != "no_phone"
    }
    active_keys |= {
        shift["external_id"] for shift in unexpired_shifts if shift["is_deleted"] == 0
    }
    matched_ids = {row["driver_id"] for row in staff.match_employee_driver(tables)}
    ids_with_point = {row["driver_id"] for row in layer.driver_map_points(tables)}
    return [
        {**driver, "has_point": driver["driver_id"] in ids_with_point}
        for driver in tables["drivers"]
        if driver["external_id"] not in active_keys - {None}
        and driver["driver_id"] not in matched_ids
    ]


def unknown_tracking_units(tables):
    known_serials = {vehicle["serial_no"] for vehicle in tables["vehicles"]}
    asset_by_serial = {
        (row["serial_no"] or "").upper(): row["asset_id"]
        for row in feeds.accepted(tables)
    }
    return [
        {
            "serial_no": serial,
            "records": len(records),
            "last_heard": max(row["polled_at"] for row in records),
            "reported_asset": asset_by_serial.get(serial.upper()),
        }
        for serial, records in group_rows(
            feeds.unit_records(tables), "serial_no"
        ).items()
        if serial not in known_serials
    ]


def state_integrity_audit(tables):
    findings = []
    for entity, table, id_column, key in (
        ("driver", "drivers", "driver_id", "external_id"),
        ("vehicle", "vehicles", "vehicle_id", "asset_id"),
        ("feature", "layer_features", "object_id", "attributes.asset_id"),
    ):
        key_counts = Counter(get(row, key) for row in tables[table])
        for row in tables[table]:
            if not get(row, key):
                findings.append((entity, row[id_column], "missing_key", None))
            elif key_counts[get(row, key)] > 1:
                findings.append(
                    (entity, row[id_column], "repeated_key", key_counts[get(row, key)])
                )
    serial_counts = Counter(
        row["serial_no"] for row in tables["vehicles"] if row["serial_no"]
    )
    valid_driver_ids = {None} | {row["driver_id"] for row in tables["drivers"]}
    for row in tables["vehicles"]:
        if serial_counts[row["serial_no"]] > 1:
            findings.append(
                (
                    "vehicle",
                    row["vehicle_id"],
                    "repeated_serial",
                    serial_counts[row["serial_no"]],
                )
            )
        if row["driver_id"] not in valid_driver_ids:
            findings.append(("vehicle", row["vehicle_id"], "unknown_driver", None))
        if not row["latitude"] or not row["longitude"]:
            findings.append(("vehicle", row["vehicle_id"], "no_position", None))
    return [
        dict(zip(("entity", "row_id", "finding", "sharing_rows"), row))
        for row in findings
    ]


def repair_state_tables(tables):
    def find_canonical_row(row, rows, key, rank):
        return (
            min((other for other in rows if other[key] == row[key]), key=rank)
            if row[key]
            else row
        )

    def recency_rank(row):
        return (
            row["last_updated"] is None,
            NOW - (row["last_updated"] or NOW),
            row["vehicle_id"],
        )

    id_map, rows = {}, []
    for driver in tables["drivers"]:
        row_id = driver["driver_id"]
        id_map[row_id] = find_canonical_row(
            driver, tables["drivers"], "external_id", driver_rank
        )["driver_id"]
        rows.append(
            (
                "driver",
                row_id,
                id_map[row_id],
                None,
                "kept" if id_map[row_id] == row_id else "merged",
            )
        )
    for vehicle in tables["vehicles"]:
        row_id = vehicle["vehicle_id"]
        driver_id = id_map.get(vehicle["driver_id"])
        kept_id = find_canonical_row(
            vehicle, tables["vehicles"], "asset_id", recency_rank
        )["vehicle_id"]
        action = (
            "kept"
            if driver_id == vehicle["driver_id"]
            else "unlinked" if driver_id is None else "relinked"
        )
        rows.append(
            (
                "vehicle",
                row_id,
                kept_id,
                *((driver_id, action) if kept_id == row_id else (None, "merged")),
            )
        )
    return [
        dict(zip(("entity", "row_id", "kept_id", "driver_id", "action"), row))
        for row in rows
    ]


def expire_state_versions(tables):
    state, rows = FleetState(tables), []
    for version in (1, 2, 3, 4):
        for report in feeds.reports_in_order(tables):
            if version == min(
                max((report["polled_at"].date() - NOW.date()).days + 4, 1), 4
            ):
                state.take_report(report)
        rows += [
            {**row, "version": version} for row in state.vehicle_rows() if version != 2
        ]
    return rows
