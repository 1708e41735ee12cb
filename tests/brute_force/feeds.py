"""Reference feed parsing with Python's standard JSON, XML and CSV parsers."""

import csv
import io
import json
from collections import Counter
from hashlib import sha256
from xml.etree import ElementTree

from tests.brute_force.common import (
    HOUR,
    MINUTE,
    coalesce,
    floor_time,
    get,
    group_rows,
    select_columns,
    parse_number,
    parse_timestamp,
)


def reports_in_order(tables):
    by_seq = {report["seq"]: report for report in tables["telematics_reports"]}
    return [by_seq[seq] for seq in sorted(by_seq)]


def flatten(report):
    raw_timestamp = get(report, "location.timestamp")
    reason = None
    if not report["asset_id"]:
        reason = "no_asset"
    elif report["location"] is None:
        reason = "no_location"
    elif raw_timestamp is not None and parse_timestamp(raw_timestamp) is None:
        reason = "bad_time"
    odometer_metres = get(report, "odometer.value")
    return select_columns(
        report,
        "seq polled_at asset_id vin color fuel_type fuel_consumption",
        external_id=get(report, "driver.external_id") or None,
        serial_no=get(report, "unit.serial_number"),
        license_plate=get(report, "license_plate.number"),
        make=get(report, "manufacturer.name"),
        model=get(report, "model.name"),
        unit_type=get(report, "unit.type"),
        latitude=coalesce(get(report, "location.latitude"), 0.0),
        longitude=coalesce(get(report, "location.longitude"), 0.0),
        direction=get(report, "location.course"),
        accuracy=coalesce(get(report, "location.accuracy"), 0.0),
        is_moving=int(bool(get(report, "location.in_movement"))),
        signal_source=get(report, "location.signal_source"),
        odometer=None if odometer_metres is None else odometer_metres / 1000,
        location_timestamp=parse_timestamp(raw_timestamp),
        reject_reason=reason,
    )


def flatten_telematics_vehicles(tables):
    return [flatten(report) for report in reports_in_order(tables)]


def accepted(tables):
    return [
        row for row in flatten_telematics_vehicles(tables) if not row["reject_reason"]
    ]


def _parse_json_array(body):
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, list) else None


def _parse_contractor_record(item):
    position = get(item, "LastPosition") or {}
    person = get(item, "LoggedInPerson") or {}
    record = {
        "asset_id": str(item["Id"]) if get(item, "Id") else None,
        "external_id": str(person["Id"]) if person.get("Id") else None,
        "license_plate": get(item, "RegNumber") or "",
        "make": get(item, "Name") or "",
        "name": person.get("Name") or "",
        "phone_number": person.get("Phone") or "",
        "status": "active" if get(item, "Status.Id") == 1 else "inactive",
        "latitude": position.get("Latitude"),
        "longitude": position.get("Longitude"),
        "speed": position.get("SpeedKmh", 0),
        "direction": position.get("Bearing", 0),
        "location_timestamp": parse_timestamp(position.get("TimestampUtc")),
        "logged_in_since": parse_timestamp(person.get("VehicleLoggedInSinceUtc")),
        "skilled": "Energimontør" in (person.get("Properties") or []),
        "reject_reason": None,
    }
    if record["skilled"]:
        reject_checks = {
            "no_person_id": record["external_id"] is None,
            "no_asset": record["asset_id"] is None,
            "null_status": "Status" in item and item["Status"] is None,
            "bad_time": position.get("TimestampUtc") is not None
            and not record["location_timestamp"],
        }
        record["reject_reason"] = next(
            (reason for reason, failed in reject_checks.items() if failed), None
        )
    return record


def _sort_payloads(payloads, id_column="payload_id"):
    return sorted(payloads, key=lambda payload: payload[id_column])


def scan_contractor_json(tables):
    return [
        select_columns(
            payload, "payload_id polled_at", pos=pos, **_parse_contractor_record(item)
        )
        for payload in _sort_payloads(tables["contractor_payloads"])
        for pos, item in enumerate(_parse_json_array(payload["body"]) or [])
    ]


def _parse_xml_positions(body):
    try:
        root = ElementTree.fromstring(body)
    except (TypeError, ElementTree.ParseError):
        return None
    return root.findall("Position") if root.tag == "Positions" else None


def scan_availability_xml(tables):
    def get_child_text(element, tag):
        return (element.findtext(tag) or "").strip() or None

    return [
        select_columns(
            payload,
            "payload_id polled_at",
            pos=pos,
            serial_no=get_child_text(unit, "SerialNo"),
            status=(
                "active"
                if get_child_text(unit, "DriverAvailable") in ("1", "true")
                else "inactive"
            ),
            latitude=parse_number(get_child_text(unit, "Latitude")),
            longitude=parse_number(get_child_text(unit, "Longitude")),
            direction=parse_number(get_child_text(unit, "Direction")),
            location_timestamp=parse_timestamp(get_child_text(unit, "Timestamp")),
        )
        for payload in _sort_payloads(tables["availability_payloads"])
        for pos, unit in enumerate(_parse_xml_positions(payload["body"]) or [])
    ]


def unit_records(tables):
    return [row for row in scan_availability_xml(tables) if row["serial_no"]]


def _parse_csv_rows(content):
    text = io.StringIO((content or b"").decode("latin-1"), newline="")
    header, *lines = list(csv.reader(text, delimiter=";")) or [[]]
    if "Telefon" not in header:
        return None
    return [
        {name: value or None for name, value in zip(header, line)}
        for line in lines
        if line
    ]


def scan_roster_csv(tables):
    rows = []
    for file in _sort_payloads(tables["roster_files"], "file_id"):
        for pos, line in enumerate(_parse_csv_rows(file["content"]) or []):
            reason = None
            if not (line.get("Telefon") or "").strip(" "):
                reason = "no_phone"
            elif any(
                line.get(name) and parse_number(line[name]) is None
                for name in ("Nord", "Øst")
            ):
                reason = "bad_coordinate"
            rows.append(
                {
                    "file_id": file["file_id"],
                    "pos": pos,
                    "phone": line.get("Telefon"),
                    "name": line.get("Montør"),
                    "company": line.get("Selskap"),
                    "latitude": parse_number(line.get("Nord")),
                    "longitude": parse_number(line.get("Øst")),
                    "reject_reason": reason,
                }
            )
    return rows


def quarantine_bad_rows(tables):
    candidates = [
        ("telematics", row["seq"], 0, row["reject_reason"])
        for row in flatten_telematics_vehicles(tables)
    ]
    drivers_by_external_id = group_rows(tables["drivers"], "external_id")
    for row in scan_contractor_json(tables):
        companies = [
            driver["company"] for driver in drivers_by_external_id[row["external_id"]]
        ]
        is_foreign_driver = (
            row["skilled"] and companies and "contractor" not in companies
        )
        reason = row["reject_reason"] or (
            "foreign_driver" if is_foreign_driver else None
        )
        candidates.append(("contractor", row["payload_id"], row["pos"], reason))
    for row in scan_availability_xml(tables):
        reason = None if row["serial_no"] else "no_serial"
        candidates.append(("availability", row["payload_id"], row["pos"], reason))
    for row in scan_roster_csv(tables):
        candidates.append(("roster", row["file_id"], row["pos"], row["reject_reason"]))
    for feed, parse in (
        ("contractor", _parse_json_array),
        ("availability", _parse_xml_positions),
    ):
        for payload in tables[f"{feed}_payloads"]:
            if parse(payload["body"]) is None:
                candidates.append((feed, payload["payload_id"], -1, "unreadable"))
    for file in tables["roster_files"]:
        if _parse_csv_rows(file["content"]) is None:
            candidates.append(("roster", file["file_id"], -1, "unreadable"))
    return [
        dict(zip(("feed", "source_id", "pos", "reason"), row))
        for row in candidates
        if row[3]
    ]


def archive_telematics_json(tables):
    return [
        select_columns(
            report,
            "seq polled_at asset_id",
            latitude=get(report, "location.latitude"),
            longitude=get(report, "location.longitude"),
            time_text=get(report, "location.timestamp"),
            odometer_value=get(report, "odometer.value"),
            driver_name=get(report, "driver.name"),
            has_location=report["location"] is not None,
            has_driver=report["driver"] is not None,
        )
        for report in reports_in_order(tables)
    ]


def feed_key_collisions(tables):
    contractor_rows = [row for row in scan_contractor_json(tables) if row["skilled"]]
    roster_rows = [
        row for row in scan_roster_csv(tables) if row["reject_reason"] != "no_phone"
    ]
    key_records = (
        [(row["external_id"], row["company"], "stored") for row in tables["drivers"]]
        + [
            (get(row, "driver.external_id"), "own", "telematics")
            for row in reports_in_order(tables)
        ]
        + [(row["external_id"], "contractor", "contractor") for row in contractor_rows]
        + [(row["phone"], "partner", "roster") for row in roster_rows]
    )
    valid_records = [
        {"key": key, "company": company, "source": source}
        for key, company, source in key_records
        if key and company is not None
    ]
    rows = []
    for key, records in group_rows(valid_records, "key").items():
        companies = sorted({record["company"] for record in records})
        counts = Counter(record["source"] for record in records)
        if len(companies) > 1:
            sources = ("stored", "telematics", "contractor", "roster")
            source_counts = {f"{source}_rows": counts[source] for source in sources}
            rows.append(
                {"external_id": key, "companies": ",".join(companies), **source_counts}
            )
    return rows


def feed_health_hourly(tables):
    feeds = {
        "telematics": ("telematics_reports", "seq", flatten_telematics_vehicles),
        "contractor": ("contractor_payloads", "payload_id", scan_contractor_json),
        "availability": ("availability_payloads", "payload_id", scan_availability_xml),
    }
    rejects = group_rows(quarantine_bad_rows(tables), "feed")
    rows = []
    for feed, (table, id_column, scan) in feeds.items():
        hour_by_id = {
            row[id_column]: floor_time(row["polled_at"], HOUR) for row in tables[table]
        }
        minutes = {floor_time(row["polled_at"], MINUTE) for row in tables[table]}
        counts = {
            "minutes_polled": Counter(floor_time(minute, HOUR) for minute in minutes),
            "records": Counter(hour_by_id[row[id_column]] for row in scan(tables)),
            "rejected": Counter(
                hour_by_id[r["source_id"]] for r in rejects[feed] if r["pos"] >= 0
            ),
            "unreadable": Counter(
                hour_by_id[r["source_id"]] for r in rejects[feed] if r["pos"] < 0
            ),
        }
        hours = sorted(hour_by_id.values())
        for offset in range((hours[-1] - hours[0]) // HOUR + 1 if hours else 0):
            hour = hours[0] + offset * HOUR
            hourly_metrics = {
                metric: counter[hour] for metric, counter in counts.items()
            }
            rows.append({"feed": feed, "hour_start": hour, **hourly_metrics})
    return rows


def archive_raw_responses(tables):
    rows = []
    for table in ("contractor_payloads", "availability_payloads", "roster_files"):
        for source_id, received_at, content in map(dict.values, tables[table]):
            content = content.encode() if isinstance(content, str) else content
            size, digest = (
                (None, None)
                if content is None
                else (len(content), sha256(content).hexdigest())
            )
            metadata = {
                "feed": table.split("_")[0],
                "source_id": source_id,
                "received_at": received_at,
            }
            rows.append({**metadata, "byte_count": size, "sha256": digest})
    return rows
