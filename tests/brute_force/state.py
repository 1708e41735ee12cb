"""In-memory driver and vehicle tables, updated one feed record at a time."""

from itertools import count

from tests.brute_force import feeds
from tests.brute_force.common import NOW, get, group_rows, select_columns

DRIVER_COLUMNS = """
    driver_id external_id name email phone_number job_position base_location company is_montor
    prevent_update date_of_birth access_group_name access_group_short courses created_at updated_at
""".split()

VEHICLE_COLUMNS = """
    vehicle_id asset_id driver_id serial_no status license_plate make model vin color unit_type
    latitude longitude speed direction accuracy is_moving signal_source odometer fuel_type
    fuel_consumption notes location_timestamp last_updated
""".split()


def is_inserted(row):
    return row.get("action") == "inserted"


def driver_rank(driver):
    return (
        (1, driver["external_id"]) if is_inserted(driver) else (0, driver["driver_id"])
    )


def vehicle_rank(vehicle):
    return (
        (1, vehicle["asset_id"]) if is_inserted(vehicle) else (0, vehicle["vehicle_id"])
    )


def _write(row, values):
    row.update(values, action="inserted" if is_inserted(row) else "updated")


class FleetState:
    def __init__(self, tables):
        self.drivers = [{**row, "action": "kept"} for row in tables["drivers"]]
        self.vehicles = [{**row, "action": "kept"} for row in tables["vehicles"]]
        self._by_key = group_rows(self.drivers, "external_id")
        self._by_asset = group_rows(self.vehicles, "asset_id")
        self._ids = count(2**62)

    def _put_driver(self, external_id, now, values, insert_values, respect_lock=True):
        for row in self._by_key[external_id]:
            if respect_lock and row["prevent_update"] != 0:
                row["action"] = "locked"
            else:
                _write(row, {**values, "updated_at": now})
        if not self._by_key[external_id]:
            row = dict.fromkeys(DRIVER_COLUMNS) | values
            row.update(
                driver_id=next(self._ids), external_id=external_id, action="inserted"
            )
            row.update(
                job_position="Driver",
                base_location="Unknown",
                is_montor=0,
                prevent_update=0,
            )
            row.update(insert_values, created_at=now, updated_at=now)
            self.drivers.append(row)
            self._by_key[external_id].append(row)

    def _put_vehicle(self, asset_id, values):
        if not self._by_asset[asset_id]:
            row = dict.fromkeys(VEHICLE_COLUMNS)
            row.update(vehicle_id=next(self._ids), asset_id=asset_id, action="inserted")
            self.vehicles.append(row)
            self._by_asset[asset_id].append(row)
        for row in self._by_asset[asset_id]:
            _write(row, values)

    def _link(self, external_id, company=None):
        rows = [
            row
            for row in self._by_key[external_id]
            if external_id and company in (None, row["company"])
        ]
        return min((row["driver_id"] for row in rows), default=None)

    def take_report(self, report, now=NOW):
        flat = feeds.flatten(report)
        if flat["external_id"]:
            details = select_columns(
                report["driver"], "name email phone_number", company="own"
            )
            self._put_driver(flat["external_id"], now, details, {})
        if not flat["reject_reason"]:
            values = {
                name: value for name, value in flat.items() if name in VEHICLE_COLUMNS
            }
            values.update(
                speed=0.0, notes=None, last_updated=flat["location_timestamp"]
            )
            self._put_vehicle(
                flat["asset_id"],
                {**values, "driver_id": self._link(flat["external_id"])},
            )

    def take_contractor(self, record, now=NOW):
        if not record["skilled"] or not record["external_id"]:
            return
        details = select_columns(record, "name phone_number", email="")
        self._put_driver(record["external_id"], now, details, {"company": "contractor"})
        driver_id = self._link(record["external_id"], "contractor")
        if not record["reject_reason"] and driver_id is not None:
            columns = "license_plate make status latitude longitude speed direction location_timestamp"
            values = select_columns(
                record, columns, driver_id=driver_id, last_updated=now
            )
            self._put_vehicle(record["asset_id"], values)

    def take_roster(self, record):
        if record["reject_reason"] == "no_phone":
            return
        phone = record["phone"]
        details = select_columns(
            record,
            "name",
            phone_number=phone,
            email=f"{phone}@partner.example",
            company="partner",
        )
        insert_values = {"job_position": "Montør", "is_montor": 1, "company": None}
        self._put_driver(phone, NOW, details, insert_values, respect_lock=False)
        if not record["reject_reason"]:
            values = select_columns(
                record, "latitude longitude", driver_id=self._link(phone)
            )
            for columns, value in (
                ("license_plate make model vin serial_no fuel_type color", ""),
                ("speed direction odometer accuracy is_moving", 0),
                ("unit_type signal_source", "CsvImport"),
                ("notes fuel_consumption", None),
                ("location_timestamp last_updated", NOW),
            ):
                values.update(dict.fromkeys(columns.split(), value))
            self._put_vehicle(phone, values)

    def take_availability(self, record):
        for vehicle in self.vehicles:
            if vehicle["serial_no"] == record["serial_no"]:
                vehicle["status"] = record["status"]

    def take_feeds(self, tables, *feed_names):
        feed_handlers = {
            "telematics": (feeds.reports_in_order, self.take_report),
            "contractor": (feeds.scan_contractor_json, self.take_contractor),
            "roster": (feeds.scan_roster_csv, self.take_roster),
            "availability": (feeds.unit_records, self.take_availability),
        }
        for read_records, handler in map(feed_handlers.get, feed_names):
            for record in read_records(tables):
                handler(record)
        return self

    def onto(self, tables):
        return {**tables, "drivers": self.drivers, "vehicles": self.vehicles}

    def driver_rows(self):
        return [
            {**row, "stored_id": None if is_inserted(row) else row["driver_id"]}
            for row in self.drivers
        ]

    def vehicle_rows(self):
        drivers = {row["driver_id"]: row for row in self.drivers}
        rows = []
        for vehicle in self.vehicles:
            driver = drivers.get(vehicle["driver_id"])
            rows.append(
                {
                    **vehicle,
                    "stored_id": (
                        None if is_inserted(vehicle) else vehicle["vehicle_id"]
                    ),
                    "stored_driver_id": (
                        None if driver and is_inserted(driver) else vehicle["driver_id"]
                    ),
                    "driver_key": get(driver, "external_id"),
                    "driver_name": get(driver, "name"),
                    "driver_company": get(driver, "company"),
                }
            )
        return rows
