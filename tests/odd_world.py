"""Generate a small synthetic fleet dataset made up mostly of edge cases.

All people, numbers and payloads are fictitious, and malformed values are intentional. Values are
drawn from small pools to produce key collisions, timestamp ties and positions on map boundaries.
The data is skewed: one hot key of each type accounts for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

NOW = datetime(2024, 10, 28, 12, tzinfo=UTC)

# Events cluster in two windows: the night daylight saving time ends, and the hours before the run time.
TIME_WINDOW_STARTS = (datetime(2024, 10, 26, 23, tzinfo=UTC), NOW - timedelta(hours=3))
ABSENT = object()


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.keys = [str(100 + n) for n in range(45)] + [
            "ab",
            "AB",
            " ab",
            "00123456",
            "blå",
        ]
        self.assets = [str(500 + n) for n in range(60)] + ["x", "X", "00123456", "104"]
        self.serials = [f"S{n}" for n in range(14)] + ["s1", "A&B"]
        self.phones = [f"9000{n:04d}" for n in range(50)] + ["00123456", "104"]
        self.people = [f"e{n}" for n in range(60)]

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases, share=0.2):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def skewed(self, values, *edge_cases):
        default = (
            values[0] if self.random.random() < 1 / 3 else self.random.choice(values)
        )
        return self.mostly(default, *edge_cases, share=0.1) if edge_cases else default

    def text(self, prefix):
        default = f"{prefix}{self.random.randrange(4)}"
        return self.mostly(default, None, "", f' Åse "{prefix}" \\ é\n', "\U0001f69a")

    def flag(self, default):
        return self.mostly(default, 1 - default, 1 - default, None, share=0.3)

    def poll_time(self):
        minutes = self.random.randrange(0, 185, self.one_of(1, 10, 60))
        return self.one_of(*TIME_WINDOW_STARTS) + timedelta(minutes=minutes)

    def near(self, timestamp):
        seconds = self.one_of(
            0, 0, -1, -60, -60.0005, -61, -600, -3600, -3601, 3600, 3601, -86400
        )
        return timestamp + timedelta(seconds=seconds)

    def time_text(self, timestamp):
        zone = self.one_of(
            UTC, timezone(timedelta(hours=2)), timezone(-timedelta(minutes=210))
        )
        default = (
            timestamp.astimezone(zone)
            .isoformat()
            .replace("+00:00", self.one_of("Z", ""))
        )
        edge_cases = (
            "",
            "n/a",
            "2024-02-30T10:00:00Z",
            "2024-10-27 10:00:00",
            "2024-10-27T10:00Z",
        )
        return self.mostly(
            default,
            None,
            "1970-01-01T00:00:00Z",
            f"{default}\n",
            *edge_cases,
            share=0.12,
        )

    def latitude(self):
        default = self.one_of(61.5, 61.7, 62.4) + self.random.randrange(4) / 512
        return self.mostly(default, 61.0, 60.5, 0.0, None, 95.0, share=0.15)

    def longitude(self):
        default = self.one_of(6.0, 6.3, 7.99) + self.random.randrange(5) / 256
        return self.mostly(default, 8.0, 8.5, 0.0, None, -0.001, share=0.15)

    def phone(self):
        number = self.one_of(*self.phones)
        edge_cases = (
            None,
            "",
            "n/a",
            f"{number[:3]} {number[3:]}",
            number[-1],
            "٩٠٠٠٠٠٠١",
            f"{number}\n",
        )
        return self.mostly(self.one_of("", "+47") + number, *edge_cases, share=0.3)

    def email(self):
        name = self.one_of("kari.berg", "ola.åsen", "per", "tore_li") + str(
            self.random.randrange(15)
        )
        edge_cases = (
            None,
            "",
            "  ",
            "Unkown",
            "@test.example",
            name,
            f"\t{name.upper()}@test.example ",
        )
        return self.mostly(
            f"{name}@test.example", *edge_cases, f"{name} @a@b", share=0.4
        )

    def ids(self, count):
        return sorted(self.random.sample(range(2**33, 2**33 + 5 * count), count))

    def polls(self, count):
        """Return (id, poll time) pairs sorted by ID, with occasional out-of-order timestamps."""
        times = sorted(self.poll_time() for _ in range(count))
        return [
            (n, self.mostly(t, self.poll_time(), share=0.05))
            for n, t in zip(self.ids(count), times)
        ]

    def drivers(self):
        keys = [*self.keys[:38], "ab", "00123456"]
        return [
            {
                "driver_id": driver_id,
                "external_id": self.mostly(
                    self.one_of(*keys), None, "", "@", share=0.1
                ),
                "name": self.text("name"),
                "email": self.email(),
                "phone_number": self.phone(),
                "job_position": self.text("job"),
                "base_location": self.text("base"),
                "company": self.one_of(
                    "own", "contractor", "contractor", "partner", None, ""
                ),
                "is_montor": self.flag(1),
                "prevent_update": self.flag(0),
                "date_of_birth": self.one_of(
                    None, date(1965, 3, 28), date(2000, 2, 29)
                ),
                "access_group_name": self.text("level"),
                "access_group_short": self.one_of(
                    "LfS", "xLFS", "AfA", "GP2", "AT", "GP1", "", None
                ),
                "courses": self.one_of(
                    None, "", "Truck", "Lift, Truck, Lift", ", Drone, ", "Lift,Crane"
                ),
                "created_at": self.one_of(
                    None, NOW - timedelta(days=400, microseconds=1)
                ),
                "updated_at": self.one_of(None, NOW - timedelta(days=4)),
            }
            for driver_id in self.ids(70)
        ]

    def vehicles(self, drivers):
        driver_ids = [driver["driver_id"] for driver in drivers]
        string_columns = (
            "license_plate",
            "make",
            "model",
            "vin",
            "color",
            "signal_source",
            "fuel_type",
            "notes",
        )
        numeric_columns = (
            "speed",
            "direction",
            "accuracy",
            "odometer",
            "fuel_consumption",
        )
        return [
            {
                "vehicle_id": vehicle_id,
                "asset_id": self.mostly(
                    self.one_of(*self.assets[10:]), None, "", f"v{vehicle_id}", "500"
                ),
                "driver_id": self.skewed(driver_ids, None, max(driver_ids) + 7),
                "serial_no": self.skewed(self.serials, None, "", "unheard"),
                "status": self.one_of("active", "inactive", "Active", None),
                "unit_type": self.one_of("Tracker", "Tracker", "CsvImport", None),
                "latitude": self.latitude(),
                "longitude": self.longitude(),
                "is_moving": self.flag(0),
                "location_timestamp": self.mostly(
                    self.near(NOW - timedelta(hours=1)), None
                ),
                "last_updated": self.mostly(self.near(NOW), None),
                **{name: self.text(name) for name in string_columns},
                **{name: self.one_of(None, 0.0, 12.5) for name in numeric_columns},
            }
            for vehicle_id in self.ids(130)
        ]

    def schedules(self):
        rows = []
        for _ in range(260):
            day = self.one_of(
                *[datetime(2024, 10, 27), datetime(2024, 10, 28, 8)] * 4,
                datetime(2024, 3, 31),
            )
            start = day + timedelta(minutes=self.random.randrange(-120, 420, 30))
            duration = timedelta(
                hours=self.mostly(
                    self.one_of(0.5, 1, 2), 0, -1, 1e-4, 30, 2000, share=0.12
                )
            )
            row = {
                "external_id": self.skewed(self.keys, None, "", "stranger"),
                "start_time": self.mostly(start, None, share=0.03),
                "end_time": self.mostly(start + duration, None, share=0.03),
                "is_deleted": self.flag(0),
                "vakt_location": self.skewed(
                    [f"Vik {n}" for n in range(9)], None, "", "vik 1"
                ),
            }
            rows += [row] * self.mostly(1, 2)
        return rows

    def telematics_reports(self):
        rows = []
        for seq, polled_at in self.polls(520):
            location = {
                "latitude": self.latitude(),
                "longitude": self.longitude(),
                "course": self.one_of(None, 90.0),
                "accuracy": self.one_of(None, 3.5),
                "in_movement": self.one_of(True, True, False, None),
                "timestamp": self.time_text(self.near(polled_at)),
                "signal_source": self.one_of("Gps", "Gsm", None),
            }
            driver = {
                "external_id": self.skewed(self.keys[::2] + self.keys[-5:], None, ""),
                "name": self.text("name"),
                "email": self.email(),
                "phone_number": self.phone(),
            }
            structs = {
                "license_plate": {"number": self.text("plate")},
                "manufacturer": {"name": self.text("make")},
                "model": {"name": self.text("model")},
                "unit": {
                    "serial_number": self.skewed(self.serials, None, ""),
                    "type": self.text("unit"),
                },
                "odometer": {
                    "value": self.mostly(self.random.randrange(10**6) / 7, 0.0)
                },
                "location": location,
                "driver": driver,
            }
            row = {
                "seq": seq,
                "polled_at": polled_at,
                "asset_id": self.skewed(self.assets[:30] + self.assets[-4:], None, ""),
                "fuel_consumption": self.one_of(None, 7.25),
                **{name: self.text(name) for name in ("vin", "color", "fuel_type")},
                **{
                    n: self.mostly(s, None, dict.fromkeys(s), share=0.05)
                    for n, s in structs.items()
                },
            }
            rows += [row] * self.mostly(1, 2, 3, share=0.1)
        return rows

    def json_object(self, **fields):
        sampled_fields = {
            name: self.mostly(value, None, ABSENT, share=0.08)
            for name, value in fields.items()
        }
        return {
            name: value for name, value in sampled_fields.items() if value is not ABSENT
        }

    def contractor_vehicle(self, polled_at):
        return self.json_object(
            Id=self.skewed(range(505, 575, 2), 0),
            RegNumber=self.text("plate"),
            Name=self.text("make"),
            Status=self.json_object(Id=self.one_of(0, 1, 1, 2)),
            Unheard={"Of": [1, {"Status": None}]},
            LastPosition=self.json_object(
                Latitude=self.latitude(),
                Longitude=self.longitude(),
                TimestampUtc=self.time_text(self.near(polled_at)),
                SpeedKmh=self.one_of(0, 54.9),
                Bearing=self.one_of(7, 215),
            ),
            LoggedInPerson=self.json_object(
                Id=self.skewed(range(102, 150), 0),
                Name=self.text("name"),
                Phone=self.phone(),
                VehicleLoggedInSinceUtc=self.time_text(
                    self.one_of(*TIME_WINDOW_STARTS)
                ),
                Properties=self.mostly(
                    ["Lift", None, "Energimontør"], [], ["energimontør"], [None]
                ),
            ),
        )

    def contractor_payloads(self):
        rows = []
        for payload_id, polled_at in self.polls(60):
            items = [
                self.contractor_vehicle(polled_at)
                for _ in range(self.random.randrange(12))
            ]
            items += self.mostly([], [None], [7, {}])
            body = json.dumps(
                items,
                ensure_ascii=self.one_of(True, False),
                indent=self.one_of(None, 1),
            )
            invalid_bodies = (
                None,
                "",
                body[:-1],
                body + body,
                body + "]",
                '{"Message":"busy"}',
                "<html>",
                "null",
            )
            body = self.mostly(body, *invalid_bodies)
            rows.append(
                {"payload_id": payload_id, "polled_at": polled_at, "body": body}
            )
        return rows

    def xml_unit(self, polled_at):
        serial = self.skewed(self.serials, "unknown").replace("&", "&amp;")
        children = {
            "SerialNo": self.mostly(serial, f" {serial}\n", f"<![CDATA[{serial}]]>"),
            "DriverAvailable": self.one_of("1", "true", "0", "false", "TRUE", " 1 "),
            "Latitude": self.mostly(self.latitude(), "n/a", "NaN", "61,5"),
            "Longitude": self.longitude(),
            "Direction": self.one_of("182", "+.5", "7d"),
            "Timestamp": self.time_text(self.near(polled_at)),
        }
        elements = (
            self.mostly(
                f"<{name}>{value}</{name}>",
                "",
                f"<{name}/>",
                f"<{name}> </{name}>",
                share=0.08,
            )
            for name, value in children.items()
        )
        return self.mostly(
            f"<Position>{''.join(elements)}</Position>",
            "<Position/>",
            "<Note/>",
            share=0.05,
        )

    def availability_payloads(self):
        rows = []
        for payload_id, polled_at in self.polls(70):
            units = (self.xml_unit(polled_at) for _ in range(self.random.randrange(9)))
            root = f"<Positions>{self.one_of('', chr(10)).join(units)}</Positions>"
            body = (
                self.one_of(
                    "", '<?xml version="1.0" encoding="UTF-8"?>\n', "<!-- a -->"
                )
                + root
            )
            wrong_root = root.replace("Positions>", "Fault>")
            edge_cases = (
                None,
                "",
                body[:-12],
                body + root,
                body + "x",
                wrong_root,
                "<Positions/>",
            )
            body = self.mostly(body, *edge_cases)
            rows.append(
                {"payload_id": payload_id, "polled_at": polled_at, "body": body}
            )
        return rows

    def roster_line(self, header):
        fields = {
            "Telefon": self.skewed(self.phones[::-1], "", " ", '"104"', "900 00 001"),
            "Montør": self.one_of(
                "Øystein Bø", '"Bø; vikar"', '"Ø ""Bas"" Bø"', '"to\nlinjer"', 'a"b', ""
            ),
            "Selskap": "Partner AS",
            "Nord": self.mostly(str(self.latitude() or ""), "61,5", "NaN", share=0.1),
            "Øst": str(self.longitude() or ""),
        }
        cells = [fields[name] for name in header]
        return self.mostly(
            ";".join(cells), "", cells[0], ";".join([*cells, "extra"]), ";;"
        )

    def roster_files(self):
        rows = []
        for file_id, received_at in self.polls(24):
            header = self.random.sample(
                ["Telefon", "Montør", "Selskap", "Nord", "Øst"], self.mostly(5, 4)
            )
            lines = [";".join(header)] + [
                self.roster_line(header) for _ in range(self.random.randrange(8))
            ]
            line_ending = self.one_of("\n", "\r\n")
            content = (line_ending.join(lines) + self.one_of("", line_ending)).encode(
                "latin-1"
            )
            content = self.mostly(content, None, b"", b"Navn;Nord\nBo;61\n", share=0.15)
            rows.append(
                {"file_id": file_id, "received_at": received_at, "content": content}
            )
        return rows

    def employees(self):
        titles = ("Energimontør", "LÆRLING", "Telemontør", "Montor", "Montør", "", None)
        birth_dates = (
            "1990-2-3",
            "1990-02-30",
            "90-01-01",
            "1985-11-05",
            " 1985-11-05",
            "0000-01-01",
            "",
            None,
        )
        return [
            {
                "seq": seq,
                "employee_id": self.mostly(self.one_of(*self.people), None, ""),
                "employee_number": self.mostly(self.one_of(*self.keys), None, "", "@"),
                "email": self.mostly(self.email(), None),
                "mobile_phone": self.mostly(self.phone(), None, "", share=0.4),
                "birth_date": self.one_of(*birth_dates),
                "title": self.one_of(*titles),
                "department_name": self.text("base"),
                "company_name": self.one_of(
                    "OWN AS", "OWN AS", "Partner AS", "own as", None
                ),
                "hired_company_name": self.one_of("CONTRACTOR AS", None, ""),
            }
            for seq in self.ids(150)
        ]

    def card(self):
        names = ("LfS", "AfA", "GP2", "AT", "AT", "lfs", "AT ", "", None)
        count = self.random.randrange(3)
        approvals = [
            self.mostly({"short_name": self.one_of(*names)}, None) for _ in range(count)
        ]
        area = self.one_of(
            "Lærling trinn 1", "Nett, Lærling trinn 1b", "LÆRLING trinn 2", "Nett", None
        )
        card = {"area_of_validity": area, "approvals": self.mostly(approvals, None)}
        return self.mostly(card, None, share=0.1)

    def safety_cards(self):
        return [
            {
                "employee_id": employee_id,
                "cards": self.mostly(
                    [self.card() for _ in range(n % 4)], None, share=0.1
                ),
            }
            for n, employee_id in enumerate([*self.people[5:], "", "stranger"])
        ]

    def course_completions(self):
        courses = ("C41", "C07", "C88", "C23", "C15", "C62", "C99", "c41")
        return [
            {
                "course_id": self.one_of(*courses),
                "employee_id": self.skewed(self.people, None, "E1", ""),
            }
            for _ in range(250)
        ]

    def layer_features(self):
        string_fields = """
            name access_group phone external_id vakt_location email job_position courses base_location
            color make model license_plate
        """.split()
        rows = []
        for object_id in self.ids(60):
            attributes = {
                "id": self.one_of(None, 7),
                "asset_id": self.mostly(self.one_of(*self.assets), None, "", "retired"),
                "last_updated": self.mostly(
                    int(self.near(self.near(NOW)).timestamp() * 1000), None
                ),
                "is_active": self.flag(1),
                "has_shift": self.flag(0),
                "visible": self.flag(1),
                "is_safety_leader": self.flag(0),
                "company": self.one_of("own", "partner", "Partner", None),
                **{name: self.text(name) for name in string_fields},
            }
            geometry = {
                "x": self.longitude(),
                "y": self.latitude(),
                "spatial_reference": {"wkid": 4326},
            }
            rows.append(
                {
                    "object_id": object_id,
                    "attributes": self.mostly(attributes, None, share=0.05),
                    "geometry": self.mostly(geometry, None),
                }
            )
        return rows

    def error(self):
        return {
            "code": self.one_of(1000, None),
            "description": self.text("why"),
            "details": self.one_of(None, [], ["locked", None, "locked"], ["too long"]),
        }

    def edit_results(self, features):
        object_ids = [feature["object_id"] for feature in features[:20]] + [1, 2]
        return [
            {
                "call_id": call_id,
                "object_id": object_id,
                "sent_at": self.near(sent_at),
                "success": self.one_of(True, False, None),
                "error": self.mostly(self.error(), None),
            }
            for call_id, sent_at in self.polls(25)
            for object_id in self.random.sample(object_ids, self.random.randrange(1, 9))
        ]

    def tables(self):
        tables = {"drivers": self.drivers(), "layer_features": self.layer_features()}
        tables["vehicles"] = self.vehicles(tables["drivers"])
        tables["edit_results"] = self.edit_results(tables["layer_features"])
        for generate_table in (
            self.schedules,
            self.telematics_reports,
            self.contractor_payloads,
            self.availability_payloads,
            self.roster_files,
            self.employees,
            self.safety_cards,
            self.course_completions,
        ):
            tables[generate_table.__name__] = generate_table()
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables
