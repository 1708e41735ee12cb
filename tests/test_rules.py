"""Test each business rule with a small example. All people and numbers are fictitious."""

from datetime import UTC, date, datetime, timedelta

import pytest

from crewmap import schemas
from crewmap.analytics import shifts
from crewmap.fleet import drivers as driver_merges
from crewmap.fleet import vehicles as vehicle_merges
from crewmap.fleet.state import init_run_columns
from crewmap.functions import access, text, times
from crewmap.layer import edits, points
from crewmap.staff import matching, qualifications
from tests.odd_world import NOW
from tests.support import make_df, values

OSLO = "Europe/Oslo"
CONTRACTOR_ENTRIES_SCHEMA = """
    payload_id BIGINT, pos INT, skilled BOOLEAN, external_id STRING, name STRING, phone_number STRING
"""
ROSTER_ENTRIES_SCHEMA = (
    "file_id BIGINT, pos INT, phone STRING, name STRING, reject_reason STRING"
)


@pytest.fixture
def table(spark):
    return lambda name, *rows: make_df(spark, schemas.TABLE_SCHEMAS[name], *rows)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.phone_key,
            {"+47 000 12 345": "00012345", "12-3": "123", "٠١ x": "٠١", None: ""},
        ),
        (text.display_phone, {"+47 000 12 345": "0 12 345", None: ""}),
        (
            text.email_key,
            {"\t Å.B@Example.org\xa0": "å.b@", "ab": "ab@", " ": "@", "": "", None: ""},
        ),
        (
            text.parse_decimal,
            {
                "61.5": 61.5,
                "-.5": -0.5,
                "61,5": None,
                "NaN": None,
                "7d": None,
                "": None,
            },
        ),
        (
            access.is_technician,
            {"Energimontør": True, "LÆRLING": True, "Telemontør": False, None: False},
        ),
        (
            times.parse_date,
            {"1990-2-3": date(1990, 2, 3), "1990-02-30": None, "1990": None, "": None},
        ),
        (
            times.parse_instant,
            {
                "2024-10-28T12:00:00": NOW,
                "2024-10-28T13:00:00.0000019+01:00": NOW + timedelta(microseconds=1),
                "2024-10-28T24:00:00Z": None,
                "2024-10-28T12:00:60Z": None,
                "2024-10-28 12:00:00": None,
                "2024-10-28": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    input_df = make_df(spark, "given STRING", *((case,) for case in cases))
    assert dict(values(input_df.withColumn("found", function("given")))) == cases


@pytest.mark.parametrize("session_zone", ["UTC", OSLO, "America/St_Johns"])
def test_wall_clock_conversion_across_dst_transitions(spark, settings, session_zone):
    settings({"spark.sql.session.timeZone": session_zone})
    nonexistent = datetime(2024, 3, 31, 2, 30)
    ambiguous = datetime(2024, 10, 27, 2, 30)
    converted = (
        make_df(spark, "wall TIMESTAMP_NTZ", (nonexistent,), (ambiguous,))
        .withColumn("moment", times.from_wall_clock("wall", OSLO))
        .withColumn("again", times.to_wall_clock("moment", OSLO))
    )
    assert values(converted, "moment", "again") == [
        (datetime(2024, 3, 31, 1, 30, tzinfo=UTC), nonexistent + timedelta(hours=1)),
        (datetime(2024, 10, 27, 0, 30, tzinfo=UTC), ambiguous),
    ]


def test_dst_transition_days_have_23_or_25_hours(table):
    days = (datetime(2024, 3, 31), datetime(2024, 10, 27))
    schedules = table(
        "schedules", *(("a", day, day + timedelta(days=1), 0, None) for day in days * 2)
    )
    assert values(
        shifts.compute_on_call_hours(schedules).orderBy("local_date"), "hours"
    ) == [23, 25]


def test_update_lock_applies_to_telematics_and_contractor_but_not_roster(spark, table):
    locks = {"open": 0, "locked": 1, "unknown": None}
    rows = (
        {"driver_id": n, "external_id": key, "prevent_update": locks[key]}
        for n, key in enumerate(locks)
    )
    stored = init_run_columns(table("drivers", *rows))
    now = times.timestamp_literal(NOW)
    reports = (
        {"seq": n, "driver": {"external_id": key}} for n, key in enumerate(locks)
    )
    telematics_df = driver_merges.get_latest_reported_drivers(
        table("telematics_reports", *reports)
    )
    contractor_df = make_df(
        spark,
        CONTRACTOR_ENTRIES_SCHEMA,
        *((1, n, True, key) for n, key in enumerate(locks)),
    )
    roster_df = make_df(
        spark, ROSTER_ENTRIES_SCHEMA, *((1, n, key) for n, key in enumerate(locks))
    )

    def get_actions(merge, feed):
        return values(merge(stored, feed, now, 9).orderBy("driver_id"), "action")

    expected_with_lock = ["updated", "locked", "locked"]
    assert (
        get_actions(driver_merges.merge_telematics_drivers, telematics_df)
        == expected_with_lock
    )
    assert (
        get_actions(driver_merges.merge_contractor_drivers, contractor_df)
        == expected_with_lock
    )
    assert get_actions(driver_merges.merge_roster_drivers, roster_df) == ["updated"] * 3


def test_new_roster_driver_gets_company_on_second_record(spark, table):
    roster_df = make_df(
        spark, ROSTER_ENTRIES_SCHEMA, (1, 0, "007"), (1, 1, "7"), (2, 0, "7")
    )
    merged = driver_merges.merge_roster_drivers(
        init_run_columns(table("drivers")), roster_df, times.timestamp_literal(NOW), 0
    )
    assert dict(values(merged, "external_id", "company")) == {
        "007": None,
        "7": "partner",
    }


def test_late_report_overwrites_newer_position_and_clears_driver(table):
    def make_report(seq, time):
        return {
            "seq": seq,
            "asset_id": "van",
            "location": {"timestamp": f"2024-10-28T{time}:00Z"},
        }

    stored = table(
        "vehicles",
        {"vehicle_id": 1, "asset_id": "van", "driver_id": 5, "status": "active"},
    )
    reports = table(
        "telematics_reports", make_report(1, "10:00"), make_report(2, "09:00")
    )
    latest = vehicle_merges.get_latest_accepted_reports(reports)
    merged = vehicle_merges.merge_telematics_vehicles(
        init_run_columns(stored), table("drivers"), latest, 1
    )
    assert values(merged, "last_updated", "driver_id", "status") == [
        (NOW.replace(hour=9), None, "active")
    ]


def test_matching_uses_first_populated_key_without_wildcards(table):
    drivers = table(
        "drivers",
        {
            "driver_id": 1,
            "phone_number": "+4700012345",
            "email": "A_B@own.example",
            "external_id": "@",
        },
        {
            "driver_id": 2,
            "phone_number": "000 54 321",
            "email": "axb@own.example",
            "external_id": "77",
        },
    )
    cases = [
        ({"mobile_phone": "0047 000 12 345"}, 1),
        ({"mobile_phone": "00054321", "email": "axb@own.example"}, None),
        ({"mobile_phone": "n/a"}, None),
        ({"email": " a_b@elsewhere.example"}, 1),
        ({"email": "a%@own.example"}, None),
        ({"employee_number": "77"}, 2),
        ({"employee_number": "@"}, None),
    ]
    employees = table(
        "employees", *({"seq": seq, **fields} for seq, (fields, _) in enumerate(cases))
    )
    matches = matching.match_employees(employees, drivers).orderBy("seq")
    assert values(matches, "driver_id") == [driver_id for _, driver_id in cases]


def test_access_level_uses_approvals_from_all_cards_and_area_from_last(table):
    def make_card(*names, area=None):
        return {
            "area_of_validity": area,
            "approvals": [{"short_name": name} for name in names],
        }

    first_year = "Lærling trinn 1"
    cases = [
        (
            [make_card("LfS"), make_card("AT", area=first_year)],
            ("LfS", "Leder for sikkerhet"),
        ),
        ([make_card("AT"), make_card(area=first_year)], ("AT", first_year)),
        ([make_card(), make_card(area=first_year)], ("GP1", first_year)),
        ([make_card(area=first_year), make_card("lfs")], ("", "")),
        ([], (None, None)),
    ]
    cards_df = table(
        "safety_cards",
        *((str(number), cards) for number, (cards, _) in enumerate(cases)),
    )
    levels = qualifications.resolve_access_levels(cards_df).orderBy("employee_id")
    assert values(levels, "access_group_short", "access_group_name") == [
        level for _, level in cases
    ]


def test_reconcile_adds_updates_and_deletes_features(table):
    def make_feature(seconds_old=0.0, **attributes):
        last_updated_ms = round((NOW.timestamp() - seconds_old) * 1000)
        return {
            "last_updated": last_updated_ms,
            "is_active": 0,
            "has_shift": 0,
            "visible": 1,
            **attributes,
        }

    # Asset ID -> (vehicle longitude, published feature, expected edit op and visibility).
    cases = {
        "a minute old": (6.0, make_feature(60, name="outdated"), None),
        "over a minute old": (8.0, make_feature(60.001), ("update", 1)),
        "hidden": (8.125, make_feature(visible=0), ("update", 0)),
        "unknown activity": (6.0, make_feature(is_active=None), ("update", 1)),
        "never timed": (6.0, make_feature(is_active=1, last_updated=None), None),
        "new in the east": (9.0, None, ("add", 1)),
        "gone": (None, make_feature(), ("delete", None)),
        "gone, but the partner's": (None, make_feature(company="partner"), None),
    }
    rows = [
        {
            **dict.fromkeys(("driver_id", "vehicle_id", "object_id"), number),
            **dict.fromkeys(("external_id", "asset_id"), asset),
            "is_montor": 1,
            "latitude": 62.0,
            "longitude": longitude,
            "last_updated": NOW,
            "attributes": published and {**published, "asset_id": asset},
        }
        for number, (asset, (longitude, published, _)) in enumerate(cases.items())
    ]
    map_points = points.build_map_points(
        table("drivers", *rows), table("vehicles", *rows), table("schedules"), NOW
    )
    layer = table("layer_features", *(row for row in rows if row["attributes"]))
    edits_df = edits.reconcile(edits.build_desired_features(map_points), layer)
    actual = values(edits.flat(edits_df), "asset_id", "op", "visible")
    assert sorted(actual) == sorted(
        (asset, *edit) for asset, (_, _, edit) in cases.items() if edit
    )


def test_shift_bounds_are_inclusive_at_second_precision(table):
    local_now = datetime(2024, 10, 28, 13)
    second = timedelta(seconds=1)
    schedules = table(
        "schedules",
        ("twice", local_now, local_now + second, 0, "Later"),
        ("twice", local_now - second, local_now, 0, "Sooner"),
        ("ended", local_now - 2 * second, local_now - second, 0, "Post"),
        ("deleted", local_now, local_now, 1, "Post"),
    )
    assert values(points.get_active_shifts(schedules, NOW + second / 2)) == [
        ("twice", 2, "Sooner")
    ]
