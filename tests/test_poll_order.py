"""Test that the live map's merge and enrichment stay distributed and sort only order-dependent rows."""

from datetime import timedelta

from crewmap import schemas
from crewmap.fleet import interleaved
from crewmap.staff.matching import index_drivers_by_match_key
from crewmap.streaming.upserts import AllFeeds
from tests.odd_world import NOW
from tests.support import InputDataset, make_df, values


def make_report(minute, asset, serial):
    time = NOW + timedelta(minutes=minute)
    location = {"timestamp": time.isoformat()}
    unit = {"serial_number": serial}
    return {
        "seq": minute,
        "polled_at": time,
        "asset_id": asset,
        "location": location,
        "unit": unit,
    }


def availability(minute, **flags_by_serial):
    records = "".join(
        f"<Position><SerialNo>{serial}</SerialNo><DriverAvailable>{flag}</DriverAvailable></Position>"
        for serial, flag in flags_by_serial.items()
    )
    time = NOW + timedelta(minutes=minute)
    return {
        "payload_id": minute,
        "polled_at": time,
        "body": f"<Positions>{records}</Positions>",
    }


def test_sorts_only_reports_of_assets_that_swap_units(
    spark, new_run, tmp_path, monkeypatch
):
    sorted_assets = []
    original_value_runs = interleaved.value_runs

    def spy_value_runs(df, *args):
        sorted_assets.extend(values(df, "asset_id"))
        return original_value_runs(df, *args)

    monkeypatch.setattr(interleaved, "value_runs", spy_value_runs)
    stored = ("steady", "a"), ("swapping", "b"), ("refitted", "d")
    reported = (
        ("steady", "a"),
        ("swapping", "b"),
        ("steady", "a"),
        ("swapping", "c"),
        ("refitted", "e"),
    )
    dataset = InputDataset.write(
        tmp_path / "input",
        vehicles=[
            {"vehicle_id": n, "asset_id": asset, "serial_no": s}
            for n, (asset, s) in enumerate(stored)
        ],
        telematics_reports=[
            make_report(minute, *pair) for minute, pair in enumerate(reported, 2)
        ],
        availability_payloads=[
            availability(1, a=1, b=1, d=1),
            availability(9, b=0, d=0),
        ],
    )
    vehicles = AllFeeds(new_run(dataset.folder)).catch_up().finish().result()
    assert sorted(values(vehicles, "serial_no", "status")) == [
        (serial, "active") for serial in "ace"
    ]
    assert sorted_assets == ["swapping"] * 2


def test_driver_index_contains_only_employee_match_keys(spark):
    # The phone numbers are synthetic.
    drivers = (
        {"driver_id": number, "phone_number": f"{number:08d}"}
        for number in range(1, 101)
    )
    match_keys = make_df(
        spark, "rule STRING, match_key STRING", ("phone", "00000042"), ("phone", "7")
    )
    driver_index = index_drivers_by_match_key(
        make_df(spark, schemas.DRIVERS_SCHEMA, *drivers), match_keys
    )
    actual = values(driver_index, "match_key", "driver_id", "fitting_drivers")
    assert sorted(actual) == [("00000042", 42, 1), ("7", 7, 10)]
