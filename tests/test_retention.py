"""Test that loads rewrite only affected buckets and that expiring old versions leaves the rest intact."""

import shutil
from pathlib import Path

import pytest

from crewmap.fleet.outcomes import get_driver_outcomes, get_vehicle_outcomes
from crewmap.plans import ingest, map_sync
from crewmap.storage.buckets import BucketedTable
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.versions import DraftVersion, VersionStore
from crewmap.streaming.upserts import TelematicsUpserts
from tests.brute_force import fleet
from tests.brute_force.state import FleetState
from tests.odd_world import NOW
from tests.support import InputDataset, assert_same_rows, values
from tests.test_streams import AVAILABILITY, CONTRACTOR, REPORTS, make_report


@pytest.fixture
def store(spark, tmp_path):
    """Create five versions of 40 counters. Each after the first increments a counter and appends a log segment."""
    store = VersionStore(spark, tmp_path)
    counters = spark.range(40).selectExpr("id", "0 AS n")
    store.apply_once(
        "start",
        lambda draft: BucketedTable(draft, "counters", "id").write(counters, None),
    )
    for key in (1, 1, 2, 1):
        store.apply("raise", lambda draft: increment_counter(draft, key))
    return store


def increment_counter(draft, key):
    table = BucketedTable(draft, "counters", "id")
    keys = draft.store.spark.range(key, key + 1, 1, 1)
    buckets = table.reached_by(keys)
    table.write(
        draft.read("counters", buckets).selectExpr("id", f"n + INT(id = {key}) AS n"),
        buckets,
    )
    SegmentedLog(draft, "raised").append(keys, "id")


def read_version_contents(version):
    return sorted(values(version["counters"])), sorted(
        values(SegmentedLog(version, "raised", "id BIGINT").read())
    )


def list_data_files(folder):
    return {f"file://{path}" for path in Path(folder).rglob("*.parquet")}


def get_input_files(*tables):
    return {file for table in tables for file in table.inputFiles()}


def test_table_rebuckets_on_growth_and_rejects_rows_outside_target_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("crewmap.storage.buckets.FEWEST_BUCKETS", 2)
    monkeypatch.setattr("crewmap.storage.buckets.ROWS_PER_BUCKET", 10)
    monkeypatch.setattr("crewmap.storage.buckets._SMALL_INPUT_BYTES", -1)
    draft = DraftVersion(VersionStore(spark, tmp_path), "run")
    table = BucketedTable(draft, "numbers", "id")
    for row_count, bucket_count in ((0, 2), (20, 2), (21, 8)):
        table.write(spark.range(row_count), None)
        assert len(draft.tables["numbers"].buckets) == bucket_count
        assert sorted(values(draft["numbers"], "id")) == list(range(row_count))
    with pytest.raises(ValueError, match="not to be replaced"):
        table.write(spark.range(21), [0])


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (ingest.ingest_telematics, ["telematics"]),
        (ingest.ingest_roster, ["roster"]),
        (map_sync.run_minute_cycle, ["availability", "contractor", "telematics"]),
    ],
)
def test_small_load_rewrites_only_affected_buckets(
    new_run, odd_world, tmp_path, job, feeds
):
    truck, van, *_ = (row for row in odd_world.tables["vehicles"] if row["asset_id"])
    vehicles = [
        {**row, "serial_no": "own"} if row is truck else row
        for row in odd_world.tables["vehicles"]
    ]
    external_id = next(
        row["external_id"] for row in odd_world.tables["drivers"] if row["external_id"]
    )
    # Synthetic responses with one record each.
    availability_xml = (
        "<Positions><Position><SerialNo>own</SerialNo></Position></Positions>"
    )
    contractor_json = '[{"Id": 7, "Status": {"Id": 1}, "LoggedInPerson": {"Id": 8, "Properties": ["Energimontør"]}}]'
    small_inputs = {
        REPORTS: [
            {
                **make_report(1, NOW, asset=van["asset_id"]),
                "driver": {"external_id": external_id},
            }
        ],
        AVAILABILITY: [{"payload_id": 1, "polled_at": NOW, "body": availability_xml}],
        CONTRACTOR: [{"payload_id": 1, "polled_at": NOW, "body": contractor_json}],
        "roster_files": [{"file_id": 1, "content": b"Telefon\n007\n"}],
    }
    dataset = InputDataset.write(
        tmp_path / "input", **{**odd_world.tables, **small_inputs, "vehicles": vehicles}
    )
    run = new_run(dataset.folder)
    before = ingest.adopt_state(run)
    job(run)
    after = run.store().latest()
    expected = FleetState(dataset.tables).take_feeds(dataset.tables, *feeds)
    for name in ("drivers", "vehicles"):
        assert (
            0
            < len(get_input_files(after[name]) - get_input_files(before[name]))
            <= len(feeds)
        )
        assert len(get_input_files(after[name])) > 12
    assert_same_rows(get_driver_outcomes(after), expected.driver_rows())
    assert_same_rows(
        get_vehicle_outcomes(after).drop("action"), expected.vehicle_rows()
    )

    after_empty_load = ingest.ingest_telematics(
        new_run(InputDataset.write(tmp_path / "idle").folder)
    )
    assert after_empty_load.tables == after.tables
    assert set(values(after_empty_load["vehicles"], "action")) == {"kept"}
