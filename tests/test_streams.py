"""Tests that streaming results do not depend on micro-batch boundaries, interruptions or restarts."""

import os
from datetime import timedelta
from itertools import pairwise

import pytest

from crewmap import Rules, schemas
from crewmap.fleet.outcomes import get_driver_outcomes
from crewmap.fleet.quarantine import QUARANTINE_SCHEMA
from crewmap.layer.edits import summarize_edits, flat
from crewmap.plans import ingest
from crewmap.storage.versions import DraftVersion
from crewmap.streaming.alerts import MovingWhileInactive, SilenceAlerts
from crewmap.streaming.layer import LayerEdits, LiveMap, Ticks
from crewmap.streaming.positions import (
    GeofenceCrossings,
    LatestPositions,
    PositionWindows,
)
from crewmap.streaming.upserts import (
    AllFeeds,
    ContractorUpserts,
    StatusChanges,
    TelematicsUpserts,
)
from tests.brute_force import feeds, fleet, movement, streams
from tests.odd_world import NOW, TIME_WINDOW_STARTS
from tests.support import assert_same_rows, collect_rows, values, write_table

REPORTS = "telematics_reports"
CONTRACTOR = "contractor_payloads"
AVAILABILITY = "availability_payloads"
NUM_CHUNKS = 3


class LandingZone:
    """An input folder that receives the per-minute feeds incrementally, one chunk at a time."""

    def __init__(self, folder, tables):
        self.folder = folder
        self.tables = tables
        self.landed = 0
        for name in schemas.TABLE_SCHEMAS.keys() - {REPORTS, CONTRACTOR, AVAILABILITY}:
            write_table(folder / f"{name}.parquet", name, tables[name])

    def land(self, feed, rows):
        self.landed += 1
        path = self.folder / f"{feed}.parquet" / f"{self.landed}.parquet"
        write_table(path, feed, rows)
        os.utime(path, (self.landed, self.landed))

    def pieces(self, feed, by_time=False):
        """Return the sorted feed in chunks that split polls and duplicate one telematics report per boundary."""
        seq_col = "seq" if feed == REPORTS else "payload_id"
        rows = sorted(
            self.tables[feed],
            key=lambda row: (by_time and row["polled_at"], row[seq_col]),
        )
        boundaries = [len(rows) * i // NUM_CHUNKS for i in range(NUM_CHUNKS + 1)]
        return [
            rows[start : end + (feed == REPORTS)] for start, end in pairwise(boundaries)
        ]


@pytest.fixture
def landing(tmp_path, odd_world):
    return LandingZone(tmp_path / "input", odd_world.tables)


def make_report(seq, time, latitude=62.0, asset="new van"):
    location = {"latitude": latitude, "longitude": 6.0, "timestamp": time.isoformat()}
    return {"seq": seq, "polled_at": time, "asset_id": asset, "location": location}


def read_quarantine(run, feed):
    return (
        run.outputs.read("quarantine", QUARANTINE_SCHEMA)
        .where(f"feed = '{feed}'")
        .drop("raw", "run")
    )


def rejects(tables, feed):
    return [row for row in feeds.quarantine_bad_rows(tables) if row["feed"] == feed]


@pytest.mark.parametrize(
    ("job", "feed", "by_time"),
    [
        (ContractorUpserts, CONTRACTOR, False),
        (StatusChanges, AVAILABILITY, False),
        (GeofenceCrossings, REPORTS, False),
        (LatestPositions, REPORTS, False),
        (SilenceAlerts, REPORTS, True),
    ],
)
def test_result_matches_reference_when_restarted_after_each_chunk(
    new_run, landing, job, feed, by_time
):
    for chunk in landing.pieces(feed, by_time):
        landing.land(feed, chunk)
        stream = job(new_run(landing.folder)).catch_up()
    assert stream.store.latest().position(job.name) == NUM_CHUNKS - 1
    assert_same_rows(
        stream.result(), getattr(streams, f"stream_{job.name}")(landing.tables)
    )


def test_telematics_upserts_preserve_ids_and_ignore_redelivered_chunk(new_run, landing):
    run, (first_chunk, *remaining_chunks) = new_run(landing.folder), landing.pieces(
        REPORTS
    )
    landing.land(REPORTS, first_chunk)
    first_version = TelematicsUpserts(run).catch_up().store.latest()
    for chunk in (*remaining_chunks, first_chunk):
        landing.land(REPORTS, chunk)
    stream = TelematicsUpserts(run).catch_up(files_per_batch=1)

    final_version = stream.store.latest()
    assert final_version.number == NUM_CHUNKS + 1
    assert_same_rows(stream.result(), fleet.ingest_telematics(landing.tables))
    assert_same_rows(
        get_driver_outcomes(final_version),
        fleet.merge_drivers_telematics(landing.tables),
    )
    assert_same_rows(
        read_quarantine(run, "telematics"), rejects(landing.tables, "telematics")
    )
    for table, *key_cols in (
        ("drivers", "driver_id", "external_id"),
        ("vehicles", "vehicle_id", "asset_id"),
    ):
        keys = dict(values(final_version[table], *key_cols))
        assert len(keys) == final_version[table].count()
        assert dict(values(first_version[table], *key_cols)).items() <= keys.items()


def test_windows_close_once_and_out_of_tolerance_fixes_go_to_side_output(
    spark, new_run, landing
):
    run = new_run(landing.folder)
    for chunk in landing.pieces(REPORTS, by_time=True):
        landing.land(REPORTS, chunk)
        stream = PositionWindows(run).catch_up()
    expected = streams.stream_position_windows(landing.tables)
    assert_same_rows(stream.result(), expected)
    output_df = spark.read.parquet(run.outputs.path(stream.name))
    assert_same_rows(output_df.drop("run"), expected)
    assert 0 < output_df.where("run = 'open'").count() < len(expected)
    fixes = movement.fixes(landing.tables)
    out_of_tolerance = [
        fix
        for fix in fixes
        if abs(fix["polled_at"] - fix["fix_time"]) > timedelta(hours=1)
    ]
    assert_same_rows(
        spark.read.parquet(run.outputs.path(stream.SET_ASIDE)).drop("run", "reason"),
        out_of_tolerance,
    )

    landing.land(REPORTS, [make_report(-1, TIME_WINDOW_STARTS[0])])
    assert_same_rows(stream.catch_up().result(), expected)
    late_df = spark.read.parquet(run.outputs.path(stream.SET_ASIDE)).where(
        "reason = 'late'"
    )
    assert values(late_df, "seq") == [-1]


def test_allowed_poll_lateness_is_configurable(new_run, landing):
    landing.land(REPORTS, [make_report(0, NOW)])
    landing.land(
        REPORTS, [make_report(hours, NOW - timedelta(hours=hours)) for hours in (3, 4)]
    )
    run = new_run(landing.folder, rules=Rules(late_poll_seconds=3 * 3600))
    window_starts = values(
        PositionWindows(run).catch_up(files_per_batch=1).result(), "window_start"
    )
    assert sorted(window_starts) == [NOW - timedelta(hours=3), NOW]


def test_open_window_state_has_one_row_per_vehicle_regardless_of_report_count(
    new_run, landing
):
    landing.land(REPORTS, [make_report(seq, NOW) for seq in range(-100, 100)])
    landing.land(REPORTS, [make_report(seq, NOW) for seq in range(-150, 150)])
    stream = PositionWindows(new_run(landing.folder)).catch_up(files_per_batch=1)
    assert values(stream.result(), "reports", "assets") == [(300, 1)]
    assert stream.store.latest()["open_windows"].count() == 1


@pytest.mark.parametrize(
    ("ahead", "behind"), [(REPORTS, AVAILABILITY), (AVAILABILITY, REPORTS)]
)
def test_moving_while_inactive_is_independent_of_feed_arrival_order(
    spark, new_run, landing, ahead, behind
):
    landing.land(ahead, landing.tables[ahead])
    for chunk in landing.pieces(behind, by_time=True):
        landing.land(behind, chunk)
    stream = MovingWhileInactive(new_run(landing.folder)).catch_up(files_per_batch=1)
    assert_same_rows(
        stream.result(), streams.stream_moving_while_inactive(landing.tables)
    )
    record_keys = values(
        spark.read.parquet(stream.store.folder.path("tables/records/*")),
        "payload_id",
        "pos",
    )
    assert len(set(record_keys)) == len(record_keys)


def test_all_feeds_stream_waits_for_slowest_feed(new_run, landing):
    run = new_run(landing.folder)
    landing.land(CONTRACTOR, landing.tables[CONTRACTOR])
    delayed_chunks = [[], *landing.pieces(AVAILABILITY, by_time=True)]
    for reports, payloads in zip(
        [*landing.pieces(REPORTS, by_time=True), []], delayed_chunks
    ):
        landing.land(REPORTS, reports)
        landing.land(AVAILABILITY, payloads)
        stream = AllFeeds(run).catch_up()
    final_version = stream.finish().store.latest()

    expected = streams.state_after_all_feeds(landing.tables)
    assert_same_rows(stream.result().drop("action"), expected.vehicle_rows())
    assert_same_rows(get_driver_outcomes(final_version), expected.driver_rows())
    for feed in ("telematics", "availability"):
        assert_same_rows(read_quarantine(run, feed), rejects(landing.tables, feed))
    assert "foreign_driver" in values(read_quarantine(run, "contractor"), "reason")
    assert stream.finish().store.latest_number() == final_version.number


def test_ticks_run_with_and_without_new_reports(new_run, landing):
    schedule = Ticks(
        first=TIME_WINDOW_STARTS[0] + timedelta(hours=1),
        every=timedelta(hours=11.5),
        last=NOW,
    )
    for chunk in landing.pieces(REPORTS, by_time=True):
        landing.land(REPORTS, chunk)
        stream = LayerEdits(new_run(landing.folder), schedule).catch_up()
    tick_times = list(schedule.starting_at(schedule.first))
    assert set(values(stream.result(), "tick")) == set(tick_times[:-1])
    summary_df = summarize_edits(stream.finish().result(), "tick")
    assert_same_rows(summary_df, streams.stream_layer_edits(landing.tables, tick_times))
    assert set(values(stream.result(since=tick_times[-2]), "tick")) == set(
        tick_times[-2:]
    )


def test_live_map_is_unaffected_by_feed_lag_and_writes_requests_per_tick(
    spark, new_run, landing
):
    run = new_run(landing.folder)
    schedule = Ticks(NOW - timedelta(hours=12), timedelta(hours=12), last=NOW)
    landing.land(CONTRACTOR, landing.tables[CONTRACTOR])
    landing.land(REPORTS, landing.tables[REPORTS])
    for chunk in landing.pieces(AVAILABILITY, by_time=True):
        landing.land(AVAILABILITY, chunk)
        stream = LiveMap(run, schedule).catch_up()
    expected = streams.stream_live_map(landing.tables, [schedule.first, NOW])
    assert_same_rows(flat(stream.finish().result()).drop("id"), expected)
    unresolved_edits = [
        row for row in expected if row["op"] != "add" and row["object_id"] is None
    ]
    for tick in (schedule.first, NOW):
        requested_df = stream.requests.edits(
            stream.requests.issue_of(stream.tick_part(tick), tick)
        )
        sendable_edits = [
            row
            for row in expected
            if row["tick"] == tick and row not in unresolved_edits
        ]
        assert_same_rows(
            flat(requested_df).select("op", "object_id", "x"), sendable_edits
        )
    assert_same_rows(stream.held_assets().select("tick", "asset_id"), unresolved_edits)


def test_stream_state_survives_update_by_another_writer(new_run, landing):
    run = new_run(landing.folder)
    vehicle = next(row for row in landing.tables["vehicles"] if row["asset_id"])
    old_reports = [make_report(1, NOW), make_report(2, NOW, asset=vehicle["asset_id"])]
    landing.land(
        REPORTS,
        [
            *old_reports,
            make_report(3, NOW, 63.0),
            make_report(4, NOW, 63.0, vehicle["asset_id"]),
        ],
    )
    landing.land(AVAILABILITY, landing.tables[AVAILABILITY])
    rows_before = collect_rows(TelematicsUpserts(run).catch_up().result())
    assert {row["action"] for row in rows_before} == {"kept", "updated", "inserted"}

    ingest.refresh_availability(run)
    assert_same_rows(TelematicsUpserts(run).result().drop("status"), rows_before)
    landing.land(REPORTS, old_reports)
    assert_same_rows(
        TelematicsUpserts(run).catch_up().result().drop("status"), rows_before
    )


@pytest.mark.parametrize("published", [False, True])
def test_micro_batch_that_fails_before_or_after_publish_is_applied_once(
    new_run, landing, monkeypatch, published
):
    first_chunk, second_chunk, third_chunk = landing.pieces(REPORTS)
    landing.land(REPORTS, first_chunk)
    stream = GeofenceCrossings(new_run(landing.folder)).catch_up()
    original_publish = DraftVersion.publish

    def publish_with_failure(draft):
        if published:
            original_publish(draft)
        raise OSError("power cut")

    landing.land(REPORTS, second_chunk)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(DraftVersion, "publish", publish_with_failure)
        stream.catch_up()
    committed_reports = first_chunk + second_chunk if published else first_chunk
    assert_same_rows(
        stream.result(), streams.stream_geofence_crossings({REPORTS: committed_reports})
    )

    landing.land(REPORTS, third_chunk)
    assert_same_rows(
        stream.catch_up().result(), streams.stream_geofence_crossings(landing.tables)
    )
    assert stream.store.latest_number() == NUM_CHUNKS


def test_silence_alert_opens_before_vehicle_reports_again(new_run, landing):
    def ingest_report(asset, hours):
        report = {
            "seq": landing.landed,
            "asset_id": asset,
            "polled_at": NOW + timedelta(hours=hours),
        }
        landing.land(REPORTS, [report])
        return values(
            SilenceAlerts(new_run(landing.folder)).catch_up().result(),
            "asset_id",
            "heard_again",
        )

    assert ingest_report("van", 0) == []
    assert ingest_report(None, 2) == []
    assert ingest_report(None, 2.01) == [("van", None)]
    assert ingest_report("van", 3) == [("van", NOW + timedelta(hours=3))]


def test_batch_job_update_between_micro_batches_is_preserved(new_run, landing):
    run, (first_chunk, second_chunk, _) = new_run(landing.folder), landing.pieces(
        AVAILABILITY
    )
    landing.land(AVAILABILITY, first_chunk)
    StatusChanges(run).catch_up()
    after_roster_df = ingest.ingest_roster(run)["vehicles"]
    landing.land(AVAILABILITY, second_chunk)
    final_df = StatusChanges(run).catch_up().store.latest()["vehicles"]
    assert sorted(values(final_df, "vehicle_id")) == sorted(
        values(after_roster_df, "vehicle_id")
    )
    assert final_df.count() > len(landing.tables["vehicles"])
