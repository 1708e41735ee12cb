"""Tests for job outputs, failure recovery, idempotency and handling of missing input."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest

from crewmap import Rules, schemas
from crewmap.analytics.audits import find_integrity_violations
from crewmap.fleet.outcomes import get_driver_outcomes, get_vehicle_outcomes
from crewmap.fleet.quarantine import QUARANTINE_SCHEMA
from crewmap.fleet.state import Fleet
from crewmap.layer.edits import INSERT_ATTRIBUTES, summarize_edits
from crewmap.layer.requests import batch_edits, build_request_bodies
from crewmap.plans import Run, history, ingest, map_sync, settlement
from crewmap.plans.cycle import MinuteFeedsStep
from crewmap.queries.fleet import assign_surrogate_ids
from crewmap.sources.inputs import FEEDS, Inputs, MissingInputError
from tests.brute_force import feeds as brute_feeds
from tests.brute_force import fleet, layer, movement, staff
from tests.brute_force.state import FleetState
from tests.odd_world import NOW
from tests.support import (
    InputDataset,
    assert_same_rows,
    collect_rows,
    values,
    write_table,
)

LATER = NOW + timedelta(minutes=1)


def copy_dataset_without(dataset, excluded_table, folder):
    for name in schemas.TABLE_SCHEMAS.keys() - {excluded_table}:
        write_table(folder / f"{name}.parquet", name, dataset.tables[name])
    return folder


def make_report(seq, asset, latitude=62.0, time="2024-10-28T11:00:00Z"):
    location = {"latitude": latitude, "longitude": 6.0, "timestamp": time}
    return {"seq": seq, "polled_at": NOW, "asset_id": asset, "location": location}


def text_of(file):
    return (
        gzip.decompress(file.read_bytes()).decode()
        if file.suffix == ".gz"
        else file.read_text("utf-8")
    )


def read_lines(folder):
    texts = map(text_of, Path(folder).rglob("part-*"))
    return [line for text in texts for line in text.split("\n") if line]


@pytest.mark.parametrize(
    ("job", "missing"),
    [
        (map_sync.sync_telematics_to_map, "telematics_reports"),
        (map_sync.sync_telematics_to_map, "layer_features"),
        (map_sync.run_minute_cycle, "telematics_reports"),
        (map_sync.run_minute_cycle, "schedules"),
        (ingest.enrich_qualifications, "course_completions"),
        (ingest.rebuild_state, "safety_cards"),
        (ingest.ingest_roster, "vehicles"),
    ],
)
def test_missing_input_fails_before_any_write(
    new_run, odd_world, tmp_path, job, missing
):
    with pytest.raises(MissingInputError, match=missing):
        job(new_run(copy_dataset_without(odd_world, missing, tmp_path / "input")))
    assert [path.name for path in tmp_path.iterdir()] == ["input"]


def test_empty_fleet_requires_explicit_initialization(new_run, odd_world, tmp_path):
    write_table(
        tmp_path / "input" / "roster_files.parquet",
        "roster_files",
        odd_world.tables["roster_files"],
    )
    run = new_run(tmp_path / "input")
    with pytest.raises(MissingInputError, match="drivers"):
        ingest.ingest_roster(run)
    ingest.start_empty(run)
    expected = fleet.ingest_roster({**odd_world.tables, "drivers": [], "vehicles": []})
    assert_same_rows(get_vehicle_outcomes(ingest.ingest_roster(run)), expected)


def test_cycle_resumes_after_failure_between_feeds(new_run, odd_world, monkeypatch):
    def simulate_crash(*_):
        raise OSError("power cut")

    run = new_run(odd_world.folder)
    tables = odd_world.tables
    initial_version = ingest.adopt_state(run)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Fleet, "write_vehicles", simulate_crash)
        map_sync.run_minute_cycle(run)
    assert run.store().latest_number() == initial_version.number
    assert_same_rows(
        get_vehicle_outcomes(run.store().latest()), FleetState(tables).vehicle_rows()
    )

    # The resumed run must not re-read feeds that were read before the failure.
    monkeypatch.setattr(MinuteFeedsStep, "read", simulate_crash)
    edits_df = map_sync.run_minute_cycle(run)

    expected = FleetState(tables).take_feeds(
        tables, "availability", "contractor", "telematics"
    )
    assert run.store().latest_number() == initial_version.number + 1
    assert_same_rows(summarize_edits(edits_df), layer.run_minute_cycle(tables))
    assert_same_rows(get_driver_outcomes(run.store().latest()), expected.driver_rows())
    assert_same_rows(
        get_vehicle_outcomes(run.store().latest()).drop("action"),
        expected.vehicle_rows(),
    )
    quarantine_df = (
        run.outputs.read("quarantine", QUARANTINE_SCHEMA)
        .where("feed != 'map'")
        .drop("raw", "run")
    )
    expected_rejects = brute_feeds.quarantine_bad_rows(tables)
    assert_same_rows(
        quarantine_df, [row for row in expected_rejects if row["feed"] != "roster"]
    )


def test_rerun_is_idempotent_and_later_run_updates_state(new_run, odd_world):
    first = ingest.ingest_roster(new_run(odd_world.folder))
    assert ingest.ingest_roster(new_run(odd_world.folder)).number == first.number
    second = ingest.ingest_roster(new_run(odd_world.folder, LATER))

    def count_technicians_without_company(version):
        return (
            version["drivers"]
            .where("job_position = 'Montør' AND company IS NULL")
            .count()
        )

    assert count_technicians_without_company(first) > 0
    assert count_technicians_without_company(second) == 0
    assert "inserted" not in values(second["drivers"], "action")
    assert sorted(values(second["drivers"], "driver_id")) == sorted(
        values(first["drivers"], "driver_id")
    )


def test_new_input_is_merged_at_same_or_earlier_run_time(new_run, tmp_path):
    batches = {
        "first": (NOW, [make_report(5, "a"), make_report(6, None)]),
        "same time": (NOW, [make_report(7, "b"), make_report(8, None)]),
        "backfill": (NOW - timedelta(hours=1), [make_report(1, "a", latitude=63.0)]),
    }
    runs = [
        new_run(
            InputDataset.write(tmp_path / name, telematics_reports=reports).folder, time
        )
        for name, (time, reports) in batches.items()
    ]
    assert [ingest.ingest_telematics(run).number for run in (*runs, runs[0])] == [
        1,
        2,
        3,
        1,
    ]
    assert sorted(values(runs[0].fleet().vehicles, "asset_id", "latitude")) == [
        ("a", 63),
        ("b", 62),
    ]
    assert sorted(
        values(runs[0].outputs.read("quarantine", QUARANTINE_SCHEMA), "source_id")
    ) == [6, 8]


def test_cycle_writes_each_table_once_and_settlement_records_outcomes(
    spark, new_run, odd_world, tmp_path
):
    run = new_run(odd_world.folder)
    edits_df = map_sync.run_minute_cycle(run)
    assert [
        len(list(tmp_path.glob(f"state/fleet/tables/{name}/*")))
        for name in ("drivers", "vehicles")
    ] == [1, 1]
    assert map_sync.read_pending_edits(run).count() == edits_df.count()

    (call_id,) = set(
        values(map_sync.read_pending_edits(run).where("op = 'update'"), "call_id")
    )
    first_id, *other_ids = values(edits_df.where("op = 'update'"), "object_id")
    response_path = tmp_path / "answers" / "edit_answers" / f"{call_id}.json"
    response_path.parent.mkdir(parents=True)
    partial_response = json.dumps(
        {"updateResults": [{"objectId": first_id, "success": True}]}
    )
    for time, content, outcomes in (
        (NOW, "", ("unreadable", "unreadable")),
        (LATER, partial_response, ("succeeded", "unanswered")),
    ):
        response_path.write_text(content)
        settlement_run = Run(
            spark, run.outputs.root, tmp_path / "state", tmp_path / "settled", time
        )
        settlement.settle_requests(settlement_run, tmp_path / "answers")
        outcomes_df = settlement.get_outbox(settlement_run).outcomes()
        expected = [
            (first_id, outcomes[0]),
            *((object_id, outcomes[1]) for object_id in other_ids),
        ]
        assert sorted(values(outcomes_df, "object_id", "outcome")) == sorted(expected)
        quarantined_ids = values(
            settlement_run.outputs.read("quarantine", QUARANTINE_SCHEMA), "source_id"
        )
        assert quarantined_ids == [call_id]


def test_repair_is_idempotent_and_does_not_release_ids(new_run, odd_world):
    run = new_run(odd_world.folder)
    tables = odd_world.tables
    merged_ids = values(
        ingest.repair_state(run).where("action = 'merged' AND entity = 'vehicle'"),
        "row_id",
    )
    removed_df = run.outputs.read("removed_vehicles", schemas.VEHICLES_SCHEMA).drop(
        "run"
    )
    assert merged_ids
    assert_same_rows(
        removed_df,
        [row for row in tables["vehicles"] if row["vehicle_id"] in merged_ids],
    )

    state = run.fleet()
    empty_features_df = run.inputs["layer_features"].limit(0)
    violations = collect_rows(
        find_integrity_violations(state.drivers, state.vehicles, empty_features_df)
    )
    assert not {"repeated_key", "unknown_driver"} & {
        value for row in violations for value in row.values()
    }
    assert state.used_ids()[0] == max(
        row["driver_id"] or 0 for row in tables["drivers"] + tables["vehicles"]
    )
    assert set(
        values(ingest.repair_state(new_run(odd_world.folder, LATER)), "action")
    ) == {"kept"}


def test_surrogate_ids_are_unused_deterministic_and_match_merge(
    spark, new_run, odd_world, settings
):
    tables = odd_world.tables
    planned_ids = {
        (e, key): n
        for e, key, _, n in values(assign_surrogate_ids(spark, odd_world.folder))
    }
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    state = ingest.ingest_telematics(new_run(odd_world.folder))

    assigned_ids = {}
    for entity, key in (("driver", "external_id"), ("vehicle", "asset_id")):
        inserted_ids = dict(
            values(
                state[f"{entity}s"].where("action = 'inserted'"), key, f"{entity}_id"
            )
        )
        existing_ids = [
            row.get(f"{entity}_id") or 0
            for row in tables["drivers"] + tables["vehicles"]
        ]
        assert min(inserted_ids.values()) > max(existing_ids)
        assert len(set(inserted_ids.values())) == len(inserted_ids)
        assigned_ids |= {
            (entity, natural_key): new_id
            for natural_key, new_id in inserted_ids.items()
        }
    assert assigned_ids == planned_ids


def test_rebuild_ignores_stored_rows_without_reusing_their_ids(new_run, odd_world):
    run = new_run(odd_world.folder)
    ingest.adopt_state(run)
    state = ingest.rebuild_state(run)
    drivers = collect_rows(state["drivers"])
    vehicles = collect_rows(state["vehicles"])
    for rows, key_columns in (
        (drivers, ("driver_id", "external_id")),
        (vehicles, ("vehicle_id", "asset_id")),
    ):
        assert all(
            len({row[column] for row in rows}) == len(rows) for column in key_columns
        )
    driver_ids = {row["driver_id"] for row in drivers}
    assert {row["driver_id"] for row in vehicles} <= driver_ids | {None}
    assert min(driver_ids) > max(
        row["driver_id"] for row in odd_world.tables["drivers"]
    )


def test_changed_statuses_and_locked_employees_are_reported(new_run, odd_world):
    run = new_run(odd_world.folder)
    tables = odd_world.tables
    refreshed = ingest.refresh_availability(run)
    enriched = ingest.enrich_qualifications(run)
    changed_df = run.outputs.read(
        "changed_statuses", "vehicle_id BIGINT, serial_no STRING, new_status STRING"
    )
    assert_same_rows(
        changed_df.selectExpr("vehicle_id", "serial_no", "new_status AS status"),
        [row for row in fleet.refresh_availability(tables) if row["changed"]],
    )
    assert_same_rows(
        run.outputs.read("locked_employees", "seq BIGINT, driver_id BIGINT").drop(
            "run"
        ),
        [
            row
            for row in staff.match_employee_driver(tables)
            if row["outcome"] == "locked"
        ],
    )
    assert enriched.tables["vehicles"] == refreshed.tables["vehicles"]


def test_point_without_timestamp_is_quarantined_and_keeps_its_feature(
    new_run, tmp_path
):
    dataset = InputDataset.write(
        tmp_path / "input",
        drivers=[{"driver_id": 1, "external_id": "a", "is_montor": 1}],
        vehicles=[
            {
                "vehicle_id": 7,
                "asset_id": "van",
                "driver_id": 1,
                "latitude": 62,
                "longitude": 6,
            }
        ],
        layer_features=[
            {
                "object_id": 3,
                "attributes": {"asset_id": "van", "last_updated": 0, "visible": 0},
            }
        ],
    )
    run = new_run(dataset.folder)
    assert map_sync.reconcile_layer(run).count() == 0
    assert values(
        run.outputs.read("quarantine", QUARANTINE_SCHEMA), "source_id", "reason"
    ) == [(7, "no_time")]


def test_requests_serialize_nulls_and_are_partitioned_by_run(
    new_run, odd_world, tmp_path
):
    run = new_run(odd_world.folder, rules=Rules(object_id_field="FID"))
    for _ in range(2):
        map_sync.publish_layer_edits(run)
    (run_dir,) = tmp_path.glob("output/edit_requests/run=*")
    (adds,), (deletes,), (updates,) = (
        read_lines(run_dir / f"send_order={n}") for n in (1, 2, 3)
    )
    assert {tuple(feature["attributes"]) for feature in json.loads(adds)} == {
        INSERT_ATTRIBUTES
    }
    assert {tuple(f["attributes"]) for f in json.loads(updates)} == {
        ("FID", *schemas.FEATURE_ATTRIBUTES)
    }
    assert ":null" in updates
    assert all(map(str.isdigit, deletes.split(",")))

    stale_dataset = InputDataset.write(
        tmp_path / "input", layer_features=[{"object_id": 5}]
    )
    map_sync.publish_layer_edits(new_run(stale_dataset.folder, LATER))
    (later_run_dir,) = set(tmp_path.glob("output/edit_requests/run=*")) - {run_dir}
    assert read_lines(later_run_dir) == ["5"]
    assert [path.name for path in later_run_dir.glob("send_order=*")] == [
        "send_order=2"
    ]
    assert sorted(read_lines(run_dir)) == sorted([adds, deletes, updates])


def test_requests_respect_max_batch_size(new_run, odd_world):
    edits_df = map_sync.reconcile_layer(new_run(odd_world.folder))
    bodies = values(
        build_request_bodies(batch_edits(edits_df, 1, most_edits=3)), "op", "body"
    )
    batch_sizes = [
        len(body.split(",") if op == "delete" else json.loads(body))
        for op, body in bodies
    ]
    assert max(batch_sizes) == 3
    assert sum(batch_sizes) == edits_df.count()


def test_layer_copy_converges_and_never_reuses_ids(new_run, odd_world):
    first_version = map_sync.update_layer_copy(new_run(odd_world.folder))
    assert (
        map_sync.update_layer_copy(new_run(odd_world.folder)).number
        == first_version.number
    )
    added_ids = values(first_version["layer"].where("action = 'added'"), "object_id")
    assert len(set(added_ids)) == len(added_ids)
    assert min(added_ids) > max(
        row["object_id"] for row in odd_world.tables["layer_features"]
    )

    second_layer_df = map_sync.update_layer_copy(
        new_run(odd_world.folder, NOW + timedelta(microseconds=1))
    )["layer"]
    assert sorted(values(second_layer_df, "object_id")) == sorted(
        values(first_version["layer"], "object_id")
    )
    assert set(
        values(second_layer_df.where("action != 'kept'"), "attributes.visible")
    ) <= {0}


def test_late_reports_merge_without_rewriting_date_partitions(
    spark, new_run, odd_world, tmp_path
):
    def load_and_verify(name, reports):
        dataset = InputDataset.write(tmp_path / name, telematics_reports=reports)
        loaded_reports.extend(dataset.tables["telematics_reports"])
        history_df = history.load_position_history(new_run(dataset.folder))
        assert_same_rows(
            history_df,
            movement.position_history({"telematics_reports": loaded_reports}),
        )
        tables_dir = f"{tmp_path}/output/position_history/tables"
        return spark.read.parquet(tables_dir, recursiveFileLookup=True).count()

    loaded_reports = []
    reports = sorted(odd_world.tables["telematics_reports"], key=lambda row: row["seq"])
    load_and_verify(
        "even", [make_report(1, "van", time="2024-05-31T22:00:00Z"), *reports[::2]]
    )
    rows_written = load_and_verify("odd", reports[1::2])
    assert load_and_verify("again", reports) == rows_written
    assert load_and_verify("late", [make_report(2, "van")]) == rows_written + 1

    compacted_df = history.compact_position_history(new_run(odd_world.folder))
    assert_same_rows(
        compacted_df, movement.position_history({"telematics_reports": loaded_reports})
    )
    partitions = [
        Path(folder).name
        for folder in {file.rpartition("/")[0] for file in compacted_df.inputFiles()}
    ]
    assert (
        len(set(partitions)) == len(partitions)
        and "local_date=2024-06-01" in partitions
    )


def test_responses_are_archived_once_byte_for_byte_and_can_be_replayed(
    spark, new_run, odd_world, tmp_path
):
    tables = odd_world.tables
    table_names = ("contractor_payloads", "availability_payloads", "roster_files")
    subset = InputDataset.write(
        tmp_path / "some", **{name: tables[name][::2] for name in table_names}
    )
    for dataset in (subset, odd_world, subset):
        archived_df = history.archive_responses(new_run(dataset.folder))
    metadata_df = archived_df.selectExpr(
        "feed", "file_id AS source_id", "received_at", "sha256"
    )
    assert_same_rows(metadata_df, brute_feeds.archive_raw_responses(tables))

    # Synthetic responses: one with a field not in the schema, one truncated mid UTF-8 character, and one empty.
    bodies = [
        b'{"items": [{"asset_id": "van", "location": {}, "new": 1}]}',
        b'{"items": ["\xc3',
        b"",
    ]
    (tmp_path / "raw" / "telematics_reports").mkdir(parents=True)
    for file_id, body in enumerate(bodies):
        (tmp_path / "raw" / "telematics_reports" / f"{file_id}.json").write_bytes(body)
    archived_df = history.archive_responses(new_run(tmp_path / "raw"))
    assert (
        values(archived_df.where("feed = 'telematics'").orderBy("file_id"), "content")
        == bodies
    )

    replay_run = Run(
        spark, tmp_path / "output", tmp_path / "replayed", tmp_path / "elsewhere", NOW
    )
    assert_same_rows(replay_run.inputs["roster_files"], tables["roster_files"])
    ingest.start_empty(replay_run)
    assert values(ingest.ingest_telematics(replay_run)["vehicles"], "asset_id") == [
        "van"
    ]


def test_failed_archive_write_preserves_previous_archive(spark, new_run, odd_world):
    run = new_run(odd_world.folder)
    archived_count = history.archive_reports(run).count()
    failing_expr = "IF(seq IS NULL, vin, raise_error('power cut')) AS vin"
    run.inputs["telematics_reports"] = run.inputs["telematics_reports"].selectExpr(
        "* EXCEPT (vin)", failing_expr
    )
    with pytest.raises(Exception, match="power cut"):
        history.archive_reports(run)
    assert (
        Inputs(spark, run.outputs.root)["telematics_reports"].count() == archived_count
    )


def test_archive_preserves_all_fields_and_can_be_replayed(
    spark, new_run, odd_world, sample_world
):
    history.archive_reports(new_run(sample_world.folder))
    run = new_run(odd_world.folder)
    history.archive_reports(run)

    lines = read_lines(run.outputs.path("telematics_archive"))
    assert any("Åse" in line for line in lines)
    for items in (json.loads(line)["items"] for line in lines):
        assert len({item["polled_at"] for item in items}) == 1
        assert [item["seq"] for item in items] == sorted(
            {item["seq"] for item in items}
        )
    replayed_df = Inputs(spark, run.outputs.root)["telematics_reports"]
    assert collect_rows(replayed_df.orderBy("seq")) == brute_feeds.reports_in_order(
        odd_world.tables
    )


def test_archive_meets_min_compression_ratio(spark, new_run, tmp_path):
    reports = [
        make_report(seq, f"van {seq % 50}", 62 + seq / 1e4) for seq in range(500)
    ]
    run = new_run(
        InputDataset.write(tmp_path / "input", telematics_reports=reports).folder
    )
    assert sorted(values(history.archive_reports(run), "seq")) == list(range(500))
    files = list(Path(run.outputs.path("telematics_archive")).rglob("part-*"))
    assert 5 * sum(file.stat().st_size for file in files) < sum(
        len(text_of(file)) for file in files
    )


def test_quarantine_deduplicates_across_reruns_jobs_and_overlapping_input(
    spark, new_run, odd_world, tmp_path
):
    subset = InputDataset.write(
        tmp_path / "some",
        **{name: odd_world.tables[name][::2] for name in FEEDS.values()},
    )
    ingest.check_feeds(new_run(subset.folder))
    ingest.refresh_availability(new_run(odd_world.folder))
    ingest.check_feeds(new_run(odd_world.folder))
    paths_before = set(tmp_path.glob("output/**"))
    expected = brute_feeds.quarantine_bad_rows(odd_world.tables)

    assert_same_rows(
        ingest.check_feeds(new_run(odd_world.folder, LATER)).drop("raw"), expected
    )
    assert set(tmp_path.glob("output/**")) == paths_before
    quarantine_df = spark.read.parquet(f"{tmp_path}/output/quarantine")
    assert_same_rows(
        quarantine_df.select("feed", "source_id", "pos", "reason"), expected
    )
    assert len(list(tmp_path.glob("output/quarantine/feed=*"))) == 4


def test_archive_deduplicates_responses_redelivered_on_another_day(new_run, tmp_path):
    batches = [
        {"7_20241027T120000Z": "[]"},
        {"7_20241028T120000Z": "[]", "8": "[1]", "8_again": "[1]"},
    ]
    for batch_id, files in enumerate([*batches, {"7": "[]"}, {"8": "[2]"}]):
        (tmp_path / f"{batch_id}/contractor_payloads").mkdir(parents=True)
        for name, body in files.items():
            (tmp_path / f"{batch_id}/contractor_payloads/{name}.json").write_text(body)
        archived_df = history.archive_responses(new_run(tmp_path / str(batch_id)))
    assert sorted(values(archived_df, "file_id", "content")) == [
        (7, b"[]"),
        (8, b"[1]"),
        (8, b"[2]"),
    ]


def test_output_path_must_differ_from_input_path(new_run, tmp_path):
    with pytest.raises(ValueError, match="input location"):
        new_run(tmp_path / "output")
