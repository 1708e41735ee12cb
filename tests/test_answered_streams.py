"""Tests that the map streams use only service-assigned object IDs. Service responses are mocked."""

import json
import re
from datetime import timedelta

import pytest

from crewmap.fleet.quarantine import QUARANTINE_SCHEMA
from crewmap.layer.requests import PublishedRequests
from crewmap.streaming.layer import ConfirmedMap, LayerEdits, Ticks
from tests.odd_world import NOW
from tests.support import values, write_table
from tests.test_sources import land
from tests.test_streams import REPORTS, LandingZone, make_report

TICKS = Ticks(NOW, timedelta(hours=1), grace=timedelta())
NORTH, SOUTH = 62.0, 59.0


class StreamScenario:
    """Test harness with two technicians, an empty layer, and a stream that is restarted on every tick."""

    def __init__(self, kind, new_run, folder, tables):
        technician = {"is_montor": 1, "prevent_update": 0}
        drivers = [
            {**technician, "driver_id": index, "external_id": name}
            for index, name in enumerate("ab")
        ]
        self.kind = kind
        self.new_run = new_run
        self.folder = folder
        self.landing = LandingZone(folder / "input", {**tables, "drivers": drivers})
        self.seen = set()
        self.times = TICKS.starting_at(NOW)
        self.calls = []

    def stream(self):
        return self.kind(
            self.new_run(self.landing.folder), TICKS, self.folder / "service"
        )

    def tick(self, **latitudes):
        """Land position reports, run a tick, and return the edits sent: asset IDs for adds, else object IDs."""
        tick_time = next(self.times)
        reports = [
            {
                **make_report(
                    10 * self.landing.landed + seq, tick_time, latitude, name
                ),
                "driver": {"external_id": name},
            }
            for seq, (name, latitude) in enumerate(latitudes.items())
        ]
        self.landing.land(REPORTS, reports)
        self.stream().catch_up().keep_time(tick_time)
        return self.sent()

    def sent(self):
        new_files = (
            set(self.folder.glob("output/edit_requests/run=*/*/*/*/part-*")) - self.seen
        )
        ids_by_op = {}
        self.seen |= new_files
        self.calls.append({})
        for file in new_files:
            op, self.calls[-1][op] = re.search(
                r"op=(\w+)/call_id=(\d+)", str(file)
            ).groups()
            if op == "delete":
                ids_by_op[op] = list(map(int, file.read_text().split(",")))
            else:
                features = [
                    feature["attributes"] for feature in json.loads(file.read_text())
                ]
                assert all(
                    feature.get("id") == feature.get("OBJECTID") for feature in features
                )
                ids_by_op[op] = [
                    feature.get("OBJECTID", feature["asset_id"]) for feature in features
                ]
        return ids_by_op

    def answer(self, tick_index, op, *results, body=None):
        """Write a mock response. Each result is an object ID (accepted), False (refused add) or None (pending)."""
        entries = [
            None if oid is None else {"objectId": oid or None, "success": bool(oid)}
            for oid in results
        ]
        filename = f"{self.calls[tick_index][op]}_{len(list(self.folder.glob('service/*/*')))}.json"
        land(
            self.folder,
            f"service/edit_answers/{filename}",
            {f"{op}Results": entries} if body is None else body,
        )

    def held(self):
        held_assets = values(self.stream().held_assets(), "tick", "asset_id")
        return sorted(
            ((tick - NOW) // TICKS.every, asset_id) for tick, asset_id in held_assets
        )

    def export(self, **object_ids):
        defaults = {"last_updated": 0, "visible": 1}
        rows = [
            {"object_id": oid, "attributes": {**defaults, "asset_id": asset}}
            for asset, oid in object_ids.items()
        ]
        write_table(
            self.landing.folder / "layer_features.parquet", "layer_features", rows
        )


@pytest.fixture
def scene_of(new_run, tmp_path, empty_world):
    return lambda kind: StreamScenario(kind, new_run, tmp_path, empty_world.tables)


def test_edits_to_new_feature_are_deferred_until_object_id_is_assigned(scene_of):
    scenario = scene_of(LayerEdits)
    assert scenario.tick(a=NORTH, b=NORTH) == {"add": ["a", "b"]}
    assert scenario.tick(a=NORTH, b=SOUTH) == {}
    assert scenario.tick(b=NORTH) == {"add": ["b"]}
    scenario.answer(0, "add", 501, 502)
    scenario.answer(2, "add", False)
    assert scenario.tick() == {"update": [501], "delete": [502], "add": ["b"]}
    assert scenario.tick(a=SOUTH) == {"delete": [501]}
    assert scenario.held() == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    assert set(values(scenario.stream().result(), "object_id", "attributes.id")) == {
        (None, None)
    }

    scenario.export(b=503)
    scenario.stream().reload_layer()
    assert scenario.tick() == {"update": [503]}


def test_confirmed_map_retries_refused_edits_and_defers_pending_assets(scene_of):
    scenario = scene_of(ConfirmedMap)
    assert scenario.tick(a=NORTH, b=NORTH) == {"add": ["a", "b"]}
    scenario.answer(0, "add", 501, None)
    assert scenario.tick(a=NORTH, b=NORTH) == {"update": [501]}
    scenario.answer(1, "update", body="")
    scenario.answer(0, "add", None, 502)
    assert scenario.tick(a=NORTH, b=SOUTH) == {"update": [501], "delete": [502]}
    scenario.answer(2, "update", 501)
    scenario.answer(2, "delete", body={"error": {"code": 503}})
    assert scenario.tick() == {"delete": [502]}

    # Out-of-order and duplicate responses must not revert the layer copy to an older state.
    scenario.answer(3, "delete", 502)
    scenario.answer(1, "update", 501)
    scenario.answer(0, "add", 501, 502)
    assert scenario.tick() == {}
    assert scenario.held() == [(1, "b")]
    outcomes = values(
        scenario.stream().result().where("object_id = 502").orderBy("tick"),
        "op",
        "outcome",
    )
    assert outcomes == [
        ("add", "accepted"),
        ("delete", "refused"),
        ("delete", "accepted"),
    ]
    quarantine_df = scenario.stream().run.outputs.read("quarantine", QUARANTINE_SCHEMA)
    assert values(quarantine_df, "feed", "source_id") == [
        ("answers", int(scenario.calls[1]["update"]))
    ]


def test_requests_are_sent_after_crash_and_export_recovers_lost_response(
    scene_of, monkeypatch
):
    scenario = scene_of(ConfirmedMap)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(PublishedRequests, "reveal", None)
        scenario.tick(a=NORTH, b=NORTH)
    assert scenario.sent() == {}
    assert scenario.tick() == {"add": ["a", "b"]}

    scenario.export(a=501)
    scenario.stream().reload_layer()
    assert scenario.tick() == {"update": [501]}
    adds_df = scenario.stream().result().where("op = 'add'").orderBy("pos")
    assert values(adds_df, "object_id", "outcome") == [
        (501, "accepted"),
        (None, "pending"),
    ]
    scenario.stream().reload_layer(forget_unanswered=True)
    assert scenario.tick() == {"update": [501], "add": ["b"]}
