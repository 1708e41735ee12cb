"""Test that each send attempt is matched to its own response. Payloads are synthetic, some deliberately malformed."""

import json
from datetime import timedelta

import pytest

from crewmap import schemas
from crewmap.fleet.quarantine import QUARANTINE_SCHEMA
from crewmap.layer.outbox import Outbox
from crewmap.layer.requests import PublishedRequests, batch_edits
from crewmap.plans import Run, map_sync, settlement
from crewmap.queries import layer
from crewmap.sources.inputs import MissingInputError
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.versions import DraftVersion
from tests.odd_world import NOW
from tests.support import make_df, values
from tests.test_sources import land


def make_update_request(*object_ids):
    return json.dumps([{"attributes": {"OBJECTID": key}} for key in object_ids])


def answer(*succeeded_ids):
    return json.dumps(
        {"updateResults": [{"objectId": key, "success": True} for key in succeeded_ids]}
    )


def make_payloads_df(spark, bodies, time=NOW):
    return make_df(
        spark,
        schemas.PAYLOADS_SCHEMA,
        *((call_id, time, body) for call_id, body in bodies.items()),
    )


def test_repeated_settlement_keeps_one_outcome_per_update(new_run, tmp_path):
    def land_and_settle(folder, files):
        for name, content in files.items():
            land(tmp_path / folder, f"edit_{name}.json", content)
        outcomes = settlement.settle_requests(new_run(tmp_path / folder))
        return sorted(values(outcomes, "call_id", "object_id", "outcome"))

    first_batch = {
        "requests/1": make_update_request(7),
        "requests/2": make_update_request(7, 8),
        "answers/1": answer(7),
        "answers/3": "",
    }
    assert land_and_settle("in", first_batch) == [
        (1, 7, "succeeded"),
        (2, 7, "no_response"),
        (2, 8, "no_response"),
    ]
    prior_outcomes = [(1, 7, "succeeded"), (2, 7, "unanswered"), (2, 8, "succeeded")]
    second_batch = {"requests/3": make_update_request(9), "answers/2": answer(8)}
    assert land_and_settle("in", second_batch) == [
        *prior_outcomes,
        (3, 9, "unreadable"),
    ]
    responses_only = {"answers/3": answer(9), "answers/1": '{"upd'}
    assert land_and_settle("later", responses_only) == [
        *prior_outcomes,
        (3, 9, "succeeded"),
    ]

    files = set(tmp_path.glob("output/**"))
    assert land_and_settle("in", {}) == [*prior_outcomes, (3, 9, "succeeded")]
    assert set(tmp_path.glob("output/**")) == files
    quarantined = new_run(tmp_path).outputs.read("quarantine", QUARANTINE_SCHEMA)
    assert sorted(values(quarantined, "source_id", "raw")) == [(1, '{"upd'), (3, "")]
    with pytest.raises(MissingInputError):
        land_and_settle("mistyped", {})


def take_in(outbox, requests=(), answers=(), time=NOW):
    """Ingest ``(call_id, attempt, op, body)`` requests and ``(call_id, attempt, content)`` responses."""
    spark = outbox.store.spark
    base_schema = "polled_at TIMESTAMP, payload_id BIGINT, attempt INT"
    response_rows = (
        (time, call_id, attempt, json.dumps(content))
        for call_id, attempt, content in answers
    )
    requests_df = make_df(
        spark,
        f"{base_schema}, op STRING, body STRING",
        *((time, *request) for request in requests),
    )
    outbox.take_in(
        requests_df, make_df(spark, f"{base_schema}, body STRING", *response_rows)
    )


def make_add_request(*assets):
    return json.dumps([{"attributes": {"asset_id": asset}} for asset in assets])


def make_success_results(*object_ids):
    return [
        None if key is None else {"objectId": key, "success": True}
        for key in object_ids
    ]


def test_adds_are_matched_by_position_and_deletes_by_object_id(spark, tmp_path):
    def get_outcomes():
        outcomes_df = outbox.adds_and_deletes().orderBy("call_id", "pos")
        return values(outcomes_df, "asset_id", "object_id", "outcome", "error.code")

    outbox = Outbox(spark, tmp_path)
    failure = {"objectId": 8, "success": False, "error": {"code": 1019}}
    assert not get_outcomes()
    requests = [
        (1, 1, "add", make_add_request("a", "b", None, "c")),
        (2, 1, "delete", "7,8,9"),
    ]
    requests += [
        (3, 1, "add", make_add_request("d")),
        (4, 1, "delete", "6"),
        (5, 1, "update", make_update_request(5)),
    ]
    responses = [
        (
            1,
            1,
            {
                "addResults": [
                    *make_success_results(21, None),
                    failure,
                    {"success": True},
                ]
            },
        ),
        (4, 1, "page"),
    ]
    take_in(
        outbox,
        requests,
        [
            *responses,
            (2, 1, {"deleteResults": [failure, *make_success_results(7, 99)]}),
        ],
    )
    adds = [("a", 21, "succeeded", None), ("b", None, "unanswered", None)]
    adds += [(None, None, "failed", 1019), ("c", None, "unanswered", None)]
    deletes = [
        (None, 7, "succeeded", None),
        (None, 8, "failed", 1019),
        (None, 9, "unanswered", None),
    ]
    pending = [("d", None, "no_response", None), (None, 6, "unreadable", None)]
    assert get_outcomes() == [*adds, *deletes, *pending]

    late_responses = [
        (1, 1, {"addResults": make_success_results(None, 22)}),
        (3, 2, {"addResults": make_success_results(23)}),
    ]
    take_in(
        outbox,
        answers=[*late_responses, (2, 1, {"error": {"code": 503}})],
        time=NOW + timedelta(hours=1),
    )
    deletes[1:] = [(None, key, "refused", 503) for key in (8, 9)]
    adds[1] = ("b", 22, "succeeded", None)
    assert get_outcomes() == [*adds, *deletes, *pending]
    assert values(outbox.outcomes(), "object_id", "outcome") == [(5, "no_response")]


@pytest.mark.parametrize(
    ("op", "body"), [("add", '[{"attri'), ("delete", "7,"), ("delete", None)]
)
def test_malformed_add_or_delete_leaves_outbox_unchanged(spark, tmp_path, op, body):
    outbox = Outbox(spark, tmp_path)
    with pytest.raises(Exception, match="Unreadable request: 1"):
        take_in(outbox, [(1, 1, op, body)])
    assert outbox.store.latest_number() == 0


def test_stale_export_duplicates_features_until_one_is_deleted(
    spark, new_run, odd_world, tmp_path
):
    service_dir = tmp_path / "service"
    assigned_ids = {}
    for minute in (0, 1):
        edits = map_sync.publish_layer_edits(
            new_run(odd_world.folder, NOW + timedelta(minutes=minute))
        )
        adds = edits.where("op = 'add'").orderBy("pos")
        call_ids, assets = zip(*values(adds, "call_id", "attributes.asset_id"))
        assigned_ids[minute] = {
            asset: 10**6 * (2 - minute) + pos for pos, asset in enumerate(assets)
        }
        land(
            service_dir,
            f"edit_answers/{call_ids[0]}.json",
            {"addResults": make_success_results(*assigned_ids[minute].values())},
        )
    run = Run(spark, tmp_path / "output", tmp_path / "state", tmp_path / "settled", NOW)

    def get_duplicates():
        duplicates_df = settlement.find_doubled_features(run, service_dir)
        return sorted(values(duplicates_df, "asset_id", "object_id", "kept_id"))

    expected = sorted(
        (asset, assigned_ids[1][asset], kept_id)
        for asset, kept_id in assigned_ids[0].items()
    )
    assert len(expected) > 2 and get_duplicates() == expected
    deleted_ids = expected[0][1], expected[1][2]
    delete_request = (
        1,
        1,
        "delete",
        ",".join(map(str, (*deleted_ids, expected[2][1]))),
    )
    take_in(
        settlement.get_outbox(run),
        [delete_request],
        [(1, 1, {"deleteResults": make_success_results(*deleted_ids)})],
    )
    assert get_duplicates() == expected[2:]


def test_retry_is_tracked_as_separate_attempt(new_run, tmp_path):
    for name in ("1", "1_attempt2", "2"):
        land(tmp_path, f"in/edit_requests/{name}.json", make_update_request(7, 8, 9))
    land(tmp_path, "in/edit_answers/1_attempt2.json", answer(7))
    land(tmp_path, "in/edit_answers/2.json", answer(8))
    run = new_run(tmp_path / "in")
    expected_attempts = [
        (1, 1, "open", 3, 0, 2),
        (1, 2, "settled", 3, 1, 1),
        (2, 1, "settled", 3, 1, 2),
    ]
    assert sorted(values(settlement.track_outbox(run))) == expected_attempts
    outbox = settlement.get_outbox(run)
    assert values(outbox.open_requests(), "call_id", "attempt", "body") == [
        (1, 1, make_update_request(7, 8, 9))
    ]
    call_outcomes = values(
        outbox.outcomes_by_call().where("call_id = 1").orderBy("object_id"), "outcome"
    )
    assert call_outcomes == ["succeeded", "unanswered", "unanswered"]


def test_old_response_does_not_settle_identical_request_from_later_run(
    spark, new_run, odd_world, tmp_path
):
    def publish(micros):
        edits = map_sync.publish_layer_edits(
            new_run(odd_world.folder, NOW + timedelta(microseconds=micros))
        )
        return sorted(values(edits.where("op = 'update'"), "call_id", "object_id"))

    settlement_run = Run(
        spark, tmp_path / "output", tmp_path / "state", tmp_path / "settled", NOW
    )
    first = publish(5)
    land(
        tmp_path,
        f"service/edit_answers/{first[0][0]}.json",
        answer(*(key for _, key in first)),
    )
    settlement.settle_requests(settlement_run, tmp_path / "service")
    second, backfill = publish(6), publish(1)
    assert publish(5) == first and first[-1][0] < second[0][0] < backfill[0][0]
    bodies = [
        file.read_text()
        for file in tmp_path.glob("output/edit_requests/*/*/op=update/*/part-*")
    ]
    assert (len(bodies), len(set(bodies))) == (3, 1)

    outcomes = settlement.settle_requests(settlement_run, tmp_path / "service")
    expected = [(*key, "succeeded") for key in first] + [
        (*key, "no_response") for key in second + backfill
    ]
    assert sorted(values(outcomes, "call_id", "object_id", "outcome")) == expected
    open_ops = values(
        settlement.get_outbox(settlement_run).open_requests().orderBy("call_id"), "op"
    )
    assert open_ops == ["add", "delete", *["add", "delete", "update"] * 2]


def test_published_runs_are_read_once_when_completed_out_of_order(spark, tmp_path):
    published = PublishedRequests(spark, tmp_path)
    slow, fast = (published.issue_of(run, NOW) for run in ("slow", "fast"))
    progress, bodies_read = None, []
    for issue in (fast, fast, slow):
        delete_df = make_df(
            spark, f"op STRING, {schemas.LAYER_FEATURES_SCHEMA}", ("delete", issue)
        )
        published.publish(issue, batch_edits(delete_df, issue))
        bodies, progress = published.bodies_since(progress)
        bodies_read.append(values(bodies, "body"))
    assert bodies_read == [[str(fast)], [], [str(slow)]] and progress == [3]


def test_late_response_rewrites_only_its_segment_and_failed_commit_is_noop(
    spark, tmp_path, monkeypatch
):
    def get_segments():
        return set(SegmentedLog(outbox.store.latest(), "outcomes").parts())

    outbox = Outbox(spark, tmp_path)
    empty_df = make_payloads_df(spark, {})
    for call_id in (-(2**63), 20, 30):
        outbox.take_in(
            make_payloads_df(
                spark,
                {call_id: make_update_request(1), call_id + 1: make_update_request(2)},
            ),
            empty_df,
        )
    segments_before = get_segments()
    late_responses = make_payloads_df(spark, {-(2**63): answer(1), 31: answer(2)})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(DraftVersion, "publish", None)
        outbox.take_in(empty_df, late_responses)
    assert values(outbox.outcomes(), "outcome") == ["no_response"] * 6
    outbox.take_in(empty_df, late_responses)
    assert [segment.low for segment in get_segments() & segments_before] == [20]

    monkeypatch.setattr("crewmap.storage.logs._SMALL_PARTS", 2)
    outbox.take_in(empty_df, make_payloads_df(spark, {20: answer()}))
    states = values(outbox.sends().orderBy("call_id"), "state", "outstanding")
    assert states == [
        ("settled", 0),
        ("open", 0),
        ("settled", 1),
        ("open", 0),
        ("open", 1),
        ("settled", 0),
    ]
    assert len(get_segments()) == 1


def test_retracted_success_restores_superseded_failures(spark, tmp_path):
    def get_outstanding():
        return sorted(values(outbox.outstanding(), "call_id", "object_id"))

    outbox = Outbox(spark, tmp_path)
    assert (
        get_outstanding()
        == values(outbox.sends())
        == values(outbox.open_requests())
        == []
    )
    requests = make_payloads_df(
        spark, {call_id: make_update_request(7, 8) for call_id in range(1, 5)}
    )
    outbox.take_in(
        requests, make_payloads_df(spark, {1: answer(), 2: answer(7), 4: answer(7, 8)})
    )
    assert get_outstanding() == []
    outbox.take_in(
        requests, make_payloads_df(spark, {4: answer(8)}, NOW + timedelta(minutes=1))
    )
    assert get_outstanding() == [(3, 7), (4, 7)]
    assert values(outbox.sends().orderBy("call_id"), "outstanding") == [0, 0, 1, 1]


def test_incremental_run_and_report_do_not_scan_settled_history(
    spark, new_run, tmp_path
):
    def track(requests, responses):
        run = new_run(tmp_path / "in")
        run.inputs["edit_requests"] = make_payloads_df(spark, requests)
        run.inputs["edit_answers"] = make_payloads_df(spark, responses)
        return settlement.track_outbox(run)

    outbox = settlement.get_outbox(new_run(tmp_path))
    features = range(200)
    past_calls = range(30)
    track(
        {call_id: make_update_request(*features) for call_id in past_calls},
        {call_id: answer(*features) for call_id in past_calls},
    )
    before = outbox.store.latest()
    assert before["standing"].count() == len(features)

    # Temporarily corrupt the historical files so that any attempt to read them fails.
    tables_dir = tmp_path / "output/outbox/tables"
    files = [
        *tables_dir.glob("outcomes/*/part-*"),
        *tables_dir.glob("traffic/*/part-*"),
    ]
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    attempts = track(
        {30: make_update_request(5), 31: make_update_request(5)}, {30: answer()}
    )
    outstanding = [(30, 1, "settled", 1, 0, 1), (31, 1, "open", 1, 0, 1)]
    assert (
        sorted(values(attempts))
        == [(call_id, 1, "settled", 200, 200, 0) for call_id in past_calls]
        + outstanding
    )
    assert (
        sorted(
            values(spark.read.parquet(f"{tmp_path}/output/outbox_sends").drop("run"))
        )
        == outstanding
    )
    assert files and values(outbox.open_requests(), "call_id") == [31]
    buckets = (
        version.tables["standing"].buckets
        for version in (before, outbox.store.latest())
    )
    assert sum(old != new for old, new in zip(*buckets)) == 1

    for file, content in contents.items():
        file.write_bytes(content)
    failures = layer.report_edit_failures(spark, f"{tmp_path}/output")
    assert sorted(values(failures, "call_id", "object_id")) == [(30, 5), (31, 5)]
