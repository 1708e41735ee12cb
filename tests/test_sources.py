"""Tests that raw files and tables yield the same rows. All payloads are synthetic, many deliberately malformed."""

import json
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from crewmap import Rules, schemas
from crewmap.fleet.quarantine import QUARANTINE_SCHEMA
from crewmap.layer.edits import summarize_features, flat
from crewmap.layer.requests import batch_edits, build_request_bodies
from crewmap.layer.results import count_results_per_request
from crewmap.plans import ingest
from crewmap.session import get_shuffle_partitions
from crewmap.sources.availability import parse_availability
from crewmap.sources.contractor import parse_contractor
from crewmap.sources.inputs import FEEDS, Inputs, MissingInputError
from crewmap.sources.payloads import arrival_sequence_number
from crewmap.sources.roster import parse_roster
from crewmap.sources.telematics import flatten_reports, parse_telematics
from crewmap.storage.files import Folder
from crewmap.streaming.positions import LatestPositions
from crewmap.streaming.upserts import MINUTE_FEEDS, AllFeeds, TelematicsUpserts
from tests.brute_force.common import group_rows
from tests.odd_world import NOW
from tests.support import assert_same_rows, make_df, collect_rows, values

MAX_INT64 = 2**63 - 1


def land(folder, name, content):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    if not isinstance(content, (str, bytes)):
        content = json.dumps(content, indent=1, ensure_ascii=False)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def to_camel_case_json(value):
    """Serialize a value to JSON with camelCase field names."""
    return re.sub(
        r'_([a-z])(?=\w*":)', lambda match: match[1].upper(), json.dumps(value)
    )


def make_payloads_df(spark, *bodies):
    return make_df(
        spark,
        schemas.PAYLOADS_SCHEMA,
        *((payload_id, NOW, body) for payload_id, body in enumerate(bodies)),
    )


@pytest.mark.parametrize(
    "name", ["contractor_payloads", "availability_payloads", "roster_files"]
)
def test_numbered_files_match_table(spark, odd_world, tmp_path, name):
    # A missing response is stored as an empty file.
    column, empty = ("content", b"") if name == "roster_files" else ("body", "")
    rows = [{**row, column: row[column] or empty} for row in odd_world.tables[name]]
    assert any(row[column] == empty for row in rows)
    for file_id, timestamp, content in map(dict.values, rows):
        land(
            tmp_path,
            f"{name}/{timestamp:%Y/%m/%d}/{file_id}_{timestamp:%Y%m%dT%H%M%S}Z.raw",
            content,
        )
    assert_same_rows(Inputs(spark, tmp_path)[name], rows)


def test_unnumbered_file_name_raises(spark, tmp_path):
    land(tmp_path, "roster_files/latest.csv", "Telefon\n1\n")
    with pytest.raises(Exception, match="named by its number: latest.csv"):
        Inputs(spark, tmp_path)["roster_files"].collect()


def test_telematics_seq_is_derived_from_file_id_and_item_position(
    spark, tmp_path, new_run
):
    location = {"latitude": 62, "longitude": 6.5, "timestamp": "2024-10-28T11:59:00Z"}
    first_items = [
        {"asset_id": "a", "location": {}, "odometer": {}},
        {"asset_id": "b", "location": None},
    ]
    land(
        tmp_path,
        "in/telematics_reports/7_20241028T115900Z.json",
        "\ufeff" + json.dumps({"items": first_items}),
    )
    land(
        tmp_path,
        "in/telematics_reports/8_20241028T120000Z.json",
        '{"items": [{"asset_id": "cut',
    )
    land(tmp_path, "in/telematics_reports/9_20241028T120000Z.json", {"items": []})
    last_payload = {
        "items": [{"asset_id": "a", "location": location, "odometer": {"value": 12500}}]
    }
    land(
        tmp_path,
        f"in/telematics_reports/{MAX_INT64}_20241028T120000Z.json",
        last_payload,
    )

    run = new_run(tmp_path / "in")
    reports_df = flatten_reports(run.inputs["telematics_reports"]).orderBy("seq")
    assert values(reports_df, "seq", "latitude", "odometer", "reject_reason") == [
        (7 * 10**10, 0.0, None, None),
        (7 * 10**10 + 1, 0.0, None, "no_location"),
        (8 * 10**10 - 1, None, None, "unreadable"),
        (MAX_INT64 * 10**10, 62.0, 12.5, None),
    ]
    assert values(reports_df, "polled_at")[-1] == NOW
    assert values(LatestPositions(run).catch_up().result(), "asset_id", "seq") == [
        ("a", MAX_INT64 * 10**10)
    ]


def test_arrival_sequence_number_preserves_order_at_boundary_values(spark):
    keys = [
        (payload_id, pos)
        for payload_id in (-MAX_INT64 - 1, 0, 1, MAX_INT64)
        for pos in (-1, 0, 10**6, 2**31 - 1)
    ]
    seq_df = make_df(spark, "payload_id BIGINT, pos INT", *keys).select(
        arrival_sequence_number().alias("seq")
    )
    assert values(seq_df, "seq") == sorted(
        {payload_id * 10**10 + pos for payload_id, pos in keys}
    )


def test_mistyped_values_are_cast_or_rejected_and_nulls_differ_from_missing_keys(spark):
    cases = [
        ({"location": {"latitude": "62.5", "in_movement": 1}}, (62.5, 1, None)),
        (
            {"location": {"latitude": None, "in_movement": "false"}, "odometer": None},
            (None, 0, None),
        ),
        ({"location": {"Latitude": 62}, "fuel_consumption": ""}, (0.0, 0, None)),
        ({"location": {"latitude": "north"}}, (0.0, 0, "bad_value")),
        ({"location": {"in_movement": None}}, (0.0, 0, "null_field")),
        ({"location": {}, "model": None}, (0.0, 0, "null_field")),
        ({"location": "here", "model": None}, (0.0, 0, "no_location")),
    ]
    body = json.dumps(
        {"items": [*({"asset_id": "a", **item} for item, _ in cases), None, 7]}
    )
    reports_df = flatten_reports(parse_telematics(make_payloads_df(spark, body)))
    expected = [row for _, row in cases] + [(0.0, 0, "no_asset")] * 2
    assert values(reports_df, "latitude", "is_moving", "reject_reason") == expected


def test_empty_and_malformed_feed_files_are_quarantined_with_raw_body(
    new_run, tmp_path
):
    run = new_run(tmp_path / "in")
    for dataset in FEEDS.values():
        land(tmp_path, f"in/{dataset}/20241028120000.raw", "")
        land(
            tmp_path, f"in/{dataset}/20241028120100.raw", '{"items": [{"asset_id": "cut'
        )
    ingest.start_empty(run)
    bodies = {20241028120000: "", 20241028120100: '{"items": [{"asset_id": "cut'}
    expected = [
        (feed, file_id, -1, "unreadable", body)
        for feed in FEEDS
        for file_id, body in bodies.items()
    ]
    assert sorted(values(ingest.check_feeds(run))) == sorted(expected)


def test_stream_quarantines_each_empty_or_malformed_file_once(new_run, tmp_path):
    run = new_run(tmp_path / "in")
    ingest.start_empty(run)
    land(tmp_path, "in/telematics_reports/1.json", "{")
    land(
        tmp_path,
        "in/telematics_reports/2.json",
        {"items": [{"asset_id": "van", "location": {}}]},
    )
    for file_id in (3, 4):
        land(tmp_path, f"in/telematics_reports/{file_id}.json", "")
        stream = TelematicsUpserts(run).catch_up()
    quarantine_df = run.outputs.read("quarantine", QUARANTINE_SCHEMA)
    assert sorted(values(quarantine_df, "source_id", "raw")) == [
        (1, "{"),
        (3, ""),
        (4, ""),
    ]
    assert values(stream.result(), "asset_id") == ["van"]


def test_micro_batch_checks_only_its_own_files(
    new_run, tmp_path, settings, monkeypatch
):
    def spy_empty_among(folder, uris):
        checked_uris.extend(uris := list(uris))
        return original_empty_among(folder, uris)

    settings({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    run = new_run(tmp_path / "in put")
    checked_uris = []
    original_empty_among = Folder.empty_among
    ingest.start_empty(run)
    for file_id in range(300):
        land(tmp_path, f"in put/{FEEDS[MINUTE_FEEDS[file_id % 3]]}/{file_id}.raw", "")
    monkeypatch.setattr(Folder, "walk", None)
    monkeypatch.setattr(Folder, "empty_among", spy_empty_among)
    AllFeeds(run).catch_up()
    for file_id in (301, 304):
        checked_uris.clear()
        land(tmp_path, f"in put/contractor_payloads/blå/{file_id}.raw", "")
        metadata = AllFeeds(run).catch_up().store.latest().notes
        assert len(checked_uris) == 1 and ".raw" not in json.dumps(metadata)
    quarantined = values(
        run.outputs.read("quarantine", QUARANTINE_SCHEMA), "source_id", "feed"
    )
    assert sorted(quarantined) == [
        (file_id, MINUTE_FEEDS[file_id % 3]) for file_id in (*range(300), 301, 304)
    ]


def test_large_listing_checks_only_empty_files_individually(
    spark, tmp_path, monkeypatch
):
    def spy_empty_among(folder, uris):
        checked_uris.extend(uris := list(uris))
        return original_empty_among(folder, uris)

    dataset = "contractor_payloads"
    checked_uris = []
    original_empty_among = Folder.empty_among
    folder = tmp_path / "in put" / dataset
    bodies = {file_id: "[]" if file_id % 20 else "" for file_id in range(60)}
    for file_id, body in bodies.items():
        land(folder, f"blå 100%/{file_id % 3}/{file_id}.json", body)
    for hidden_file in ("_SUCCESS", ".61.json", "62.json._COPYING_"):
        land(folder, hidden_file, "")
    monkeypatch.setattr("crewmap.storage.listing._FEW_FILES", 10)
    monkeypatch.setattr(Folder, "empty_among", spy_empty_among)
    inputs = Inputs(spark, folder.parent)
    assert sorted(values(inputs[dataset], "payload_id", "body")) == list(bodies.items())
    assert len(checked_uris) == 3

    fingerprints = [inputs.fingerprint(dataset), inputs.fingerprint(dataset)]
    for file_name, body in (("70.json", ""), ("70.json", "[]"), ("70.json", "[ ]")):
        land(folder, file_name, body)
        fingerprints.append(inputs.fingerprint(dataset))
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_large_response_is_parsed_across_all_partitions(spark):
    body = json.dumps(
        {"items": [{"asset_id": str(i), "location": {}} for i in range(20_000)]}
    )
    reports_df = parse_telematics(make_payloads_df(spark, body))
    parsed = values(reports_df.selectExpr("seq", "asset_id", "spark_partition_id()"))
    assert sorted(row[:2] for row in parsed) == [(i, str(i)) for i in range(20_000)]
    row_counts = Counter(partition_id for *_, partition_id in parsed)
    assert len(row_counts) == get_shuffle_partitions(spark) and max(
        row_counts.values()
    ) < 3 * 20_000 / len(row_counts)


@pytest.mark.parametrize(
    "folder", ["layer_features", "employees", "course_completions/course_id=C41"]
)
def test_empty_page_among_valid_pages_fails_fast(spark, tmp_path, folder):
    land(
        tmp_path,
        f"{folder}/1.json",
        {"features": []} if folder == "layer_features" else [],
    )
    land(tmp_path, f"{folder}/2.json", "")
    with pytest.raises(MissingInputError, match="2.json"):
        Inputs(spark, tmp_path, Rules(courses=(("C41", "Truck"),)))[
            folder.split("/")[0]
        ]


def test_staff_files_match_tables(spark, odd_world, tmp_path):
    tables = odd_world.tables
    employees = [
        {k: v for k, v in row.items() if k != "seq"} for row in tables["employees"]
    ]
    land(tmp_path, "employees/9.json", to_camel_case_json(employees[:40]))
    land(tmp_path, "employees/10.json", to_camel_case_json(employees[40:]))
    cards_by_employee = {
        row["employee_id"]: row["cards"]
        for row in tables["safety_cards"]
        if row["employee_id"]
    }
    for employee_id, cards in cards_by_employee.items():
        land(
            tmp_path,
            f"safety_cards/{employee_id}.json",
            "Timed out" if cards is None else to_camel_case_json(cards),
        )
    for course_id, completions in group_rows(
        tables["course_completions"], "course_id"
    ).items():
        payload = [{"employeeId": row["employee_id"]} for row in completions]
        land(tmp_path, f"course_completions/course_id={course_id}/all.json", payload)

    inputs = Inputs(spark, tmp_path)
    assert collect_rows(inputs["employees"].orderBy("seq").drop("seq")) == employees
    assert dict(values(inputs["safety_cards"])) == cards_by_employee
    assert_same_rows(inputs["course_completions"], tables["course_completions"])
    with pytest.raises(MissingInputError, match="Diving"):
        Inputs(spark, tmp_path, Rules(courses=(("C41", "Truck"), ("C00", "Diving"))))[
            "course_completions"
        ]


@pytest.mark.parametrize(
    ("name", "file", "content"),
    [
        ("employees", "1.json", '[{"employeeId": "cut'),
        ("course_completions", "course_id=C41/all.json", '[{"employeeId": "cut'),
        ("course_completions", "course_id=C41/all.json", '{"error": "Timed out"}'),
        ("course_completions", "course_id=C41/all.json", "\n"),
        ("layer_features", "1.json", '{"features": [{"attri'),
        ("layer_features", "1.json", '{"error": {"code": 498}}'),
    ],
)
def test_unreadable_page_raises_when_input_must_be_complete(
    spark, tmp_path, name, file, content
):
    land(tmp_path, f"{name}/{file}", content)
    df = Inputs(spark, tmp_path, Rules(courses=(("C41", "Truck"),)))[name]
    with pytest.raises(Exception, match="Unreadable page"):
        df.collect()


@pytest.mark.parametrize(
    "folder", ["layer_features", "course_completions/course_id=C41"]
)
def test_empty_folder_from_failed_fetch_is_treated_as_missing(spark, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    with pytest.raises(MissingInputError):
        Inputs(spark, tmp_path, Rules(courses=(("C41", "Truck"),)))[
            folder.split("/")[0]
        ]


@pytest.mark.parametrize(
    ("id_field", "page_size"), [("OBJECTID", 7), ("Feature.Id `1`", 100), ("ID", 1)]
)
def test_layer_pages_match_table(spark, odd_world, tmp_path, id_field, page_size):
    features = [
        {
            "attributes": {id_field: row["object_id"], **(row["attributes"] or {})},
            "geometry": row["geometry"],
        }
        for row in odd_world.tables["layer_features"]
    ]
    for offset in range(0, len(features), page_size):
        land(
            tmp_path,
            f"layer_features/{offset}.json",
            {"features": features[offset : offset + page_size]},
        )
    features_df = Inputs(spark, tmp_path, Rules(object_id_field=id_field))[
        "layer_features"
    ]
    assert_same_rows(
        flat(features_df),
        collect_rows(flat(Inputs(spark, odd_world.folder)["layer_features"])),
    )


def test_layer_field_mapping_applies_to_reads_and_requests(spark, tmp_path):
    field_mapping = {"asset_id": "assetid", "spatial_reference": "spatialReference"}
    rules = Rules.from_json(
        json.dumps({"object_id_field": "id", "layer_fields": field_mapping})
    )
    geometry = {"x": 6.0, "y": 62.0, "spatialReference": {"wkid": 4326}}
    feature = {"attributes": {"id": 5, "assetid": "van"}, "geometry": geometry}
    land(tmp_path, "layer_features/1.json", {"features": [feature]})

    df = Inputs(spark, tmp_path, rules)["layer_features"]
    assert values(flat(df), "object_id", "id", "asset_id", "wkid") == [
        (5, 5, "van", 4326)
    ]
    (body,) = values(
        build_request_bodies(
            batch_edits(df.selectExpr("*", "'update' AS op"), 1), rules
        ),
        "body",
    )
    (sent_feature,) = json.loads(body)
    assert sent_feature["geometry"] == geometry
    assert {
        name: value for name, value in sent_feature["attributes"].items() if value
    } == feature["attributes"]


def test_edit_results_are_read_from_files(spark, tmp_path):
    error = {"code": 1000, "description": "locked", "details": ["try later"]}
    results = [{"objectId": 1, "success": True}, {"objectId": 2, "error": error}]
    land(tmp_path, "edit_results/41_20241028T120000Z.json", {"updateResults": results})
    results_df = Inputs(spark, tmp_path)["edit_results"]
    assert values(results_df) == [(41, 1, NOW, True, None), (41, 2, NOW, None, error)]


def test_map_service_outage_is_counted_as_failure(spark, tmp_path):
    responses = [
        {"updateResults": [{"objectId": 1, "success": True}]},
        {"error": {"code": 503}},
        '{"upd',
        "",
    ]
    for call_id, response in enumerate(responses):
        land(tmp_path, f"edit_results/{call_id}.json", response)

    def get_result_counts():
        counts_df = count_results_per_request(Inputs(spark, tmp_path)["edit_results"])
        return values(counts_df.orderBy("call_id"), "succeeded", "failed")

    assert get_result_counts() == [(1, 0)] + [(0, 1)] * 3
    for call_id in range(5):
        land(
            tmp_path,
            f"edit_requests/{call_id}.json",
            [{"attributes": {"OBJECTID": key}} for key in (1, 2)],
        )
    assert get_result_counts() == [(1, 1)] + [(0, 2)] * 4


def test_timestamps_in_dst_overlap_map_to_same_local_time(spark):
    dst_time, standard_time = (
        datetime(2024, 10, 27, hour, 30, 0, 5000, UTC) for hour in (0, 1)
    )
    rows = (
        {"attributes": {"last_updated": round(time.timestamp() * 1000)}}
        for time in (dst_time, standard_time)
    )
    summary_df = summarize_features(
        make_df(spark, schemas.LAYER_FEATURES_SCHEMA, *rows)
    )
    local_time = datetime(2024, 10, 27, 2, 30, 0, 5000)
    assert values(summary_df, "last_updated", "local_time") == [
        (dst_time, local_time),
        (standard_time, local_time),
    ]


def test_contractor_readings_default_to_zero_only_when_missing(spark):
    positions = (
        {},
        {"LastPosition": None},
        {"LastPosition": {"Bearing": None, "SpeedKmh": 3}},
    )
    mistyped_entry = {
        "Id": "seven",
        "RegNumber": "AB1",
        "LastPosition": {"SpeedKmh": 4},
    }
    body = json.dumps([*positions, mistyped_entry])
    entries_df = parse_contractor(make_payloads_df(spark, body, "[{'Id': 1}]", "[NaN]"))
    assert values(entries_df.where("pos >= 0"), "speed", "direction") == [
        (0, 0),
        (0, 0),
        (3, None),
        (4, 0),
    ]
    assert values(entries_df.where("pos < 0"), "raw") == ["[{'Id': 1}]", "[NaN]"]


POSITION_XML = "<Position><SerialNo>a</SerialNo></Position>"
XML_CASES = {
    f"<!DOCTYPE Positions><Positions n='1'>{POSITION_XML}</Positions> <!-- end -->\n": [
        "a"
    ],
    f"<Positions><Other>{POSITION_XML}</Other>text{POSITION_XML}<Position/></Positions >": [
        "a",
        None,
    ],
    "<Positions><Position><SerialNo k='v'> 0&#48;7&lt; </SerialNo></Position></Positions>": [
        "007<"
    ],
    f"<Positions>{POSITION_XML.lower()}{POSITION_XML}<POSITION/></Positions>": ["a"],
    "<Positions><Position><serialno>a</serialno></Position></Positions>": [None],
    "<Positions><Position><SerialNo><![CDATA[<position>]]></SerialNo></Position></Positions>": [
        "<position>"
    ],
    "<Positions n='0' />": [],
    f"<Positions/><Positions>{POSITION_XML}</Positions>": None,
    f"<Positions>{POSITION_XML}</Positions><Other/>": None,
    f"<PositionsV2>{POSITION_XML}</PositionsV2>": None,
    f"<Envelope><Positions>{POSITION_XML}</Positions></Envelope>": None,
    f" <?xml version='1.0'?><Positions>{POSITION_XML}</Positions>": None,
    f"<Positions>{POSITION_XML}<Position><SerialNo>a & b</SerialNo></Position></Positions>": None,
    f"<Positions>{POSITION_XML}<Position></Positions>": None,
}


def test_only_well_formed_xml_with_expected_root_is_parsed(spark):
    entries = group_rows(
        collect_rows(parse_availability(make_payloads_df(spark, *XML_CASES))),
        "payload_id",
    )
    for payload_id, (body, serials) in enumerate(XML_CASES.items()):
        expected = [(-1, None)] if serials is None else list(enumerate(serials))
        assert [
            (row["pos"], row["serial_no"]) for row in entries[payload_id]
        ] == expected, body


def test_large_payloads_are_not_truncated(spark):
    name = 'lang "tekst"; ' * 20_000
    quoted = '"' + name.replace('"', '""') + '"'
    content = f"Montør;Telefon\r\n{quoted};007\r\n" + "Bø;1\r\n" * 30_000
    roster_df = parse_roster(
        make_df(spark, schemas.ROSTER_FILES_SCHEMA, (1, NOW, content.encode("latin-1")))
    )
    assert (
        values(roster_df, "phone", "name") == [("007", name)] + [("1", "Bø")] * 30_000
    )
    assert (
        parse_availability(
            make_payloads_df(spark, f"<Positions>{POSITION_XML * 5000}</Positions>")
        ).count()
        == 5000
    )
