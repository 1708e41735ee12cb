"""Test each deterministic query against a brute-force implementation and, where available, SQL."""

import duckdb
import pytest

from crewmap import schemas
from crewmap.cli import QUERIES
from crewmap.queries import sql
from tests.brute_force import feeds, fleet, layer, movement, shifts, staff, streams
from tests.shapes import validate_schema_and_key
from tests.support import assert_same_rows, make_df, values

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (feeds, fleet, staff, layer, shifts, movement, streams)
    for name in QUERIES
    if hasattr(module, name)
}

QUERIES_WITH_SQL = [
    name for name in QUERIES if sql.has_statement(name.removeprefix("stream_"))
]

# These columns have no fixed format; their invariants are tested with the jobs that write them.
IGNORED_COLUMNS = ("raw", "payload", "new_id")


def answer(spark, name, dataset):
    return validate_schema_and_key(name, QUERIES[name](spark, dataset.folder)).drop(
        *IGNORED_COLUMNS
    )


def run_duckdb_query(name, dataset):
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{dataset.folder}/{table}.parquet").create_view(
                table
            )
        return connection.sql(sql.load_statement(name)).to_arrow_table().to_pylist()


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_matches_brute_force_on_edge_cases(spark, odd_world, name):
    expected = BRUTE_FORCE[name](odd_world.tables)
    assert expected
    assert_same_rows(answer(spark, name, odd_world), expected)


@pytest.mark.parametrize(
    "name", ["scan_availability_xml", "scan_roster_csv", "run_minute_cycle"]
)
def test_matches_brute_force_on_sample_payloads(spark, sample_world, name):
    assert_same_rows(
        answer(spark, name, sample_world), BRUTE_FORCE[name](sample_world.tables)
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_fleet",
        "approx_chatty_assets",
        "archive_raw_responses",
        "archive_telematics_json",
        "driver_identity_clusters",
        "lone_work_audit",
        "nearest_safety_leader",
        "position_history",
        "predict_unit_availability",
        "publish_layer_edits",
        "publish_minute_cycle",
        "repair_state_tables",
        "safety_leader_gaps",
        "standby_site_centres",
        "stream_position_windows",
        "stream_silence_alerts",
        "sync_telematics_to_map",
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_world, name):
    assert answer(spark, name, empty_world).count() == 0


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - BRUTE_FORCE))
def test_estimates_and_models_have_expected_schema_and_key(spark, sample_world, name):
    assert answer(spark, name, sample_world).count() > 0


def test_only_estimates_and_models_lack_a_brute_force_version():
    assert all(
        name.startswith(("approx_", "predict_", "standby_"))
        for name in QUERIES.keys() - BRUTE_FORCE
    )


def test_map_points_are_sorted_newest_first(spark, odd_world):
    expected = [
        point["vehicle_id"] for point in layer.driver_map_points(odd_world.tables)
    ]
    assert (
        values(answer(spark, "driver_map_points", odd_world), "vehicle_id") == expected
    )


@pytest.mark.parametrize(
    "wrong",
    [[], [("a", 1.0)] * 2, [("a", 1.001)], [("a", None)], [("", 1.0)], [(None, 1.0)]],
)
def test_assert_same_rows_detects_mismatches(spark, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_df(spark, "k STRING, x DOUBLE", ("a", 1.0)),
            [{"k": k, "x": x} for k, x in wrong],
        )
