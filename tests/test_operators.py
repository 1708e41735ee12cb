"""Test the generic operators against brute-force implementations on adversarial input."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from crewmap import schemas
from crewmap.analytics.lone_work import (
    find_companion_candidates,
    compute_lone_work_time,
)
from crewmap.operators import timeline
from crewmap.operators.components import connected_components
from crewmap.operators.intervals import (
    STARTS_PER_BLOCK,
    find_overlapping_pairs,
    find_range_join_candidates,
)
from crewmap.operators.nearest import find_nearest_within
from crewmap.operators.pairs import tiled_join
from crewmap.operators.similar import edit_distance_join
from crewmap.operators.upsert import ID_LANES, with_surrogate_ids
from tests.brute_force import movement
from tests.brute_force.common import NOW, components, group_rows, haversine
from tests.brute_force.staff import levenshtein
from tests.support import assert_same_rows, make_df, collect_rows, values


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("broadcast", [True, False])
def test_sliced_windows_match_native_window_functions(
    spark, settings, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(timeline, "_MOST_BROADCAST_SUMMARIES", 0)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE STRING(id % 500) END AS k",
        "IF(id < 5, id, id * id + 4000000000000000000) AS t",
        "id * 7919 % 101 - 50 AS x",
        "IF(id % 1700 < 2, id, NULL) AS rare",
    )
    sliced_timeline = timeline.Timeline.of(df, "k", "t")
    max_slice_size = (
        sliced_timeline.sliced.groupBy("k", "_slice")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_slice_size < 2000 / 8

    def over(start, end):
        return f"OVER (PARTITION BY k ORDER BY t ROWS BETWEEN {start} AND {end})"

    expected_df = df.selectExpr(
        "*",
        "lag(x) OVER (PARTITION BY k ORDER BY t) AS before",
        f"first(rare, true) {over('1 FOLLOWING', 'UNBOUNDED FOLLOWING')} AS coming",
        f"last(rare, true) {over('UNBOUNDED PRECEDING', 'CURRENT ROW')} AS known",
        f"sum(x) {over('UNBOUNDED PRECEDING', 'CURRENT ROW')} AS total",
        f"max(rare) {over('UNBOUNDED PRECEDING', '1 PRECEDING')} AS high",
        f"min(rare) {over('CURRENT ROW', 'UNBOUNDED FOLLOWING')} AS low",
    )
    windowed = sliced_timeline.look(
        before=timeline.previous("x"),
        coming=timeline.following("rare"),
        known=timeline.last_known("rare"),
        total=timeline.running_sum("x"),
        high=timeline.max_before("rare"),
        low=timeline.min_from("rare"),
    )
    assert_same_rows(windowed.rows, collect_rows(expected_df))


@pytest.mark.parametrize(
    ("strictly_before", "at_five"), [(False, "new"), (True, "old")]
)
def test_as_of_join_with_equal_timestamps(spark, strictly_before, at_five):
    probes = make_df(
        spark, "k STRING, t BIGINT", ("a", 0), ("a", 5), ("a", 9), (None, 10), ("b", 11)
    )
    facts = make_df(
        spark,
        "k STRING, t BIGINT, v STRING",
        ("a", 1, "old"),
        ("a", 5, "new"),
        (None, 1, "x"),
    )
    joined = timeline.as_of_join(
        probes, facts, "k", "t", strictly_before=strictly_before
    )
    assert values(joined.orderBy("t"), "v") == [None, at_five, "new", None, None]


def test_connected_components_on_chain_star_and_random_edges(spark, dice):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 2000)]
    edges += [
        (dice.randrange(5000, 5400), dice.randrange(5000, 5400)) for _ in range(150)
    ]
    edges += [(9, 9), (-1, -1)]
    neighbours = group_rows(
        [{"a": a, "b": b} for x, y in edges if x != y for a, b in ((x, y), (y, x))], "a"
    )
    expected = components(
        list(neighbours), lambda node: [edge["b"] for edge in neighbours[node]]
    )
    actual = group_rows(
        collect_rows(
            connected_components(make_df(spark, "a BIGINT, b BIGINT", *edges))
        ),
        "component",
    )
    members = [
        sorted(row["node"] for row in component_rows)
        for component_rows in actual.values()
    ]
    assert sorted(members) == sorted(map(sorted, expected))


def test_connected_components_cleans_up_intermediate_edges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "crewmap.operators.components.scratch_folder", lambda _: tmp_path
    )
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    dir_counts = []
    result = connected_components(
        chain, finish=lambda _: dir_counts.append(len(list(tmp_path.iterdir())))
    )
    assert len(dir_counts) > 2 and set(dir_counts) == {1}
    assert spark.read.parquet(f"{tmp_path}/*").isEmpty()
    labels = values(result, "component")
    assert len(labels) == 61 and len(set(labels)) == 1


def test_nearest_neighbour_handles_dense_clusters_pole_and_antimeridian(spark, dice):
    def generate_points(id_column, count):
        areas = [
            (62, 6, 0.6),
            (62.1, 6.1, 1e-4),
            (89.9, 0, 0.1),
            (0, 180, 0.5),
            (-30, 20, 5),
        ]
        rows = []
        for row_id in range(count):
            lat, lon, spread = dice.choice(areas)
            lon += (
                dice.uniform(-180, 180) if lat > 89 else dice.uniform(-spread, spread)
            )
            lat += dice.uniform(-spread, spread)
            rows.append(
                {
                    id_column: row_id,
                    "latitude": lat,
                    "longitude": (lon + 180) % 360 - 180,
                }
            )
        return rows

    points, targets = generate_points("point_id", 300), generate_points(
        "target_id", 600
    )
    targets += [
        {**target, "target_id": -1 - target["target_id"]} for target in targets[:100]
    ]
    expected = []
    for point in points:
        km, target_id = min(
            (haversine(point, target), target["target_id"]) for target in targets
        )
        if km <= 25:
            expected.append({**point, "target_id": target_id, "distance_km": km})
    assert 0 < len(expected) < len(points)

    position_schema = "latitude DOUBLE, longitude DOUBLE"
    nan_row = (9999, float("nan"), 6.0)
    actual = find_nearest_within(
        make_df(spark, f"point_id BIGINT, {position_schema}", *points, nan_row),
        make_df(spark, f"target_id BIGINT, {position_schema}", *targets, nan_row),
        radius_km=25,
        per_cube=4,
    )
    assert_same_rows(actual, expected)


def test_edit_distance_join_handles_varied_string_lengths(spark, dice):
    def add_typos(text):
        for _ in range(dice.randrange(4)):
            index = dice.randrange(len(text) + 1)
            text = (
                text[:index]
                + dice.choice(["", "x", "\U0001f69a"])
                + text[index + dice.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 5, 5, 6, 12, 62, 63, 64, 65, 66, 67, 130]
    originals = ["".join(dice.choices("abø.", k=length)) for length in lengths]
    left, right = (
        {add_typos(text) for text in originals for _ in range(7)} for _ in range(2)
    )
    expected = [
        {"left_text": a, "right_text": b, "distance": distance}
        for a in left
        for b in right
        if abs(len(a) - len(b)) <= 2 and (distance := levenshtein(a, b)) <= 2
    ]
    sides = (
        make_df(spark, "text STRING", *((text,) for text in side))
        for side in (left, right)
    )
    assert_same_rows(edit_distance_join(*sides), expected)


def test_overlapping_pairs_handles_dense_and_varied_length_intervals(spark, dice):
    start = datetime(2024, 1, 1)
    dense_intervals = {
        (start + timedelta(seconds=n), start + timedelta(hours=8)) for n in range(300)
    }
    random_intervals = set()
    for _ in range(200):
        start_time = start + timedelta(seconds=dice.uniform(-1e6, 1e6))
        random_intervals.add(
            (start_time, start_time + timedelta(microseconds=4 ** dice.randrange(27)))
        )
    intervals = sorted(dense_intervals | random_intervals)
    schema = "k INT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ"
    overlaps = find_overlapping_pairs(
        make_df(spark, schema, *((1, *interval) for interval in intervals)), "k"
    )
    pairs = sorted(
        (tuple(row["a"].values()), tuple(row["b"].values()))
        for row in collect_rows(overlaps)
    )
    assert pairs == [(a, b) for a, b in combinations(intervals, 2) if b[0] < a[1]]


@pytest.mark.parametrize(("long_from", "pairs"), [(-(10**9), 20_001), (-1, 40_001)])
def test_range_join_candidates_stay_bounded_with_one_long_interval(
    spark, long_from, pairs
):
    bounds = (
        f"IF(id < 0, {long_from}, 10 * id) AS start_time",
        "IF(id < 0, 10000000, 5) AS length",
    )
    intervals = spark.range(-1, 20_000).selectExpr(*bounds)
    intervals = intervals.selectExpr(
        "'shared' AS k", "struct(start_time, start_time + length AS end_time)"
    )
    candidates = find_range_join_candidates(
        intervals.toDF("k", "a"), intervals.toDF("k", "b"), "k"
    )
    ((candidate_count, match_count),) = values(
        candidates.selectExpr("count(*) AS tested", "count_if(within) AS within")
    )
    assert match_count == pairs
    assert candidate_count <= pairs + 2 * STARTS_PER_BLOCK * 20_001


def test_tiled_join_emits_all_pairs_and_spreads_skewed_key_across_tasks(spark):
    left = spark.range(1010).selectExpr(
        "IF(id < 1000, 0, nullif(id, 1009)) AS k", "id AS a"
    )
    right = spark.range(1005).selectExpr(
        "IF(id < 1000, 0, nullif(id, 1004)) AS k", "id AS b"
    )
    joined = tiled_join(left, right, "k", rows_per_tile=100).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    tasks = collect_rows(
        joined.selectExpr("task", "a * 2000 + b AS pair", "1 AS one")
        .groupBy("task")
        .sum()
    )
    assert sum(task["sum(one)"] for task in tasks) == 1000 * 1000 + 4
    id_sum_per_side = 1000 * sum(range(1000)) + sum(range(1000, 1004))
    assert sum(task["sum(pair)"] for task in tasks) == 2001 * id_sum_per_side
    assert max(task["sum(one)"] for task in tasks) < 1000 * 1000 / 4


def test_lone_work_time_at_depot_and_near_radius_boundary(spark, dice):
    drivers = [
        {
            "driver_id": key,
            "external_id": str(key % 8),
            "is_montor": 1,
            "access_group_short": level,
        }
        for key, level in enumerate(
            ["LfS", None, "AT", "xAFAx", "", "GP2", None, None, "AT", "LfS"]
        )
    ]
    stops = []
    for key in range(400):
        lat, lon, spread = dice.choice(
            [(62, 6, 0.0005), (62, 6, 0.02), (0, 180, 0.008)]
        )
        start = NOW + timedelta(minutes=dice.randrange(600))
        stop = {
            "asset_id": str(key),
            "external_id": str(dice.randrange(9)),
            "start_time": start,
        }
        stop["end_time"] = start + timedelta(
            seconds=dice.choice([0, 600, 1234.5, 3600])
        )
        stop["latitude"] = lat + dice.uniform(-spread, spread)
        stops.append(
            {
                **stop,
                "longitude": (lon + dice.uniform(-spread, spread) + 180) % 360 - 180,
            }
        )
    expected = movement.time_alone(stops, drivers)
    assert any(row["alone_seconds"] > row["longest_alone_seconds"] for row in expected)
    assert any(row["alone_seconds"] == 0 for row in expected)

    base_schema = (
        "asset_id STRING, external_id STRING, start_time TIMESTAMP, end_time TIMESTAMP"
    )
    stops_df = make_df(
        spark, f"{base_schema}, latitude DOUBLE, longitude DOUBLE", *stops
    )
    assert_same_rows(
        compute_lone_work_time(
            stops_df, make_df(spark, schemas.DRIVERS_SCHEMA, *drivers)
        ),
        expected,
    )


def test_stop_near_depot_joins_merged_periods_instead_of_each_vehicle(spark):
    def make_stops_df(count, latitude):
        return spark.range(count).selectExpr(
            f"'{latitude} ' || id AS asset_id",
            "timestamp_seconds(id) AS start_time",
            "start_time AS open_from",
            "timestamp_seconds(id + 10000) AS end_time",
            f"{latitude}D + id % 7 * 1e-5 AS latitude",
            "6 + id % 11 * 1e-5 AS longitude",
        )

    within_radius = make_stops_df(1000, 62.004)
    outside_radius = make_stops_df(1000, 62.005)
    candidates = find_companion_candidates(
        within_radius.union(outside_radius), make_stops_df(1000, 62), 0.5
    )
    actual = values(candidates, "asset_id", "near")
    assert set(actual) == {(asset, True) for asset in values(within_radius, "asset_id")}
    assert len(actual) <= 8 * 1000


def test_surrogate_ids_stay_unique_on_lane_collisions(spark):
    keys = spark.range(3 * ID_LANES).selectExpr("STRING(id) AS key")
    ids = dict(values(with_surrogate_ids(keys, "key", "new_id", above=2**40)))
    assert len(set(ids.values())) == 3 * ID_LANES
    assert min(ids.values()) > 2**40
    assert (
        dict(
            values(
                with_surrogate_ids(keys.repartition(5), "key", "new_id", above=2**40)
            )
        )
        == ids
    )
