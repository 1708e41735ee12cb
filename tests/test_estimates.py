"""Tests that approximations stay within their error bounds and models beat a baseline on held-out data."""

import math
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest

from crewmap.analytics.sketches import estimate_active_fleet
from crewmap.models import standby
from crewmap.plans import history, learning
from crewmap.queries import feeds as feed_queries
from crewmap.queries import layer as layer_queries
from crewmap.queries import movement as movement_queries
from crewmap.queries import staff as staff_queries
from tests.brute_force import feeds, layer
from tests.brute_force.common import HOUR, floor_time, get, group_rows
from tests.odd_world import NOW
from tests.support import InputDataset, make_df, collect_rows, values

KEYS = {"asset": "asset_id", "driver": "driver.external_id"}
POSITIONS_SCHEMA = "driver_id BIGINT, latitude DOUBLE, longitude DOUBLE"


@pytest.fixture(params=["odd_world", "sample_world"])
def world(request):
    return request.getfixturevalue(request.param)


def test_sketches_estimate_fleet_size_across_overlapping_batches(
    new_run, world, tmp_path
):
    reports = world.tables["telematics_reports"]
    for index, batch in enumerate(
        (reports[: len(reports) * 2 // 3], reports[len(reports) // 3 :])
    ):
        folder = InputDataset.write(
            tmp_path / f"part{index}", telematics_reports=batch
        ).folder
        sketches = history.update_fleet_sketches(new_run(folder, NOW + index * HOUR))
    grain_durations = {"hour": HOUR, "day": 24 * HOUR, "all": None}
    bucketed_reports = [
        {
            **report,
            "grain": grain,
            "period_start": duration and floor_time(report["polled_at"], duration),
        }
        for report in reports
        for grain, duration in grain_durations.items()
    ]
    by_period = group_rows(bucketed_reports, "grain period_start")
    rows = collect_rows(estimate_active_fleet(sketches))
    assert len(rows) == len(by_period)
    for row in rows:
        period_reports = by_period[row["grain"], row["period_start"]]
        for kind, path in KEYS.items():
            exact_count = len(
                {get(report, path) for report in period_reports} - {None, ""}
            )
            assert abs(row[f"{kind}s"] - exact_count) <= max(2, 0.05 * exact_count)


def test_delay_quantiles(spark, world):
    delay_rows = [
        {
            **row,
            "poll_date": row["polled_at"].date(),
            "delay": row["polled_at"] - row["location_timestamp"],
        }
        for row in feeds.accepted(world.tables)
        if row["location_timestamp"]
    ]
    groups = group_rows(delay_rows, "poll_date signal_source")
    rows = collect_rows(feed_queries.approx_report_delay(spark, world.folder))
    assert len(rows) == len(groups)
    for row in rows:
        delays = [
            report["delay"].total_seconds()
            for report in groups[row["poll_date"], row["signal_source"]]
        ]
        assert (row["reports"], row["over_minute"]) == (
            len(delays),
            sum(delay > 60 for delay in delays),
        )
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert fmean(delay < row[column] for delay in delays) <= quantile + 0.005
            assert fmean(delay <= row[column] for delay in delays) >= quantile - 0.005


def test_hot_key_estimates_are_within_error_bounds(spark, world):
    reports = world.tables["telematics_reports"]
    exact_counts = Counter(
        (kind, get(report, path)) for report in reports for kind, path in KEYS.items()
    )
    rows = collect_rows(feed_queries.approx_chatty_assets(spark, world.folder))
    estimates = {(row["kind"], row["hot_key"]): row["est_rows"] for row in rows}
    assert {row["total_rows"] for row in rows} == {len(reports)}
    assert {
        key for key, n in exact_counts.items() if key[1] and n >= 0.01 * len(reports)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] and exact_counts[key] >= 0.005 * len(reports) >= abs(
            estimate - exact_counts[key]
        )


def assert_centroids_converged(rows, positions, num_clusters):
    def project_to_km(row, prefix=""):
        return (row[f"{prefix}longitude"] * 52.2, row[f"{prefix}latitude"] * 111.2)

    points = {row["driver_id"]: project_to_km(row) for row in positions}
    centroids = {row["centre_no"]: project_to_km(row, "centre_") for row in rows}
    assert sorted(row["driver_id"] for row in rows) == sorted(points)
    assert len(centroids) == num_clusters
    for row in rows:
        min_distance = min(
            math.dist(points[row["driver_id"]], centroid)
            for centroid in centroids.values()
        )
        assert row["distance_km"] == pytest.approx(min_distance, abs=1e-6)
    for cluster_id, cluster_rows in group_rows(rows, "centre_no").items():
        cluster_mean = [
            fmean(points[row["driver_id"]][axis] for row in cluster_rows)
            for axis in (0, 1)
        ]
        assert math.dist(cluster_mean, centroids[cluster_id]) <= 1
    global_mean = [fmean(point[axis] for point in points.values()) for axis in (0, 1)]
    total_sum_of_squares = sum(
        math.dist(point, global_mean) ** 2 for point in points.values()
    )
    assert (
        sum(row["distance_km"] ** 2 for row in rows) <= total_sum_of_squares / 5 + 1e-9
    )


def test_standby_centres(spark, sample_world):
    rows = collect_rows(layer_queries.standby_site_centres(spark, sample_world.folder))
    assert_centroids_converged(rows, layer.driver_map_points(sample_world.tables), 12)


@pytest.mark.parametrize("places", [1, 5, 13])
def test_standby_centres_with_mostly_identical_positions(spark, places):
    positions_df = make_df(
        spark,
        POSITIONS_SCHEMA,
        *((n, 62.0, 6 + (n if n < places else 0) / 1e4) for n in range(400)),
    )
    rows = collect_rows(
        standby.assign_centres(positions_df, standby.fit_centres(positions_df))
    )
    assert_centroids_converged(rows, collect_rows(positions_df), min(places, 12))


def test_technician_classifier_meets_auc_threshold_without_label_leakage(
    spark, new_run, sample_world, tmp_path
):
    run = new_run(sample_world.folder)
    tables = sample_world.tables
    rows = collect_rows(learning.find_missing_technicians(run))
    assert len(rows) == len(tables["drivers"])
    assert all(0 <= row["score"] <= 1 for row in rows)
    by_label = group_rows((row for row in rows if row["split"] == "test"), "label")
    score_pairs = [
        (pos["score"], neg["score"]) for pos in by_label[1] for neg in by_label[0]
    ]
    concordance = [(pos > neg) + (pos == neg) / 2 for pos, neg in score_pairs]
    (reported_auc,) = values(
        run.outputs.read("technician_quality", "roc_area DOUBLE"), "roc_area"
    )
    assert fmean(concordance) >= 0.8
    assert reported_auc == pytest.approx(fmean(concordance), abs=0.01)

    held_out_ids = {
        row["driver_id"]
        for row in rows
        if row["split"] != "train" and row["label"] is not None
    }
    flipped_drivers = [
        (
            {**driver, "is_montor": 1 - driver["is_montor"]}
            if driver["driver_id"] in held_out_ids
            else driver
        )
        for driver in tables["drivers"]
    ]
    flipped_dataset = InputDataset.write(
        tmp_path / "flipped", **{**tables, "drivers": flipped_drivers}
    )
    rescored_df = staff_queries.predict_missing_technicians(
        spark, flipped_dataset.folder
    )
    scores = dict(values(rescored_df, "driver_id", "score"))
    assert scores == pytest.approx(
        {row["driver_id"]: row["score"] for row in rows}, abs=1e-6
    )


def test_drivers_are_scored_without_labelled_data(spark, tmp_path):
    dataset = InputDataset.write(tmp_path, drivers=[{"driver_id": 1, "is_montor": 1}])
    scored_df = staff_queries.predict_missing_technicians(spark, dataset.folder)
    assert values(scored_df, "split", "score") == [("unlabelled", pytest.approx(0.5))]


def test_availability_forecast_beats_baseline_without_label_leakage(
    spark, new_run, sample_world, tmp_path
):
    run = new_run(sample_world.folder)
    test_start = NOW - timedelta(hours=12)
    rows = collect_rows(learning.forecast_availability(run))
    records = feeds.unit_records(sample_world.tables)
    base_rate = fmean(
        row["status"] == "active" for row in records if row["polled_at"] < test_start
    )
    mse = fmean((row["score"] - row["actual"]) ** 2 for row in rows)
    assert len(rows) == sum(row["polled_at"] >= test_start for row in records)
    assert mse <= 0.9 * fmean((base_rate - row["actual"]) ** 2 for row in rows)
    reported_mse = values(
        run.outputs.read("availability_quality", "squared_error DOUBLE"),
        "squared_error",
    )
    assert reported_mse == [pytest.approx(mse)]

    masked_payloads = [
        (
            {**row, "body": (row["body"] or "").replace("DriverAvailable", "Other")}
            if row["polled_at"] >= test_start
            else row
        )
        for row in sample_world.tables["availability_payloads"]
    ]
    masked_dataset = InputDataset.write(
        tmp_path / "silenced", availability_payloads=masked_payloads
    )
    rescored_rows = collect_rows(
        movement_queries.predict_unit_availability(spark, masked_dataset.folder)
    )
    expected, actual = (
        {(r["payload_id"], r["pos"]): r["score"] for r in result}
        for result in (rows, rescored_rows)
    )
    assert actual == pytest.approx(expected)
