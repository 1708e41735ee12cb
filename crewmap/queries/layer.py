"""Queries on map points, layer edits and edit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.analytics import coverage
from crewmap.layer import edits, points, results
from crewmap.plans import Run, learning, map_sync
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run

_PAYLOAD_EXPR = "STRING(call_id) AS payload"


def _build_map_points(run: Run) -> DataFrame:
    inputs = run.inputs
    return points.build_map_points(
        inputs["drivers"], inputs["vehicles"], inputs["schedules"], run.time, run.rules
    )


def _build_desired_features(run: Run) -> DataFrame:
    return edits.build_desired_features(_build_map_points(run), run.rules)


def _get_edits_by_op(run: Run, op: str) -> DataFrame:
    all_edits = edits.reconcile(
        _build_desired_features(run), run.inputs["layer_features"], run.rules
    )
    return edits.flat(all_edits.where(f"op = '{op}'").drop("op"))


def driver_map_points(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each technician's position and shift status, newest position first."""
    run = create_scratch_run(spark, folder, setup)
    return points.sort_newest_first(_build_map_points(run))


def map_exclusion_reasons(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the reason each driver is included in or excluded from the map."""
    run = create_scratch_run(spark, folder, setup)
    return points.get_exclusion_reasons(
        run.inputs["drivers"], run.inputs["vehicles"], run.rules
    )


def sync_telematics_to_map(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the map edits after ingesting the telematics feed."""
    return edits.summarize_edits(
        map_sync.sync_telematics_to_map(create_scratch_run(spark, folder, setup))
    )


def run_minute_cycle(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the map edits after ingesting all three per-minute feeds."""
    return edits.summarize_edits(
        map_sync.run_minute_cycle(create_scratch_run(spark, folder, setup))
    )


def publish_minute_cycle(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the minute cycle's edits with all fields, read back from its request bodies."""
    run = create_scratch_run(spark, folder, setup)
    map_sync.run_minute_cycle(run)
    return edits.flat(map_sync.read_pending_edits(run)).selectExpr(
        "* EXCEPT (call_id, pos)", _PAYLOAD_EXPR
    )


def reconcile_layer(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the edits that sync the map with the stored drivers and vehicles."""
    return edits.summarize_edits(
        map_sync.reconcile_layer(create_scratch_run(spark, folder, setup))
    )


def project_feature_updates(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the full update payload for each changed feature."""
    run = create_scratch_run(spark, folder, setup)
    return _get_edits_by_op(run, "update")


def project_feature_adds(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the initial attributes and geometry of each new feature."""
    run = create_scratch_run(spark, folder, setup)
    adds = _get_edits_by_op(run, "add")
    return adds.selectExpr(*edits.INSERT_ATTRIBUTES, "x", "y", "wkid")


def publish_layer_edits(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each edit with its request ID, read back from the published requests."""
    published = edits.flat(
        map_sync.publish_layer_edits(create_scratch_run(spark, folder, setup))
    )
    return published.selectExpr(
        "op", "object_id", "asset_id", "send_order", "name", "x", "y", _PAYLOAD_EXPR
    )


def apply_layer_edits(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the table copy of the layer after applying the edits; ``stored_id`` is null for added features."""
    return edits.flat(
        map_sync.update_layer_copy(create_scratch_run(spark, folder, setup))["layer"]
    ).selectExpr(
        "IF(action = 'added', NULL, object_id) AS stored_id",
        "asset_id",
        "id",
        "external_id",
        "name",
        "phone",
        "company",
        "last_updated",
        "is_active",
        "has_shift",
        "vakt_location",
        "visible",
        "is_safety_leader",
        "x",
        "y",
        "action",
    )


def layer_attribute_drift(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find stale text attributes on the map that no edit will refresh."""
    run = create_scratch_run(spark, folder, setup)
    return edits.find_attribute_drift(
        _build_desired_features(run), run.inputs["layer_features"], run.rules
    )


def summarize_edit_results(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count the successful updates per request."""
    run = create_scratch_run(spark, folder, setup)
    return results.count_results_per_request(run.inputs["edit_results"])


def report_edit_failures(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return every failed update with its error, one row per detail line."""
    run = create_scratch_run(spark, folder, setup)
    return results.explode_failure_details(run.inputs["edit_results"])


def failed_edit_backlog(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the features whose latest update failed, and how long they have been failing."""
    run = create_scratch_run(spark, folder, setup)
    return results.get_failure_backlog(
        run.inputs["edit_results"], run.inputs["layer_features"]
    )


def edit_failure_spells(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find streaks of consecutive failed updates per feature, and how long each left the map stale."""
    return results.find_failure_streaks(
        create_scratch_run(spark, folder, setup).inputs["edit_results"]
    )


def nearest_safety_leader(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find the nearest active safety leader for each technician who is not allowed to work alone."""
    run = create_scratch_run(spark, folder, setup)
    return coverage.find_nearest_leaders(_build_map_points(run))


def technician_density_grid(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count technicians per grid cell for a zoomed-out map view."""
    run = create_scratch_run(spark, folder, setup)
    return coverage.build_density_grid(_build_map_points(run))


def standby_site_centres(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Fit twelve standby centres and return the nearest one for each technician."""
    return learning.place_standby_centres(create_scratch_run(spark, folder, setup))
