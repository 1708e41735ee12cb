"""Jobs that produce edits for the map layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from crewmap.layer.edits import (
    apply_edits,
    reconcile,
    get_missing_timestamp_rejects,
    build_desired_features,
)
from crewmap.layer.points import build_map_points
from crewmap.layer.requests import PublishedRequests, batch_edits
from crewmap.plans.cycle import MINUTE_DATASETS, MinuteFeedsStep
from crewmap.plans.feeds import TelematicsStep
from crewmap.plans.history import archive_feed, archive_reports
from crewmap.plans.ingest import apply_steps
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize
from crewmap.sources.inputs import REQUESTS
from crewmap.storage.versions import DraftVersion, Version


def read_published_layer(run: Run) -> DataFrame:
    """Read the input layer. Exported pages are parsed eagerly, so a malformed page fails the run."""
    features = run.inputs["layer_features"]
    return features if run.inputs.has_table("layer_features") else materialize(features)


class LayerSync:
    """Reconciles drivers and vehicles with a layer. Required inputs are resolved on construction."""

    def __init__(self, run: Run, features: DataFrame | None = None) -> None:
        self.run = run
        self.schedules = run.inputs["schedules"]
        self.features = read_published_layer(run) if features is None else features

    def write_edits(
        self,
        partition: str,
        drivers: DataFrame,
        vehicles: DataFrame,
        as_of: datetime | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda edits: edits,
    ) -> DataFrame:
        """Apply ``transform`` to the edits, write them partitioned by op, and quarantine points with no timestamp."""
        run = self.run
        points = build_map_points(
            drivers, vehicles, self.schedules, as_of or run.time, run.rules
        )
        desired_features = materialize(build_desired_features(points, run.rules))
        pending_edits = transform(reconcile(desired_features, self.features, run.rules))
        edits, _ = run_concurrently(
            run.spark,
            lambda: run.outputs.write("edits", partition, pending_edits, "op"),
            lambda: run.quarantine(
                f"{partition}-map", get_missing_timestamp_rejects(desired_features)
            ),
        )
        return edits


def reconcile_layer(run: Run) -> DataFrame:
    """Write the edits that sync the published layer with the current state."""
    fleet = run.fleet()
    return LayerSync(run).write_edits(
        run.label("reconcile"), fleet.drivers, fleet.vehicles
    )


def get_published_requests(run: Run) -> PublishedRequests:
    """Return the published requests in the run's output location."""
    return PublishedRequests(run.spark, run.outputs.path(REQUESTS), run.rules)


def _publish_fleet_edits(run: Run, fleet_label: str, edits: DataFrame) -> int:
    """Publish the edits for a fleet state and return their issue number. A different layer counts as a new run."""
    requests = get_published_requests(run)
    input_fingerprint = run.inputs.fingerprint("layer_features", "schedules")
    issue_number = requests.issue_of(f"{fleet_label}-{input_fingerprint}", run.time)
    requests.publish(issue_number, batch_edits(edits, issue_number))
    return issue_number


def _publish(run: Run, layer_sync: LayerSync, state: Version) -> DataFrame:
    edits = layer_sync.write_edits(state.run, state["drivers"], state["vehicles"])
    _publish_fleet_edits(run, state.run, edits)
    return edits


def sync_telematics_to_map(run: Run) -> DataFrame:
    """Archive and ingest the telematics feed, then write the edits and their request bodies."""
    step = TelematicsStep(run)
    layer_sync = LayerSync(run)
    edits, _ = run_concurrently(
        run.spark,
        lambda: _publish(run, layer_sync, apply_steps(run, "sync", step)),
        lambda: archive_feed(run, "telematics") or archive_reports(run),
    )
    return edits


def run_minute_cycle(run: Run) -> DataFrame:
    """Apply the availability, contractor and telematics feeds, then write edits and request bodies."""
    step = MinuteFeedsStep(run)
    layer_sync = LayerSync(run)
    return _publish(
        run, layer_sync, run.update_fleet("cycle", step.apply, *MINUTE_DATASETS)
    )


def publish_layer_edits(run: Run) -> DataFrame:
    """Write the current edits as request bodies. Reruns are idempotent."""
    fleet_label = f"{run.label('publish', 'drivers', 'vehicles')}-fleet{run.store().latest_number()}"
    return get_published_requests(run).edits(
        _publish_fleet_edits(run, fleet_label, reconcile_layer(run))
    )


def read_pending_edits(run: Run) -> DataFrame:
    """Read the edits from the request bodies that the last job queued for sending."""
    return get_published_requests(run).edits()


def update_layer_copy(run: Run) -> Version:
    """Merge the current edits into the table copy of the layer and publish a new version.

    The copy assigns its own IDs to new features, so it is only for querying and is never used to build requests.
    """

    def merge_edits(draft: DraftVersion) -> None:
        fleet = run.fleet()
        layer_sync = LayerSync(run, draft["layer"] if "layer" in draft else None)
        edits, (max_object_id,) = run_concurrently(
            run.spark,
            lambda: layer_sync.write_edits(draft.run, fleet.drivers, fleet.vehicles),
            layer_sync.features.selectExpr("greatest(max(object_id), 0)").first,
        )
        id_high_water_mark = draft.raise_note("highest object id", max_object_id)
        draft.write(
            "layer", apply_edits(layer_sync.features, edits, id_high_water_mark)
        )

    return run.update(
        "layer", "layer-copy", merge_edits, "drivers", "vehicles", "schedules"
    )
