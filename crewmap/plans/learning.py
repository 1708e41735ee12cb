"""Jobs that train a model, save it to the state location, and run inference with the saved model."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewmap.functions.times import timestamp_literal
from crewmap.layer.points import get_technician_positions
from crewmap.models import availability, standby, technicians
from crewmap.plans.run import Run
from crewmap.session import materialize
from crewmap.storage.versions import DraftVersion


def find_missing_technicians(run: Run) -> DataFrame:
    """Score each driver's likelihood of being a technician, and evaluate the model on held-out drivers."""
    fleet = run.fleet()
    store_name = "models/technicians"
    driver_features = technicians.build_driver_features(
        fleet.drivers, fleet.vehicles, run.inputs["schedules"]
    )
    features = materialize(driver_features)

    def train(draft: DraftVersion) -> None:
        draft.notes["model"] = f"fitted/{uuid.uuid4().hex}"
        technicians.train(features).save(draft.store.folder.path(draft.notes["model"]))

    model_version = run.update(
        store_name, "training", train, "drivers", "vehicles", "schedules"
    )
    model = PipelineModel.load(
        model_version.store.folder.path(model_version.notes["model"])
    )
    partition = run.label("technicians")
    scores = run.outputs.write(
        "technician_scores", partition, technicians.score(model, features)
    )
    run.outputs.write(
        "technician_quality", partition, technicians.evaluate_scores(scores)
    )
    return scores


def forecast_availability(run: Run, test_from: datetime | None = None) -> DataFrame:
    """Train on polls before ``test_from`` (default: the start of the run's UTC day) and forecast the rest."""
    test_from = test_from or run.time.replace(hour=0, minute=0, second=0, microsecond=0)
    polls = materialize(
        availability.build_observations(run.inputs.availability_entries(), run.rules)
    )
    is_training = col("polled_at") < timestamp_literal(test_from)

    def train(draft: DraftVersion) -> None:
        draft.write("rhythm", availability.fit_hourly_profile(polls.where(is_training)))
        draft.write(
            "habits",
            availability.fit_unit_effects(polls.where(is_training), draft["rhythm"]),
        )

    model_version = run.update(
        "models/availability", "training", train, "availability_payloads"
    )
    predictions = availability.forecast(
        polls.where(~is_training), model_version["rhythm"], model_version["habits"]
    )
    partition = run.label("availability")
    forecasts = run.outputs.write("availability_forecasts", partition, predictions)
    run.outputs.write(
        "availability_quality", partition, availability.evaluate_forecasts(forecasts)
    )
    return forecasts


def place_standby_centres(run: Run, count: int = 12) -> DataFrame:
    """Fit standby centres to technician positions, and assign each technician to the nearest centre."""
    fleet = run.fleet()
    technician_positions = get_technician_positions(
        fleet.drivers, fleet.vehicles, run.rules
    )
    positions = materialize(
        technician_positions.select("driver_id", "latitude", "longitude")
    )

    def train(draft: DraftVersion) -> None:
        draft.write("centres", standby.fit_centres(positions, count))

    centres = run.update("models/standby", "training", train, "drivers", "vehicles")[
        "centres"
    ]
    assignments = standby.assign_centres(positions, centres)
    return run.outputs.write("standby_assignments", run.label("standby"), assignments)
