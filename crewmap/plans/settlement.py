"""Jobs that match requests sent to the map service with their responses."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from crewmap import schemas
from crewmap.fleet.quarantine import get_malformed_responses
from crewmap.layer.outbox import Outbox
from crewmap.layer.requests import PublishedRequests
from crewmap.layer.results import find_duplicate_features
from crewmap.plans.run import Run
from crewmap.session import run_concurrently
from crewmap.sources.inputs import ANSWERS, OUTBOX, REQUESTS, Inputs, MissingInputError
from crewmap.sources.layer import parse_responses
from crewmap.storage.outputs import empty_table


def get_outbox(run: Run) -> Outbox:
    """Return the outbox in the run's output location."""
    return Outbox(run.spark, run.outputs.path(OUTBOX), run.rules)


def settle_requests(run: Run, answer_location: str | None = None) -> DataFrame:
    """Ingest requests and responses into the outbox, and return the outcome of every tracked update.

    Requests are read from the input location, as are responses unless ``answer_location`` is set. Either
    source may be incremental or contain the full history. Malformed responses are quarantined.
    """
    return _update_outbox(run, answer_location).outcomes_by_call()


def track_outbox(run: Run, answer_location: str | None = None) -> DataFrame:
    """Update the outbox, and return whether each send is open and how many of its updates are outstanding.

    Only open sends and those with outstanding updates are written, so the report does not grow with history.
    """
    outbox = _update_outbox(run, answer_location)
    partition = _latest_part_name(outbox)
    sends = outbox.sends()
    run.outputs.write_once(
        "outbox_sends", partition, sends.where("state = 'open' OR outstanding > 0")
    )
    return sends


def settle_adds_and_deletes(run: Run, answer_location: str | None = None) -> DataFrame:
    """Like ``settle_requests``, but return the outcome of every add and delete."""
    return _update_outbox(run, answer_location).adds_and_deletes()


def find_doubled_features(run: Run, answer_location: str | None = None) -> DataFrame:
    """Update the outbox, and write the duplicate map features created by repeated adds."""
    outbox = _update_outbox(run, answer_location)
    duplicates = find_duplicate_features(outbox.adds_and_deletes())
    return run.outputs.write_once(
        "doubled_features", _latest_part_name(outbox), duplicates
    )


def _latest_part_name(outbox: Outbox) -> str:
    return f"version-{outbox.store.latest_number():012d}"


def _update_outbox(run: Run, answer_location: str | None) -> Outbox:
    response_inputs = (
        Inputs(run.spark, answer_location, run.rules) if answer_location else run.inputs
    )
    if REQUESTS not in run.inputs and ANSWERS not in response_inputs:
        raise MissingInputError(
            f"There are no {REQUESTS} in {run.inputs.folder.root}, and no answers either."
        )
    outbox = get_outbox(run)
    responses = _read_or_empty(response_inputs, ANSWERS)
    requests, metadata = _unread_requests(run.inputs, outbox)
    run_concurrently(
        run.spark,
        lambda: outbox.take_in(requests, responses, metadata),
        lambda: run.quarantine(
            run.label("settle"), get_malformed_responses(parse_responses(responses))
        ),
    )
    return outbox


def _unread_requests(
    inputs: Inputs, outbox: Outbox
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the requests, plus checkpoint metadata that lets the outbox skip processed runs next time."""
    if not inputs.has_published_requests():
        return _read_or_empty(inputs, REQUESTS), {}
    published = PublishedRequests(
        inputs.spark, inputs.folder.path(REQUESTS), inputs.rules
    )
    checkpoint_key = f"progress in {published.root}"
    requests, checkpoint = published.bodies_since(
        outbox.store.latest().notes.get(checkpoint_key)
    )
    return requests, {checkpoint_key: checkpoint}


def _read_or_empty(inputs: Inputs, name: str) -> DataFrame:
    return (
        inputs[name]
        if name in inputs
        else empty_table(inputs.spark, schemas.SEND_ATTEMPTS_SCHEMA)
    )
