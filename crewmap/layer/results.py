"""Resolve edit outcomes from map service responses. Each response belongs to one attempt of one call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.functions.times import SECOND
from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key
from crewmap.operators.timeline import Timeline, min_from

SEND_KEY = ["call_id", "attempt"]

_FAILED = "success IS NOT TRUE"

# A successful result without an object ID is inconclusive, so it is ignored.
_IS_VALID_RESULT = "IF(result.success, result.objectId IS NOT NULL, result IS NOT NULL)"

_OUTCOME = """
    CASE WHEN unreadable IS NULL THEN 'no_response'
         WHEN unreadable THEN 'unreadable'
         WHEN refusal IS NOT NULL THEN 'refused'
         WHEN result IS NULL THEN 'unanswered'
         WHEN result.success THEN 'succeeded'
         ELSE 'failed' END
"""


def resolve_updates(updates: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``success`` and ``error`` columns to every sent update.

    The updates drive the join, so an update with no response also counts as a failure. If an attempt has
    several responses, the latest readable one is used. If an object has several results, a success is preferred.
    """
    responses = _get_latest_responses(responses)
    exploded = responses.selectExpr(*SEND_KEY, "explode(results) AS result")
    by_object = exploded.selectExpr("*", "result.objectId AS object_id")
    results = last_per_key(by_object, [*SEND_KEY, "object_id"], "result")
    with_response = lookup_join(
        updates, responses.select(*SEND_KEY, "unreadable", "refusal"), SEND_KEY
    )
    return lookup_join(with_response, results, [*SEND_KEY, "object_id"]).selectExpr(
        *updates.columns,
        "IF(refusal IS NULL, result.success, false) AS success",
        "coalesce(refusal, result.error) AS error",
        f"{_OUTCOME} AS outcome",
    )


def resolve_adds_and_deletes(edits: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve the ``outcome`` and ``error`` of every sent add and delete, and the ``object_id`` of each add.

    Add results are matched by request position and delete results by object ID. Multiple responses to one
    attempt are combined. Both operations are irreversible, so a success in any response takes precedence;
    otherwise the latest readable response determines whether the attempt was refused.
    """
    join_key = [*SEND_KEY, "op", "subject"]
    stack_expr = (
        "stack(2, 'add', add_results, 'delete', delete_results) AS (op, results)"
    )
    unpivoted = responses.where("refusal IS NULL").selectExpr(
        *SEND_KEY, "answered_at", stack_expr
    )
    results = unpivoted.selectExpr(
        *SEND_KEY, "op", "answered_at", "posexplode(results) AS (pos, result)"
    )
    valid_results = results.where(_IS_VALID_RESULT).selectExpr(
        "*", "IF(op = 'add', pos, result.objectId) AS subject"
    )
    best_results = last_per_key(
        valid_results, join_key, ["result.success IS TRUE", "answered_at", "result"]
    )
    sent = edits.selectExpr("*", "IF(op = 'add', pos, object_id) AS subject")
    joined = lookup_join(
        sent,
        _get_latest_responses(responses).select(*SEND_KEY, "unreadable", "refusal"),
        SEND_KEY,
    )
    return lookup_join(
        joined, best_results.select(*join_key, "result"), join_key
    ).selectExpr(
        *edits.drop("object_id").columns,
        "IF(result.success, result.objectId, object_id) AS object_id",
        "IF(result.success, NULL, coalesce(refusal, result.error)) AS error",
        f"IF(result.success, 'succeeded', {_OUTCOME}) AS outcome",
    )


def find_duplicate_features(resolved: DataFrame) -> DataFrame:
    """Find duplicate features for the same asset from resolved adds and deletes.

    A run that diffs against a stale export adds the asset again. Both features then match the asset, so no
    later diff deletes either. Among an asset's added and undeleted features, the earliest requested one
    is the ``kept_id``, and one row is returned for each of the others.
    """
    succeeded = resolved.where("outcome = 'succeeded'")
    deleted = succeeded.where("op = 'delete'").select("object_id")
    active = succeeded.where("op = 'add'").join(deleted, "object_id", "anti")
    added = aggregate_by_key(
        active,
        ["asset_id", "object_id"],
        "min(struct(call_id, attempt, pos, sent_at)) AS send",
    )
    originals = aggregate_by_key(
        added, "asset_id", "min_by(object_id, send) AS kept_id"
    )
    duplicates = lookup_join(added, originals, "asset_id", "inner").where(
        "object_id != kept_id"
    )
    return duplicates.selectExpr(
        "asset_id", "object_id", "kept_id", "send.call_id", "send.sent_at AS added_at"
    )


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    return last_per_key(
        responses.drop("raw"),
        SEND_KEY,
        ["NOT unreadable", "answered_at", "results", "refusal"],
    )


def select_best_attempts(resolved: DataFrame) -> DataFrame:
    """Select one attempt per call and object, ranked by success, then having a response, then recency."""
    ordering = ["success IS TRUE", "outcome != 'no_response'", "attempt"]
    return last_per_key(resolved, ["call_id", "object_id"], ordering)


def compute_send_totals(resolved: DataFrame) -> DataFrame:
    """Compute the ``sent`` and ``succeeded`` update counts and the ``state`` of each attempt.

    The state is 'open' until the response to that attempt arrives, then 'settled'.
    """
    state_expr = "IF(bool_or(outcome = 'no_response'), 'open', 'settled') AS state"
    return aggregate_by_key(
        resolved,
        SEND_KEY,
        state_expr,
        "count(*) AS sent",
        "count_if(success) AS succeeded",
    )


def drop_superseded(results: DataFrame) -> DataFrame:
    """Drop results superseded by a later success, keeping each object's last success and all later failures."""
    successes = aggregate_by_key(
        results.where("success"), "object_id", "max(call_id) AS last_success"
    )
    with_last_success = lookup_join(results, successes, "object_id")
    return with_last_success.where("(call_id < last_success) IS NOT TRUE").drop(
        "last_success"
    )


def with_outstanding_count(totals: DataFrame, current_results: DataFrame) -> DataFrame:
    """Add each attempt's ``outstanding`` count: its failed updates that remain after ``drop_superseded``."""
    counts = aggregate_by_key(
        current_results.where(_FAILED), SEND_KEY, "count(*) AS outstanding"
    )
    return totals.join(counts, SEND_KEY, "left").fillna(0, ["outstanding"])


def resolve_edit_acceptance(sent_edits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``call_id, pos``, ``accepted`` and ``given_id`` for each sent edit with a conclusive response.

    Add results are matched by request position, and a null result leaves the add unresolved. Update and delete
    results are matched by object ID. A call-level error rejects the whole call, and unreadable responses are
    ignored. An edit is accepted if any attempt was accepted.
    """
    stack_expr = "stack(3, 'add', add_results, 'update', results, 'delete', delete_results) AS (op, results)"
    unpivoted = responses.where("refusal IS NULL").selectExpr("call_id", stack_expr)
    results = unpivoted.selectExpr(
        "call_id", "op", "posexplode(results) AS (pos, result)"
    )
    valid_results = results.where(_IS_VALID_RESULT).selectExpr(
        "call_id",
        "op",
        "IF(op = 'add', pos, result.objectId) AS subject",
        "IF(result.success, result.objectId, NULL) AS given_id",
    )
    edits = sent_edits.selectExpr(
        "call_id", "pos", "op", "IF(op = 'add', pos, object_id) AS subject"
    )
    refused = edits.join(responses.where("refusal IS NOT NULL"), "call_id", "semi")
    matched = edits.join(valid_results, ["call_id", "op", "subject"])
    agg_exprs = "count(given_id) > 0 AS accepted", "min(given_id) AS given_id"
    return aggregate_by_key(
        matched.unionByName(refused, allowMissingColumns=True),
        ["call_id", "pos"],
        *agg_exprs,
    )


def with_call_totals(resolved: DataFrame) -> DataFrame:
    """Return resolved updates with their error ``code`` and their call's sent and succeeded counts."""
    totals = aggregate_by_key(
        resolved,
        "call_id",
        "count(*) AS call_sent",
        "count_if(success) AS call_succeeded",
    )
    with_code = resolved.selectExpr(
        "call_id", "object_id", "outcome", "IF(success, NULL, error.code) AS code"
    )
    return lookup_join(with_code, totals, "call_id", "inner")


def extract_response_results(responses: DataFrame) -> DataFrame:
    """Extract results from the responses alone, for use when the requests were not retained.

    Without the request, the updates in a refused or unreadable call are unknown, so the call is reported
    as a single failure with a null ``object_id``.
    """
    parse_error = "named_struct('code', NULL, 'description', 'Unreadable answer', 'details', array(raw))"
    failure = f"named_struct('objectId', NULL, 'success', false, 'error', coalesce(refusal, {parse_error}))"
    results_expr = (
        f"inline(IF(unreadable OR refusal IS NOT NULL, array({failure}), results))"
    )
    return responses.selectExpr("call_id", "answered_at", results_expr).selectExpr(
        "call_id", "objectId AS object_id", "answered_at AS sent_at", "success", "error"
    )


def count_results_per_request(results: DataFrame) -> DataFrame:
    """Count the sent, succeeded and failed updates in each request."""
    return aggregate_by_key(
        results,
        "call_id",
        "min(sent_at) AS sent_at",
        "count(*) AS sent",
        "count_if(success) AS succeeded",
        f"count_if({_FAILED}) AS failed",
    )


def explode_failure_details(results: DataFrame) -> DataFrame:
    """Explode failures into one row per error detail, or one row with ``detail_pos`` -1 if there are none."""
    details = results.where(_FAILED).selectExpr(
        "call_id",
        "object_id",
        "error.code",
        "error.description",
        "posexplode_outer(error.details) AS (place, detail)",
    )
    return details.selectExpr(
        "call_id",
        "object_id",
        "coalesce(place, -1) AS detail_pos",
        "code",
        "description",
        "detail",
    )


def get_failure_backlog(results: DataFrame, features: DataFrame) -> DataFrame:
    """Return the features with failed updates since their last success, and when the failures began."""
    streaks = aggregate_by_key(
        drop_superseded(results).where(f"{_FAILED} AND object_id IS NOT NULL"),
        "object_id",
        "count(*) AS failures",
        "min_by(sent_at, call_id) AS failing_since",
        "max(call_id) AS last_call_id",
        "max_by(error.code, call_id) AS last_code",
    )
    layer_features = features.selectExpr(
        "object_id", "true AS shown", "attributes.asset_id"
    )
    return streaks.join(layer_features, "object_id", "left").selectExpr(
        *streaks.columns, "shown IS NOT NULL AS in_layer", "asset_id"
    )


def find_failure_streaks(results: DataFrame) -> DataFrame:
    """Find each feature's streaks of consecutive failed updates, with the recovery time if there is one.

    Updates are ordered by call, and unanswered ones count as failures. ``stale_seconds`` is how long the map
    showed stale values: from sending the first failed update to sending the next successful one, floored at 0.
    """
    updates = results.where("object_id IS NOT NULL")
    updates = updates.select("object_id", "call_id", "sent_at", "success", "error.code")
    next_success = min_from("IF(success, struct(call_id, sent_at), NULL)")
    streaks = aggregate_by_key(
        Timeline.of(updates, "object_id", "call_id")
        .look(recovery=next_success)
        .rows.where(_FAILED),
        ["object_id", "recovery"],
        "min(call_id) AS first_call_id",
        "min_by(sent_at, call_id) AS failing_since",
        "count(*) AS failures",
        "count_if(success IS NULL) AS unanswered",
        "max_by(code, call_id) AS last_code",
    )
    stale_micros = "unix_micros(recovery.sent_at) - unix_micros(least(failing_since, recovery.sent_at))"
    return streaks.selectExpr(
        "* EXCEPT (recovery)",
        "recovery.sent_at AS recovered_at",
        f"({stale_micros}) DIV {SECOND} AS stale_seconds",
    )
