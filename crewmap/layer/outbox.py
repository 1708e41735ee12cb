"""Track each map service request until its response arrives, and record the outcome of every edit."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crewmap import schemas
from crewmap.layer import results
from crewmap.operators.keyed import first_per_key, aggregate_by_key
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import run_concurrently, materialize
from crewmap.sources.layer import (
    ERROR_TYPE,
    parse_adds_and_deletes,
    parse_responses,
    parse_updates,
    with_default_attempt,
)
from crewmap.storage.buckets import BucketedTable
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.outputs import empty_table
from crewmap.storage.versions import DraftVersion, Version, VersionStore

_RESPONSE_KIND = "answer"
_OPEN, _STANDING = "open_sends", "standing"

_TRAFFIC_SCHEMA = f"{schemas.SEND_ATTEMPTS_SCHEMA}, kind STRING, digest STRING"
_SEND_KEY = ["payload_id", "attempt"]
_OUTCOMES_SCHEMA = f"""
    call_id BIGINT, attempt INT, object_id BIGINT, sent_at TIMESTAMP, success BOOLEAN, error {ERROR_TYPE},
    outcome STRING
"""
_ADDS_AND_DELETES_SCHEMA = f"""
    call_id BIGINT, attempt INT, op STRING, pos INT, asset_id STRING, object_id BIGINT, sent_at TIMESTAMP,
    error {ERROR_TYPE}, outcome STRING
"""
_TOTALS_SCHEMA = (
    "call_id BIGINT, attempt INT, state STRING, sent BIGINT, succeeded BIGINT"
)


class Outbox:
    """A versioned store of ingested requests and responses, with one outcome per send and edit.

    A *send* is keyed by call ID and attempt, so identical request bodies never share a response. Requests and
    responses are append-only and may arrive out of order or more than once. Each run processes only the sends
    with new records: it reads the log segments covering their call IDs and replaces their outcomes. The changes
    are committed atomically as one version, so an interrupted run leaves the outbox unchanged.

    State that is queried after every run is also maintained incrementally, to avoid scanning the full update
    history: per-send totals, open sends, and each object's current outcomes (the ``standing`` table), meaning
    its latest success and any later failures.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.store = VersionStore(spark, location)
        self.rules = rules

    def take_in(
        self,
        requests: DataFrame,
        answers: DataFrame,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Ingest new request and response payloads, saving ``metadata`` in the version's notes.

        The ``attempt`` column is optional, and ``op`` defaults to 'update'. A send keeps its first request
        body but may have several responses. Nothing is written if there are no new records.
        """
        op = "op" if "op" in requests.columns else "'update'"
        columns = "payload_id", "polled_at", "body", "attempt"
        request_rows = with_default_attempt(requests).selectExpr(
            *columns, f"{op} AS kind", "'' AS digest"
        )
        response_rows = with_default_attempt(answers).selectExpr(
            *columns, f"'{_RESPONSE_KIND}'", "sha2(coalesce(body, ''), 256)"
        )
        incoming = materialize(
            first_per_key(
                request_rows.union(response_rows),
                [*_SEND_KEY, "digest"],
                ["polled_at", "body"],
            )
        )

        def get_new_records(version: Version) -> DataFrame:
            return incoming.join(
                _read_candidate_traffic(version, incoming),
                [*_SEND_KEY, "digest"],
                "anti",
            )

        def skip_if_unchanged(draft: DraftVersion) -> Version | None:
            return draft if get_new_records(draft).isEmpty() else None

        def ingest_records(draft: DraftVersion) -> None:
            self._settle(
                draft,
                _traffic_log(draft)
                .append(get_new_records(draft), "payload_id")
                .select(_SEND_KEY)
                .distinct(),
            )
            draft.notes.update(metadata or {})

        self.store.apply("settlement", ingest_records, skip_if_unchanged)

    def outcomes(self) -> DataFrame:
        """Return one row per ``call_id, attempt, object_id``, with its ``outcome``, ``success`` and ``error``."""
        return _outcomes_log(self.store.latest()).read()

    def adds_and_deletes(self) -> DataFrame:
        """Return add and delete outcomes per ``call_id, attempt, pos``. Accepted adds have the service-assigned ID."""
        return _adds_and_deletes_log(self.store.latest()).read()

    def edit_results(self) -> DataFrame:
        """Return the outcomes in the ``edit_results`` schema used by the failure reports."""
        return results.select_best_attempts(self.outcomes()).drop("attempt", "outcome")

    def outcomes_by_call(self) -> DataFrame:
        """Return the best attempt's outcome for each ``call_id, object_id``, with per-call totals."""
        return results.with_call_totals(results.select_best_attempts(self.outcomes()))

    def sends(self) -> DataFrame:
        """Return one row per update send, with its state and number of outstanding updates."""
        version = self.store.latest()
        return results.with_outstanding_count(
            _totals_log(version).read(), _read_current_outcomes(version)
        )

    def outstanding(self) -> DataFrame:
        """Return the unsuccessful ``outcomes`` not superseded by a later update to the same object."""
        return _read_current_outcomes(self.store.latest()).where("success IS NOT TRUE")

    def open_requests(self) -> DataFrame:
        """Return ``call_id, attempt, op, sent_at, body`` for sends of any op that are awaiting a response."""
        version = self.store.latest()
        pending = _read_traffic_for_sends(version, _read_open_sends(version))
        return pending.selectExpr(
            "payload_id call_id", "attempt", "kind op", "polled_at sent_at", "body"
        )

    def _settle(self, draft: DraftVersion, sends: DataFrame) -> None:
        """Recompute the outcomes of the given sends from all their requests and responses in the draft."""
        traffic = _read_traffic_for_sends(draft, sends)
        send_keys = sends.toDF(*results.SEND_KEY)
        outcomes = _outcomes_log(draft)
        totals = _totals_log(draft)
        add_delete_requests = traffic.where(
            "kind IN ('add', 'delete')"
        ).withColumnRenamed("kind", "op")
        responses, has_only_updates, *_ = run_concurrently(
            self.store.spark,
            lambda: materialize(
                parse_responses(traffic.where(f"kind = '{_RESPONSE_KIND}'"))
            ),
            add_delete_requests.isEmpty,
            lambda: outcomes.discard(send_keys, "call_id"),
            lambda: totals.discard(send_keys, "call_id"),
            lambda: _update_open_sends(draft, traffic),
        )
        updates = parse_updates(traffic.where("kind = 'update'"), self.rules)
        new_outcomes = outcomes.append(
            results.resolve_updates(updates, responses), "call_id"
        )
        run_concurrently(
            self.store.spark,
            lambda: totals.append(results.compute_send_totals(new_outcomes), "call_id"),
            lambda: _update_current_outcomes(draft, send_keys, new_outcomes),
            lambda: has_only_updates
            or self._settle_adds_and_deletes(draft, add_delete_requests, responses),
        )
        outcomes.gather("call_id")
        totals.gather("call_id")
        _traffic_log(draft).gather("payload_id")

    def _settle_adds_and_deletes(
        self, draft: DraftVersion, requests: DataFrame, answers: DataFrame
    ) -> None:
        log = _adds_and_deletes_log(draft)
        edits = parse_adds_and_deletes(requests, self.rules)
        log.discard(requests.select(_SEND_KEY).toDF(*results.SEND_KEY), "call_id")
        log.append(results.resolve_adds_and_deletes(edits, answers), "call_id")
        log.gather("call_id")


def _update_open_sends(draft: DraftVersion, traffic: DataFrame) -> None:
    """Update the open sends table. ``traffic`` must hold all requests and responses of the affected sends."""
    open_flags = traffic.selectExpr(*_SEND_KEY, f"kind != '{_RESPONSE_KIND}' AS open")
    open_flags = open_flags.union(
        _read_open_sends(draft).selectExpr(*_SEND_KEY, "true")
    )
    draft.write(
        _OPEN,
        aggregate_by_key(open_flags, _SEND_KEY, "bool_and(open) AS open")
        .where("open")
        .select(_SEND_KEY),
    )


def _update_current_outcomes(
    draft: DraftVersion, sends: DataFrame, new_outcomes: DataFrame
) -> None:
    """Merge the new outcomes of the given sends into the affected ``object_id`` buckets.

    A later response can revoke a success, which restores the failures it had superseded. The outcome
    history is read only in that case, and only for the affected objects.
    """
    table = BucketedTable(draft, _STANDING, "object_id")
    if (buckets := table.reached_by(new_outcomes)) == []:
        return
    stored = _read_current_outcomes(draft, buckets)
    merged = stored.join(sends, results.SEND_KEY, "anti").unionByName(new_outcomes)
    failed = new_outcomes.where("success IS NOT TRUE")
    revoked_ids = (
        stored.where("success")
        .join(failed, [*results.SEND_KEY, "object_id"], "semi")
        .select("object_id")
    )
    if not revoked_ids.isEmpty():
        history = _outcomes_log(draft).read().join(revoked_ids, "object_id", "semi")
        merged = materialize(
            merged.join(revoked_ids, "object_id", "anti").unionByName(history)
        )
    table.write(results.drop_superseded(merged).select(stored.columns), buckets)


def _traffic_log(version: Version) -> SegmentedLog:
    return SegmentedLog(version, "traffic", _TRAFFIC_SCHEMA)


def _read_candidate_traffic(version: Version, sends: DataFrame) -> DataFrame:
    traffic = _traffic_log(version)
    return traffic.read(traffic.reached_by(sends, "payload_id"))


def _read_traffic_for_sends(version: Version, sends: DataFrame) -> DataFrame:
    return _read_candidate_traffic(version, sends).join(sends, _SEND_KEY, "semi")


def _outcomes_log(version: Version) -> SegmentedLog:
    return SegmentedLog(version, "outcomes", _OUTCOMES_SCHEMA)


def _adds_and_deletes_log(version: Version) -> SegmentedLog:
    return SegmentedLog(version, "adds_and_deletes", _ADDS_AND_DELETES_SCHEMA)


def _totals_log(version: Version) -> SegmentedLog:
    return SegmentedLog(version, "totals", _TOTALS_SCHEMA)


def _read_open_sends(version: Version) -> DataFrame:
    return (
        version[_OPEN]
        if _OPEN in version
        else empty_table(version.store.spark, _TRAFFIC_SCHEMA).select(_SEND_KEY)
    )


def _read_current_outcomes(
    version: Version, buckets: list[int] | None = None
) -> DataFrame:
    if _STANDING not in version:
        return empty_table(version.store.spark, _OUTCOMES_SCHEMA)
    return version.read(_STANDING, buckets)
