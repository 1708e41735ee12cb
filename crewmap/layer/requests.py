"""Serialize edits into map service request bodies. Sending is handled externally.

Each request is one file under ``run=<issue_id>/send_order=<n>/op=<op>/call_id=<id>/``: a JSON array of
features for adds and updates, or comma-separated object IDs for deletes. Call IDs increase monotonically
in send order, within and across runs. The sender stores each response under its request's call ID.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, posexplode

from crewmap.layer.edits import INSERT_ATTRIBUTES
from crewmap.operators.keyed import aggregate_by_key
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.layer import (
    ISSUES,
    normalize_service_features,
    read_request_bodies,
    service_attribute_types,
    service_feature_type,
    service_geometry_type,
    service_field_name,
)
from crewmap.storage.files import Folder
from crewmap.storage.versions import DraftVersion, VersionStore

MAX_EDITS_PER_REQUEST = 1000

# A call ID concatenates the run's issue ID, the op's send order and an eight-digit batch number.
_CALLS_PER_OP = 10**8

_SEND_ORDER = "CASE op WHEN 'add' THEN 1 WHEN 'delete' THEN 2 WHEN 'update' THEN 3 END"

# Hash buckets fill unevenly; leaving some headroom keeps nearly all of them under the request limit.
_TARGET_FILL = 0.9


def _feature_json_sql(attributes: Iterable[str], rules: Rules) -> str:
    """Build SQL to serialize an edit as JSON. Nulls are included because an explicit null clears a value."""
    fields = ", ".join(
        f"{name} AS {service_field_name(name, rules)}" for name in attributes
    )
    geometry = f"CAST(geometry AS {service_geometry_type(rules)})"
    feature = f"struct(struct({fields}) AS attributes, {geometry} AS geometry)"
    return f"to_json({feature}, map('ignoreNullFields', 'false'))"


def batch_edits(
    edits: DataFrame, issue_id: int, most_edits: int = MAX_EDITS_PER_REQUEST
) -> DataFrame:
    """Batch edits by op into requests of at most ``most_edits``. Adds ``lot``, ``call_id`` and ``pos``.

    Edits are hashed into buckets (``lot``) to avoid a global sort, and the bucket count scales with the
    number of edits. A bucket that still exceeds the limit is split into several requests.
    """
    # Safe to broadcast: one row per op, so at most three rows.
    buckets_per_op = aggregate_by_key(
        edits, "op", f"ceil(count(*) / {_TARGET_FILL * most_edits}D) AS lots"
    )
    key = "object_id, attributes.asset_id"
    bucketed = edits.join(broadcast(buckets_per_op), "op").selectExpr(
        "*", f"pmod(xxhash64({key}), lots) AS lot"
    )
    ranked = bucketed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY op, lot ORDER BY {key}) - 1 AS rank"
    )
    base_call_id = f"({issue_id}L * 10 + {_SEND_ORDER}) * {_CALLS_PER_OP}"
    batch_exprs = (
        f"{base_call_id} + rank DIV {most_edits} * lots + lot AS call_id",
        f"rank % {most_edits} AS pos",
    )
    return ranked.selectExpr(*edits.columns, "lot", *batch_exprs)


def build_request_bodies(
    batched_edits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one ``send_order, op, call_id, body`` row per request from the output of ``batch_edits``."""
    add_json = _feature_json_sql(INSERT_ATTRIBUTES, rules)
    update_json = _feature_json_sql(service_attribute_types(rules), rules)
    item_expr = f"CASE op WHEN 'add' THEN {add_json} WHEN 'update' THEN {update_json} ELSE STRING(object_id) END AS item"
    items = batched_edits.select("*", "attributes.*").selectExpr(
        "op", "lot", "call_id", "pos", item_expr
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(pos, item))).item, ',') AS items"
    )
    body_expr = "IF(op = 'delete', items, '[' || items || ']') AS body"
    requests = aggregate_by_key(items, ["op", "lot", "call_id"], concat_expr)
    return requests.selectExpr(
        f"{_SEND_ORDER} AS send_order", "op", "call_id", body_expr
    )


class PublishedRequests(Folder):
    """Request files for all runs. Each run's requests are published atomically and are immutable."""

    def __init__(
        self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.spark, self.rules = spark, rules
        self._issues = VersionStore(spark, self.path(ISSUES))

    def issue_of(self, run_id: str, run_time: datetime) -> int:
        """Get or allocate a run's issue ID. IDs increase monotonically and are stable across repeated calls.

        The ID is at least the run time in epoch seconds, so recreating a lost folder does not reuse call IDs.
        """

        def allocate_issue_id(draft: DraftVersion) -> None:
            draft.notes["issue"] = max(
                draft.notes.get("issue", 0) + 1, int(run_time.timestamp())
            )

        return self._issues.apply_once(run_id, allocate_issue_id).notes["issue"]

    def has(self, issue_id: int) -> bool:
        """Check whether the requests for ``issue_id`` have been published."""
        return self.exists(f"run={issue_id}")

    def publish(self, issue_id: int, batched_edits: DataFrame) -> None:
        """Write the output of ``batch_edits`` as request bodies, unless already published."""
        if not self.has(issue_id):
            staging_dir = self.hidden_name()
            bodies = build_request_bodies(batched_edits, self.rules)
            bodies.write.partitionBy("send_order", "op", "call_id").text(
                self.path(staging_dir)
            )
            self.reveal(staging_dir, f"run={issue_id}")

    def edits(self, issue_id: int | None = None) -> DataFrame:
        """Read the edits from the published requests for ``issue_id``, defaulting to the latest."""
        issue_id = issue_id or self._issues.latest().notes["issue"]
        return read_requests(self.spark, self.path(f"run={issue_id}"), self.rules)

    def bodies_since(self, checkpoint: list[int] | None) -> tuple[DataFrame, list[int]]:
        """Return the requests published since ``checkpoint``, and the checkpoint for the next call.

        A checkpoint lists 1-based run numbers: runs with an issue ID but no requests yet, then the next run.
        """
        *pending_runs, start_run = checkpoint or [1]
        next_run = self._issues.latest_number() + 1
        issue_ids = {
            run: self._issues.version(run).notes["issue"]
            for run in (*pending_runs, *range(start_run, next_run))
        }
        folders = {
            run: self.path(f"run={issue_id}")
            for run, issue_id in issue_ids.items()
            if self.has(issue_id)
        }
        return read_request_bodies(self.spark, *folders.values()), [
            *sorted(issue_ids.keys() - folders),
            next_run,
        ]


def read_requests(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse a folder of request bodies into edits, each with its ``send_order``, ``call_id`` and ``pos``."""
    bodies = read_request_bodies(spark, folder).selectExpr(
        "*", f"{_SEND_ORDER} AS send_order", "payload_id AS call_id"
    )
    request_columns = ("op", "send_order", "call_id")
    exploded_features = posexplode(
        from_json("body", f"ARRAY<{service_feature_type(rules)}>")
    )
    features = (
        bodies.where("op != 'delete'")
        .select(*request_columns, exploded_features)
        .select(*request_columns, "pos", "col.*")
    )
    deletes = bodies.where("op = 'delete'").selectExpr(
        *request_columns,
        "posexplode(CAST(split(body, ',') AS ARRAY<BIGINT>)) AS (pos, object_id)",
    )
    return normalize_service_features(features, rules).unionByName(
        deletes, allowMissingColumns=True
    )
