"""Local replicas of the map layer, which determine the edits a map stream can send.

Only the map service assigns object ids. A feature added by a stream has no id until the response to
that add request provides one, and no further request references the feature in the meantime.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from crewmap import schemas
from crewmap.fleet.state import Fleet
from crewmap.functions.times import timestamp_literal
from crewmap.layer.edits import FEATURE_COLUMNS, apply_changes
from crewmap.layer.requests import batch_edits
from crewmap.layer.results import resolve_edit_acceptance
from crewmap.operators.keyed import lookup_join, aggregate_by_key, anti_join
from crewmap.operators.sieve import BloomFilter
from crewmap.plans.map_sync import LayerSync, read_published_layer
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.outputs import empty_table
from crewmap.storage.versions import DraftVersion

EDITS_SCHEMA = f"op STRING, {schemas.LAYER_FEATURES_SCHEMA}"
SENT_EDITS_SCHEMA = f"{EDITS_SCHEMA}, call_id BIGINT, pos INT"

# A sent edit is identified by its request id and its position within that request.
EDIT_KEY_COLUMNS = ["call_id", "pos"]

_DECISIONS_SCHEMA = "call_id BIGINT, pos INT, accepted BOOLEAN, given_id BIGINT"


class LayerReplica(ABC):
    """A stream's replica of the layer, stored in a draft version and initialized from the input layer."""

    # Name of the output table that stores the outgoing edits, one partition per tick.
    outgoing: str

    def __init__(self, run: Run, draft: DraftVersion, stream_name: str) -> None:
        self.run = run
        self.draft = draft
        self.stream = stream_name
        self._decisions = SegmentedLog(
            draft, f"{stream_name}_decisions", _DECISIONS_SCHEMA
        )

    @property
    def features(self) -> DataFrame:
        """The features that the stream diffs its current points against."""
        table_name = f"{self.stream}_layer"
        return (
            self.draft[table_name]
            if table_name in self.draft
            else read_published_layer(self.run)
        )

    @abstractmethod
    def edit(self, fleet: Fleet, tick: datetime, partition: str, issue_id: int) -> None:
        """Write a tick's edits and ``held_assets``, batching sendable edits into requests under ``issue_id``."""

    @abstractmethod
    def take_answers(self, responses: DataFrame) -> None:
        """Apply parsed responses. Idempotent: the first response that resolves an edit wins."""

    @abstractmethod
    def replace(self, export: DataFrame, forget_unanswered: bool) -> None:
        """Replace the replica with a fresh export of the layer."""

    def decisions(self) -> DataFrame:
        """Return the ``accepted`` flag and ``given_id`` of each resolved edit."""
        return self._decisions.read()

    def _write_features(self, features: DataFrame) -> None:
        self.draft.write(f"{self.stream}_layer", features)

    def _write_decisions(self, decisions: DataFrame) -> DataFrame:
        self._decisions.gather("call_id")
        return self._decisions.append(decisions, "call_id")


class ConfirmedReplica(LayerReplica):
    """A replica that applies only accepted edits, so a rejected edit is retried while it is still needed.

    Assets with a pending add get no further edits. Pending edits are stored in one log segment per
    tick, and responses rewrite only the segments they affect.
    """

    outgoing = "edits"

    def __init__(self, run: Run, draft: DraftVersion, stream_name: str) -> None:
        super().__init__(run, draft, stream_name)
        self.open = SegmentedLog(
            draft,
            f"{stream_name}_open_edits",
            f"{SENT_EDITS_SCHEMA}, sent_at TIMESTAMP",
        )

    def edit(self, fleet: Fleet, tick: datetime, partition: str, issue_id: int) -> None:
        held_assets = self._open_adds().select("asset_id", "sent_at", "call_id")

        def batch_sendable_edits(edits: DataFrame) -> DataFrame:
            # Batching counts the edits first, so materialize them to avoid diffing the whole layer twice.
            candidates = materialize(edits).select("*", "attributes.asset_id")
            bloom = BloomFilter.of(held_assets.select("asset_id"))
            sendable = bloom.rest(candidates).union(
                anti_join(bloom.caught(candidates), held_assets, "asset_id")
            )
            return batch_edits(sendable.drop("asset_id"), issue_id)

        def write_outgoing_edits() -> None:
            edits = sync.write_edits(
                partition, fleet.drivers, fleet.vehicles, tick, batch_sendable_edits
            )
            self.open.append(
                edits.withColumn("sent_at", timestamp_literal(tick)), "call_id"
            )
            self.open.gather("call_id")

        if f"{self.stream}_layer" not in self.draft:
            self._write_export(self.features)
        sync = LayerSync(self.run, self.features)
        run_concurrently(
            self.run.spark,
            write_outgoing_edits,
            lambda: self.run.outputs.write("held_assets", partition, held_assets),
        )

    def take_answers(self, responses: DataFrame) -> None:
        if not (segments := self.open.reached_by(responses, "call_id")):
            return
        sent = self.open.read(segments)
        decisions = self._write_decisions(resolve_edit_acceptance(sent, responses))
        accepted = sent.join(decisions.where("accepted"), EDIT_KEY_COLUMNS).withColumn(
            "object_id", col("given_id")
        )
        run_concurrently(
            self.run.spark,
            lambda: self._write_features(
                _apply_accepted_edits(self.features, accepted)
            ),
            lambda: self.open.discard(
                decisions.select(EDIT_KEY_COLUMNS), "call_id", segments
            ),
        )

    def replace(self, export: DataFrame, forget_unanswered: bool) -> None:
        """Reload from an export, marking pending adds found in it as accepted. Other edits may still succeed."""
        exported_ids = aggregate_by_key(
            export.select("*", "attributes.asset_id"),
            "asset_id",
            "max(object_id) AS given_id",
        )
        accepted_adds = (
            self._open_adds()
            .join(exported_ids, "asset_id")
            .selectExpr(*EDIT_KEY_COLUMNS, "true AS accepted", "given_id")
        )
        self.open.discard(
            self._write_decisions(accepted_adds).select(EDIT_KEY_COLUMNS), "call_id"
        )
        if forget_unanswered:
            self.open.drop(self.open.parts())
        self._write_export(export)

    def _open_adds(self) -> DataFrame:
        return (
            self.open.read()
            .where("op = 'add'")
            .select("attributes.asset_id", "sent_at", *EDIT_KEY_COLUMNS)
        )

    def _write_export(self, export: DataFrame) -> None:
        self._write_features(
            export.selectExpr(*FEATURE_COLUMNS, "BIGINT(NULL) AS call_id")
        )


def _apply_accepted_edits(features: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply accepted edits. The highest ``call_id`` wins per feature, regardless of response order.

    A feature has one row and at most one edit per tick, so map-side aggregation would not shrink the shuffle.
    """
    stored = features.selectExpr("'add' AS op", *FEATURE_COLUMNS, "call_id")
    versions = stored.unionByName(edits.select(stored.columns))
    latest_first = "PARTITION BY object_id ORDER BY call_id DESC"
    full_window = (
        f"({latest_first} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    exists = f"bool_or(op = 'add') OVER {full_window} AND NOT bool_or(op = 'delete') OVER {full_window}"
    flagged = versions.selectExpr(
        "*", f"lag(op) OVER ({latest_first}) IS NULL AND {exists} AS remains"
    )
    return flagged.where("remains").select(features.columns)


class OptimisticReplica(LayerReplica):
    """A replica that applies edits without waiting for the service. Features it adds have no object id.

    A second table tracks each added feature's request and, once the response arrives, its assigned id.
    Until then its latest edit is buffered in ``held``. If the add is rejected, the feature is removed.
    """

    outgoing = "sent_edits"

    _ADDED = f"""
        asset_id STRING, sent_at TIMESTAMP, call_id BIGINT, pos INT, object_id BIGINT, held STRUCT<{EDITS_SCHEMA}>
    """
    # A deleted feature stays as a tombstone until the delete is sent, and its asset may be re-added meanwhile.
    _IS_SHOWN = "NOT held.op <=> 'delete'"

    def edit(self, fleet: Fleet, tick: datetime, partition: str, issue_id: int) -> None:
        run, features = self.run, self.features
        edits = LayerSync(run, features).write_edits(
            partition, fleet.drivers, fleet.vehicles, tick
        )
        edits_without_id = edits.where("op != 'add' AND object_id IS NULL")
        added = lookup_join(
            self._added().selectExpr(
                "*", f"IF({self._IS_SHOWN}, asset_id, NULL) AS shown"
            ),
            edits_without_id.selectExpr(
                "attributes.asset_id AS shown",
                f"struct(op, {', '.join(FEATURE_COLUMNS)}) AS edit",
            ),
            "shown",
        ).selectExpr("* EXCEPT (shown, edit, held)", "coalesce(edit, held) AS held")

        def write_outgoing_edits() -> None:
            unblocked = added.where(
                "object_id IS NOT NULL AND held IS NOT NULL"
            ).select(
                "held.op",
                "object_id",
                col("held.attributes")
                .withField("id", col("object_id"))
                .alias("attributes"),
                "held.geometry",
            )
            sendable = edits.where("op = 'add' OR object_id IS NOT NULL").unionByName(
                unblocked
            )
            sent = run.outputs.write(
                self.outgoing, partition, batch_edits(sendable, issue_id)
            )
            sent_adds = sent.where("op = 'add'").withColumn(
                "sent_at", timestamp_literal(tick)
            )
            new_adds = sent_adds.select(
                "attributes.asset_id", "sent_at", *EDIT_KEY_COLUMNS
            )
            buffered_edit = expr("IF(object_id IS NULL, held, NULL)")
            retained_adds = added.where(
                f"object_id IS NULL OR {self._IS_SHOWN}"
            ).withColumn("held", buffered_edit)
            self._write_added(
                retained_adds.unionByName(new_adds, allowMissingColumns=True)
            )

        held_assets = added.where("object_id IS NULL AND held IS NOT NULL").select(
            "asset_id", "sent_at", "call_id"
        )
        updated_features = apply_changes(features, edits).select(FEATURE_COLUMNS)
        run_concurrently(
            run.spark,
            write_outgoing_edits,
            lambda: self._write_features(
                updated_features.union(
                    edits.where("op = 'add'").select(FEATURE_COLUMNS)
                )
            ),
            lambda: run.outputs.write("held_assets", partition, held_assets),
        )

    def take_answers(self, responses: DataFrame) -> None:
        pending_adds = (
            self._added().where("object_id IS NULL").withColumn("op", lit("add"))
        )
        with_decisions = self._added().join(
            self._write_decisions(resolve_edit_acceptance(pending_adds, responses)),
            EDIT_KEY_COLUMNS,
            "left",
        )
        rejected_adds = with_decisions.where(f"NOT accepted AND {self._IS_SHOWN}")
        if not rejected_adds.isEmpty():
            keyed_features = self.features.select("*", "attributes.asset_id")
            self._write_features(
                anti_join(keyed_features, rejected_adds, "asset_id").drop("asset_id")
            )
        retained_adds = with_decisions.where("accepted IS NOT FALSE")
        self._write_added(
            retained_adds.withColumn("object_id", coalesce("object_id", "given_id"))
        )

    def replace(self, export: DataFrame, forget_unanswered: bool) -> None:
        """Reload from an export and drop all pending state. The next tick regenerates any missing edits."""
        self._write_features(export)
        self.draft.tables.pop(f"{self.stream}_added", None)

    def _added(self) -> DataFrame:
        table_name = f"{self.stream}_added"
        return (
            self.draft[table_name]
            if table_name in self.draft
            else empty_table(self.run.spark, self._ADDED)
        )

    def _write_added(self, added: DataFrame) -> None:
        columns = "asset_id", "sent_at", *EDIT_KEY_COLUMNS, "object_id", "held"
        self.draft.write(f"{self.stream}_added", added.select(*columns))
