"""Streams that keep the map layer in sync with the feeds."""

from __future__ import annotations

import time
from abc import abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from crewmap.fleet.quarantine import get_telematics_rejects, get_malformed_responses
from crewmap.fleet.state import Fleet
from crewmap.functions.times import epoch_micros, as_utc, timestamp_literal
from crewmap.plans.feeds import EnrichmentStep, StreamingTelematicsStep
from crewmap.plans.map_sync import read_published_layer, get_published_requests
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize
from crewmap.sources.inputs import ANSWERS, Inputs
from crewmap.sources.layer import parse_responses
from crewmap.storage.versions import DraftVersion, Version, VersionStore
from crewmap.streaming.base import Backlog, MicroBatchStream, advance_feed_watermarks
from crewmap.streaming.copies import (
    EDITS_SCHEMA,
    EDIT_KEY_COLUMNS,
    SENT_EDITS_SCHEMA,
    OptimisticReplica,
    ConfirmedReplica,
    LayerReplica,
)
from crewmap.streaming.upserts import (
    MINUTE_FEEDS,
    FleetStream,
    merge_in_poll_order,
    read_minute_feeds,
)


@dataclass(frozen=True)
class Ticks:
    """A fixed-interval schedule of map refreshes (ticks), unbounded unless ``last`` is set.

    ``first`` applies only to a stream that has never run. In wall-clock time, a tick is due ``grace``
    after its scheduled time, so that files polled just before it can arrive.
    """

    first: datetime
    every: timedelta
    last: datetime | None = None
    grace: timedelta = timedelta(seconds=5)

    def starting_at(self, tick: datetime) -> Iterator[datetime]:
        """Yield ``tick`` and all subsequent ticks, in UTC."""
        while self.last is None or as_utc(tick) <= as_utc(self.last):
            yield as_utc(tick)
            tick = as_utc(tick) + self.every

    def is_last(self, tick: datetime) -> bool:
        """Return whether this is the final tick of the schedule."""
        return self.last is not None and tick + self.every > as_utc(self.last)

    def opens_day(self, tick: datetime) -> bool:
        """Return whether this is the first tick at or after midnight UTC."""
        return (tick - self.every).date() < tick.date()


class MapStream(FleetStream):
    """On each tick, merge the input polled so far and write the map edits and their request bodies.

    A tick runs as soon as the watermark passes it. Shifts start and end even when no vehicle reports,
    so ``keep_time`` also triggers ticks by wall-clock time; late input is merged at the next tick.
    The final tick drains the backlog, so the watermark alone never triggers it.

    A tick first consumes the responses in ``response_location``, which defaults to the input. It commits
    before its requests are published, so an interruption can delay them but never change what was sent.
    ``exchange`` is a hook for an in-process sender, called with the tick time before and after these steps.
    """

    copy_kind: type[LayerReplica] = OptimisticReplica

    def __init__(
        self,
        run: Run,
        schedule: Ticks,
        response_location: str | None = None,
        exchange: Callable[[datetime], None] = lambda _: None,
    ) -> None:
        super().__init__(run)
        self.ticks, self.exchange = schedule, exchange
        self.requests = get_published_requests(run)
        self.answers = ResponseStream(self, response_location)
        self._next_tick_note, self._clock_note = (
            f"{self.name} next tick",
            f"{self.name} complete until",
        )
        self._outgoing_note = f"{self.name} last part and issue"

    @abstractmethod
    def hold(self, batch: DataFrame, draft: DraftVersion, partition: str) -> int | None:
        """Buffer a batch in the backlog and return the watermark before which input is complete, if known."""

    @abstractmethod
    def advance(self, fleet: Fleet, due_rows: DataFrame | None, tick: datetime) -> None:
        """Advance the fleet state to ``tick`` by applying the rows due at that tick."""

    def merge(self, batch: DataFrame, fleet: Fleet, partition: str) -> None:
        fleet.draft.notes[self._clock_note] = self.hold(batch, fleet.draft, partition)

    def catch_up(self, files_per_batch: int | None = None) -> Self:
        watermark = (
            super().catch_up(files_per_batch).store.latest().notes.get(self._clock_note)
        )

        def is_complete(tick: datetime) -> bool:
            return (
                watermark is not None
                and epoch_micros(tick) < watermark
                and not self.ticks.is_last(tick)
            )

        return self._run_ticks(is_complete)

    def follow(self, interval: str, files_per_batch: int | None = None) -> None:
        """Alternate ``catch_up`` and ``keep_time``, so that available input is read before a tick runs."""
        (period,), start_time = (
            self.run.spark.sql(f"SELECT INTERVAL '{interval}'").first(),
            time.monotonic(),
        )
        while True:
            elapsed = time.monotonic() - start_time
            self.catch_up(files_per_batch).keep_time(
                self.run.time + timedelta(seconds=elapsed)
            )
            time.sleep(
                max(start_time + elapsed + period.total_seconds() - time.monotonic(), 0)
            )

    def keep_time(self, now: datetime) -> Self:
        return self._run_ticks(lambda tick: tick <= as_utc(now) - self.ticks.grace)

    def finish(self) -> Self:
        return self._run_ticks(lambda tick: tick <= self.run.time)

    def copy_in(self, draft: DraftVersion) -> LayerReplica:
        """Return the stream's layer replica in ``draft``."""
        return self.copy_kind(self.run, draft, self.name)

    def reload_layer(self, forget_unanswered: bool = False) -> Self:
        """Replace the stream's layer replica with the export currently in the input.

        Set ``forget_unanswered`` only if no pending edit can still reach the service.
        """
        export = read_published_layer(self.run)
        self.between_batches(
            lambda draft: self.copy_in(draft).replace(export, forget_unanswered)
        )
        return self

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return the edits per ``tick``. Partitions before ``since``, if given, are pruned without being listed."""
        return self._of_ticks("edits", EDITS_SCHEMA, since)

    def held_assets(self, since: datetime | None = None) -> DataFrame:
        """Return the assets blocked on a pending add at each ``tick``, with that add's ``call_id``."""
        return self._of_ticks(
            "held_assets", "asset_id STRING, sent_at TIMESTAMP, call_id BIGINT", since
        )

    def tick_part(self, tick: datetime) -> str:
        """Return the output partition name for a tick."""
        return f"{self.name}-tick-{epoch_micros(tick):018d}"

    def _of_ticks(self, table: str, schema: str, since: datetime | None) -> DataFrame:
        next_tick = self._next_tick(self.store.latest())
        partitions = None
        if since:
            num_ticks = (next_tick - as_utc(since)) // self.ticks.every
            partitions = [
                self.tick_part(next_tick - offset * self.ticks.every)
                for offset in range(1, num_ticks + 1)
            ]
        df = self.run.outputs.read(table, schema, partitions)
        committed = df.where(
            f"run > '{self.name}-tick-' AND run < '{self.tick_part(next_tick)}'"
        )
        return committed.selectExpr(
            "* EXCEPT (run)", "timestamp_micros(BIGINT(right(run, 18))) AS tick"
        )

    def _run_ticks(self, is_due: Callable[[datetime], bool]) -> Self:
        if self._next_tick_note not in self.store.latest().notes:
            self.between_batches(self._begin)
        self._publish_requests()
        for tick in takewhile(
            is_due, self.ticks.starting_at(self._next_tick(self.store.latest()))
        ):
            self.exchange(tick)
            self.answers.catch_up()
            self.between_batches(partial(self._tick, tick))
            self._publish_requests()
            self.exchange(tick)
        self.answers.catch_up()
        return self

    def _begin(self, draft: DraftVersion) -> None:
        fleet = Fleet(draft, self.run.inputs)
        fleet.begin_stream()
        fleet.complete()
        draft.notes[self._next_tick_note] = as_utc(self.ticks.first).isoformat()

    def _tick(self, tick: datetime, draft: DraftVersion) -> None:
        fleet = Fleet(draft, self.run.inputs)
        partition = self.tick_part(tick)
        due_rows = Backlog(draft).take(
            until=None if self.ticks.is_last(tick) else epoch_micros(tick)
        )
        self.advance(fleet, due_rows, tick)
        issue_id = self.requests.issue_of(partition, tick)
        self.copy_in(draft).edit(fleet, tick, partition, issue_id)
        draft.notes[self._outgoing_note] = partition, issue_id
        draft.notes[self._next_tick_note] = (tick + self.ticks.every).isoformat()

    def _publish_requests(self) -> None:
        """Publish the most recent tick's requests, unless they are already published."""
        partition, issue_id = self.store.latest().notes.get(
            self._outgoing_note, (None, None)
        )
        if partition and not self.requests.has(issue_id):
            outgoing_edits = self.run.outputs.read(
                self.copy_kind.outgoing, f"{SENT_EDITS_SCHEMA}, lot BIGINT", [partition]
            )
            self.requests.publish(issue_id, outgoing_edits)

    def _next_tick(self, version: Version) -> datetime:
        stored_tick = version.notes.get(self._next_tick_note)
        return (
            datetime.fromisoformat(stored_tick)
            if stored_tick
            else as_utc(self.ticks.first)
        )


class ResponseStream(MicroBatchStream):
    """Consume the map service's responses as a separate stream, so that each file is read once."""

    quarantines = ("answers",)

    def __init__(self, map_stream: MapStream, location: str | None) -> None:
        self.name = f"{map_stream.name}_answers"
        self.stream = map_stream
        super().__init__(map_stream.run)
        if location:
            self.inputs = Inputs(self.run.spark, location, self.run.rules)

    def open_store(self) -> VersionStore:
        return self.stream.store

    def catch_up(self, files_per_batch: int | None = None) -> Self:
        return super().catch_up(files_per_batch) if ANSWERS in self.inputs else self

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.inputs.stream(ANSWERS, files_per_batch)

    def apply(self, batch: DataFrame, draft: DraftVersion, partition: str) -> None:
        responses = materialize(parse_responses(batch))
        run_concurrently(
            self.run.spark,
            lambda: self.stream.copy_in(draft).take_answers(responses),
            lambda: self.run.quarantine(partition, get_malformed_responses(responses)),
        )

    def result(self) -> DataFrame:
        """Return the service's decision for each resolved edit."""
        return self.stream.copy_in(DraftVersion(self.store, self.name)).decisions()


class LayerEdits(MapStream):
    """Sync the map with the telematics feed only."""

    name = "layer_edits"
    quarantines = ("telematics",)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.run.inputs.stream("telematics_reports", files_per_batch)

    def hold(self, batch: DataFrame, draft: DraftVersion, partition: str) -> int | None:
        reports = Backlog(draft).add(batch)
        self.run.quarantine(partition, get_telematics_rejects(reports))
        return advance_feed_watermarks(
            reports.withColumn("feed", lit("telematics")), draft, "telematics"
        )[0]

    def advance(self, fleet: Fleet, due_rows: DataFrame | None, tick: datetime) -> None:
        if due_rows is not None:
            step = StreamingTelematicsStep(
                self.run, due_rows, now=timestamp_literal(tick)
            )
            step.store_last_reports()
            step.merge(fleet)


class ConfirmedMap(LayerEdits):
    """Sync the map with the telematics feed, updating the replica only with edits the service accepts."""

    name = "confirmed_map"
    copy_kind = ConfirmedReplica

    def result(self, since: datetime | None = None) -> DataFrame:
        """Return the edits with their ``outcome`` ('accepted', 'refused' or 'pending') and ids of accepted adds."""
        with_decisions = self._of_ticks("edits", SENT_EDITS_SCHEMA, since).join(
            self.answers.result(), EDIT_KEY_COLUMNS, "left"
        )
        outcome = "CASE WHEN accepted THEN 'accepted' WHEN NOT accepted THEN 'refused' ELSE 'pending' END"
        derived_columns = {
            "object_id": coalesce("object_id", "given_id"),
            "outcome": expr(outcome),
        }
        return with_decisions.withColumns(derived_columns).drop("accepted", "given_id")


class LiveMap(MapStream):
    """Run the full pipeline: the three per-minute feeds, the midnight enrichment and the map edits."""

    name = "live_map"
    quarantines = MINUTE_FEEDS

    def source(self, files_per_batch: int | None) -> DataFrame:
        return read_minute_feeds(self.run, files_per_batch)

    def hold(self, batch: DataFrame, draft: DraftVersion, partition: str) -> int | None:
        watermarks = advance_feed_watermarks(
            Backlog(draft).add(batch), draft, *MINUTE_FEEDS
        )
        return None if None in watermarks else min(watermarks)

    def advance(self, fleet: Fleet, due_rows: DataFrame | None, tick: datetime) -> None:
        if due_rows is not None:
            merge_in_poll_order(self.run, due_rows, fleet, self.tick_part(tick))
        if self.ticks.opens_day(tick):
            EnrichmentStep(self.run, now=timestamp_literal(tick)).apply(
                fleet, self.tick_part(tick)
            )
