"""Shared support for starting streams and applying each micro-batch exactly once."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crewmap.fleet.quarantine import payloads_to_quarantine_rows
from crewmap.operators.keyed import aggregate_by_key
from crewmap.plans.run import Run
from crewmap.sources.inputs import ANSWERS, FEEDS
from crewmap.sources.payloads import build_empty_file_rows, parse_file_names
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.retention import Retention, expire
from crewmap.storage.versions import DraftVersion, VersionStore
from crewmap.streaming.arrivals import list_batch_files

# Without this limit, a stream with no retention policy would track every directory it has ever written.
_MAX_CACHED_NAMES = 100_000

_ROWS_PER_BACKLOG_FILE = 50_000


class MicroBatchStream(ABC):
    """A stream that applies its micro-batches to versioned tables using batch DataFrame operations.

    Unlike per-key state functions, these can spread a hot key across many tasks. The batch id is
    published with the tables, so replaying a batch after a restart is a no-op.
    """

    name: str
    output_mode = "append"

    # Feeds whose unreadable payloads this stream quarantines, in the same order as the query's sources.
    quarantines: tuple[str, ...] = ()

    def __init__(self, run: Run) -> None:
        self.run = run
        self.inputs = run.inputs
        self.store = self.open_store()
        self.retention: Retention | None = None

    def keeping(self, retention: Retention) -> Self:
        """Expire old versions after each publish, and delete the files this stream wrote for them."""
        self.retention = retention
        return self

    def open_store(self) -> VersionStore:
        """Open the store that holds the job's state between batches."""
        return self.run.store(f"streams/{self.name}")

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, draft: DraftVersion, partition: str) -> None:
        """Apply one batch to the draft and write its output to ``partition``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's results so far."""

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as '1 minute', or else process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.source(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .foreachBatch(self.fold)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> Self:
        """Process the input that has arrived since the job last ran."""
        query = self.start(files_per_batch=files_per_batch)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def follow(self, trigger_interval: str, files_per_batch: int | None = None) -> None:
        """Keep processing input at an interval such as '1 minute', until interrupted."""
        self.start(trigger_interval, files_per_batch).awaitTermination()

    def keep_time(self, now: datetime) -> Self:
        """Run any time-triggered work that is due at ``now``. This is a no-op for most streams."""
        return self

    def finish(self) -> Self:
        """Mark the input as complete up to the run time and flush any buffered data."""
        return self

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been applied."""

        def apply_batch(draft: DraftVersion) -> None:
            self.apply(batch_df, draft, self.part(batch_id))
            for source_index, feed in enumerate(self.quarantines):
                self._quarantine_empty_files(feed, source_index, batch_id)

        self.store.update(self.name, batch_id, apply_batch)
        self._expire()

    def between_batches(self, update_fn: Callable[[DraftVersion], None]) -> None:
        """Publish a state update outside of any micro-batch."""
        self.store.apply(self.name, update_fn)
        self._expire()

    def part(self, batch_id: int) -> str:
        """Return the name of a batch's output partition."""
        return f"{self.name}-{batch_id:012d}"

    def write_open(self, df: DataFrame) -> None:
        """Overwrite the ``open`` output partition, which holds results that may still change."""
        self.run.outputs.write(self.name, "open", df)

    def logged(self, schema: str) -> DataFrame:
        """Read the job's output table, excluding the partitions of unpublished batches."""
        last_batch_id = self.store.latest().position(self.name)
        last_partition = "" if last_batch_id is None else self.part(last_batch_id)
        output_df = self.run.outputs.read(
            self.name, schema.format(seq_type=self.run.inputs.seq_type)
        )
        return output_df.where(
            f"run = 'open' OR run BETWEEN '{self.name}-' AND '{last_partition}'"
        ).drop("run")

    def _expire(self) -> None:
        if self.retention:
            expire(self.store, self.retention)
        elif len(self.store.made) > _MAX_CACHED_NAMES:
            self.store.made.clear()

    @property
    def _checkpoint(self) -> str:
        return f"{self.run.state_location}/checkpoints/{self.name}/batches"

    def _quarantine_empty_files(
        self, feed: str, source_index: int, batch_id: int
    ) -> None:
        """Quarantine empty files from the batch's file list, as they trigger a batch but produce no rows."""
        run = self.run
        if self.inputs.has_table({**FEEDS, "answers": ANSWERS}[feed]):
            return
        batch_files = list_batch_files(
            run.spark, self._checkpoint, source_index, batch_id
        )
        if empty_files := list(self.inputs.folder.empty_among(batch_files)):
            payloads_df = parse_file_names(
                build_empty_file_rows(run.spark, empty_files)
            )
            run.quarantine(
                self.part(batch_id),
                payloads_to_quarantine_rows(payloads_df, feed, "file_id", "''"),
            )


class Backlog:
    """Input buffered in a draft until processing reaches its poll time.

    Each batch is written once as its own segment, and ``take`` reads only the files that contain due rows.
    Input arrives in time order, so the rows that fall due together are clustered. Files are kept small
    so that those rows are not concentrated in a few tasks.
    """

    def __init__(self, draft: DraftVersion) -> None:
        self._draft = draft
        self._log = SegmentedLog(draft, f"{draft.run}_backlog")
        self._taken_note = f"{draft.run} backlog taken until"

    def __bool__(self) -> bool:
        return bool(self._log.parts())

    def add(self, df: DataFrame) -> DataFrame:
        """Buffer rows and return them as stored. Late rows are due just after the last consumed time."""
        consumed_until = self._draft.notes.get(self._taken_note)
        earliest_due = "NULL" if consumed_until is None else consumed_until + 1
        df = df.selectExpr(
            "*", f"greatest(unix_micros(polled_at), {earliest_due}) AS due"
        )
        return self._log.append(
            df, "due", maxRecordsPerFile=_ROWS_PER_BACKLOG_FILE
        ).drop("due")

    def take(self, until: int | None) -> DataFrame | None:
        """Remove and return the rows due by ``until`` (epoch microseconds), or all rows if it is ``None``.

        Returns None if no segment can contain due rows.
        """
        consumed_until = self._draft.notes.get(self._taken_note)
        cutoff = math.inf if until is None else until
        due_segments = (
            self._log.parts(high=cutoff)
            if consumed_until is None or consumed_until < cutoff
            else []
        )
        self._draft.raise_note(self._taken_note, until)
        if not due_segments:
            return None
        self._log.drop(segment for segment in due_segments if segment.high <= cutoff)
        predicates = (
            f"due {op} {bound}"
            for op, bound in ((">", consumed_until), ("<=", until))
            if bound is not None
        )
        due_df = self._log.read(due_segments).where(" AND ".join(predicates) or "true")
        file_names = [
            name
            for (name,) in due_df.select("_metadata.file_name").distinct().collect()
        ]
        return due_df.where(col("_metadata.file_name").isin(file_names)).drop("due")


def advance_feed_watermarks(
    batch_df: DataFrame, draft: DraftVersion, *feeds: str
) -> list[int | None]:
    """Update and return each feed's maximum ``polled_at`` in microseconds; ``None`` until its first row."""
    latest_by_feed = dict(
        aggregate_by_key(batch_df, "feed", "max(unix_micros(polled_at))").collect()
    )
    return [
        draft.raise_note(f"{draft.run} clock of {feed}", latest_by_feed.get(feed))
        for feed in feeds
    ]
