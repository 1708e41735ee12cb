"""Streams that track vehicle positions by event time, as reported by each vehicle's clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from crewmap.analytics.movement import extract_position_fixes
from crewmap.functions.geo import OVERVIEW_GRID, visible
from crewmap.functions.times import MINUTE, SECOND, period_start
from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key
from crewmap.operators.timeline import Timeline, max_before
from crewmap.session import run_concurrently, materialize
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.versions import DraftVersion
from crewmap.streaming.base import MicroBatchStream


class LatestPositions(MicroBatchStream):
    """Keep the latest fix per vehicle, so that a late report never overwrites a newer position."""

    name = "latest_positions"
    output_mode = "update"

    def source(self, files_per_batch: int | None) -> DataFrame:
        fixes = extract_position_fixes(
            self.run.inputs.stream("telematics_reports", files_per_batch)
        )
        positions = fixes.drop("serial_no", "odometer", "polled_at")
        latest_positions = last_per_key(positions, "asset_id", ["fix_time", "seq"])
        return latest_positions.withColumn("visible", visible(self.run.rules))

    def apply(self, batch: DataFrame, draft: DraftVersion, partition: str) -> None:
        positions = draft.plus("positions", batch)
        draft.write(
            "positions", last_per_key(positions, "asset_id", ["fix_time", "seq"])
        )

    def result(self) -> DataFrame:
        return self.store.latest()["positions"]


class GeofenceCrossings(MicroBatchStream):
    """Log an event when a vehicle enters or exits the visible area. Out-of-order fixes are ignored."""

    name = "geofence_crossings"

    EVENTS = """
        seq {seq_type}, asset_id STRING, event STRING, fix_time TIMESTAMP, external_id STRING,
        latitude DOUBLE, longitude DOUBLE
    """

    def source(self, files_per_batch: int | None) -> DataFrame:
        fixes = extract_position_fixes(
            self.run.inputs.stream("telematics_reports", files_per_batch)
        )
        with_visibility = fixes.withColumn("visible", visible(self.run.rules))
        return with_visibility.drop("serial_no", "is_moving", "odometer", "polled_at")

    def apply(self, batch: DataFrame, draft: DraftVersion, partition: str) -> None:
        timeline = Timeline.of(draft.plus("sides", batch.distinct()), "asset_id", "seq")
        # Negate seq so that the earliest arrival wins ties on fix_time.
        events = (
            timeline.look(
                newest=max_before("struct(fix_time, -1 - seq AS earliness, visible)")
            )
            .rows.where("fix_time > newest.fix_time AND visible != newest.visible")
            .selectExpr(
                "* EXCEPT (visible, newest)",
                "IF(visible = 1, 'enter', 'exit') AS event",
            )
        )
        # The stored fix gets the minimum seq so it sorts before any later batch's reports, even redelivered ones.
        latest_fixes = last_per_key(timeline.rows, "asset_id", ["fix_time", "-1 - seq"])
        next_state = latest_fixes.withColumn("seq", lit(-(2**63)))
        run_concurrently(
            self.run.spark,
            lambda: self.run.outputs.write(self.name, partition, events),
            lambda: draft.write("sides", next_state),
        )

    def result(self) -> DataFrame:
        return self.logged(self.EVENTS)


class PositionWindows(MicroBatchStream):
    """Count reports, vehicles and moving vehicles per 15-minute tumbling window and grid cell.

    The output table always contains every window: closed windows are written once, and open windows are
    overwritten after each batch. Excluded fixes go to a side table, with ``reason`` 'clock' if the fix
    time differs from the poll time by more than the rules' ``clock_slack_seconds``, or 'late' if the poll
    lags earlier batches by more than ``late_poll_seconds``, in which case its window may already be closed.
    Increasing either threshold requires fresh state, since it would reopen closed windows.

    The state has one row per open window, cell and vehicle. Duplicate reports share a poll time, so they
    are deduplicated with a bitmap of one bit per report, retained until the watermark passes the poll.
    """

    name = "position_windows"

    SET_ASIDE = "untimely_fixes"
    COUNTS = """
        window_start TIMESTAMP, cell_y BIGINT, cell_x BIGINT, reports BIGINT, assets BIGINT,
        moving_assets BIGINT
    """

    _WINDOW = 15 * MINUTE
    _CELL = ("window_start", "cell_y", "cell_x")
    _CLOCK_NOTE = "latest poll"

    def source(self, files_per_batch: int | None) -> DataFrame:
        return extract_position_fixes(
            self.run.inputs.stream("telematics_reports", files_per_batch)
        )

    def apply(self, batch: DataFrame, draft: DraftVersion, partition: str) -> None:
        polled_fixes = batch.selectExpr("*", "unix_micros(polled_at) AS poll")
        min_poll, max_poll = polled_fixes.selectExpr("min(poll)", "max(poll)").first()
        if max_poll is None:
            return
        rules = self.run.rules
        max_clock_skew = rules.clock_slack_seconds * SECOND
        allowed_lateness = rules.late_poll_seconds * SECOND
        previous_watermark = (
            draft.notes.get(self._CLOCK_NOTE, min_poll) - allowed_lateness
        )
        reason_expr = f"""CASE WHEN abs(poll - unix_micros(fix_time)) > {max_clock_skew} THEN 'clock'
                          WHEN poll < {previous_watermark} THEN 'late' END AS reason"""
        seen_reports = SegmentedLog(draft, "seen_reports")
        fixes = self._unseen(polled_fixes, seen_reports, min_poll).selectExpr(
            *batch.columns, reason_expr
        )

        watermark = draft.raise_note(self._CLOCK_NOTE, max_poll) - allowed_lateness
        seen_reports.drop(
            segment for segment in seen_reports.parts() if segment.high < watermark
        )
        valid_fixes = fixes.where("reason IS NULL").withColumns(
            {
                **OVERVIEW_GRID.cell(),
                "window_start": period_start("fix_time", self._WINDOW),
            }
        )
        partial_counts = valid_fixes.selectExpr(
            *self._CELL, "asset_id", "1L AS reports", "is_moving"
        )
        partial_counts = draft.plus("open_windows", partial_counts)
        agg_exprs = "sum(reports) AS reports", "max(is_moving) AS is_moving"
        per_vehicle = materialize(
            aggregate_by_key(partial_counts, [*self._CELL, "asset_id"], *agg_exprs)
        )
        is_open = expr(
            f"unix_micros(window_start) > {watermark - max_clock_skew - self._WINDOW}"
        )
        run_concurrently(
            self.run.spark,
            lambda: self.run.outputs.write(
                self.SET_ASIDE, partition, fixes.where("reason IS NOT NULL")
            ),
            lambda: self.run.outputs.write(
                self.name, partition, self._per_cell(per_vehicle.where(~is_open))
            ),
            lambda: self.write_open(self._per_cell(per_vehicle.where(is_open))),
            lambda: draft.write("open_windows", per_vehicle.where(is_open)),
        )

    def result(self) -> DataFrame:
        return self.logged(self.COUNTS)

    @staticmethod
    def _unseen(
        polled_fixes: DataFrame, seen_reports: SegmentedLog, min_poll: int
    ) -> DataFrame:
        """Deduplicate fixes within and across batches, marking each new ``seq`` in a bitmap of 64-bit words."""
        bitmap_exprs = (
            "seq - pmod(seq, 64) AS word",
            "shiftleft(1L, INT(pmod(seq, 64))) AS bit",
        )
        fixes = polled_fixes.distinct().selectExpr("*", *bitmap_exprs)
        if segments := seen_reports.parts(low=min_poll):
            seen_bits = aggregate_by_key(
                seen_reports.read(segments), ["poll", "word"], "bit_or(bits) AS bits"
            )
            fixes = (
                lookup_join(fixes, seen_bits, ["poll", "word"])
                .where("coalesce(bits, 0) & bit = 0")
                .drop("bits")
            )
        fixes = materialize(fixes)
        seen_reports.append(
            aggregate_by_key(fixes, ["poll", "word"], "bit_or(bit) AS bits"), "poll"
        )
        return fixes

    def _per_cell(self, per_vehicle: DataFrame) -> DataFrame:
        agg_exprs = (
            "sum(reports) AS reports",
            "count(*) AS assets",
            "sum(is_moving) AS moving_assets",
        )
        return aggregate_by_key(per_vehicle, self._CELL, *agg_exprs)
