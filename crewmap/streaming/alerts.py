"""Streaming alerts for vehicles that stop reporting and units that move while marked inactive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.functions.times import HOUR, MINUTE, period_start
from crewmap.operators.intervals import count_nearby_events
from crewmap.operators.keyed import aggregate_by_key
from crewmap.session import run_concurrently, materialize, ensure_parallelism
from crewmap.sources.availability import parse_availability, filter_unit_records
from crewmap.sources.telematics import flatten_reports
from crewmap.storage.logs import SegmentedLog
from crewmap.storage.versions import DraftVersion
from crewmap.streaming.base import MicroBatchStream, advance_feed_watermarks


class SilenceAlerts(MicroBatchStream):
    """Open an alert when a vehicle has not reported for too long, and close it when reporting resumes.

    Gaps are measured in event time, using the latest poll of any vehicle as the watermark. Closed alerts
    are written once, and the table of open alerts is replaced after each batch.
    """

    name = "silence_alerts"

    ALERTS = "asset_id STRING, last_heard TIMESTAMP, alert_at TIMESTAMP, heard_again TIMESTAMP"
    LONGEST_SILENCE = 2 * HOUR

    def source(self, files_per_batch: int | None) -> DataFrame:
        reports_df = self.run.inputs.stream("telematics_reports", files_per_batch)
        return reports_df.selectExpr("coalesce(asset_id, '') AS asset_id", "polled_at")

    def apply(self, batch_df: DataFrame, draft: DraftVersion, partition: str) -> None:
        gaps_df = materialize(self._pauses(draft.plus("last_heard", batch_df)))
        # Reports without an asset raise no alert, but they still advance the watermark.
        watermark = gaps_df.selectExpr(
            "coalesce(max(unix_micros(last_heard)), 0)"
        ).first()[0]
        vehicle_gaps_df = gaps_df.where("asset_id != ''")
        closed_df = vehicle_gaps_df.where("heard_again > alert_at")
        open_df = vehicle_gaps_df.where(
            f"heard_again IS NULL AND unix_micros(alert_at) < {watermark}"
        )
        last_heard_df = gaps_df.where("heard_again IS NULL").selectExpr(
            "asset_id", "last_heard AS polled_at"
        )
        run_concurrently(
            self.run.spark,
            lambda: self.run.outputs.write(self.name, partition, closed_df),
            lambda: draft.write("open_alerts", open_df),
            lambda: draft.write("last_heard", last_heard_df),
        )

    def result(self) -> DataFrame:
        return self.store.latest().plus("open_alerts", self.logged(self.ALERTS))

    def _pauses(self, polls_df: DataFrame) -> DataFrame:
        """Return the reporting gaps that could exceed ``LONGEST_SILENCE``.

        No such gap fits inside a period of that length, so each period is pre-aggregated to its first and
        last poll. The window function then sees at most 12 rows per vehicle per day, regardless of skew.
        """
        periods_df = aggregate_by_key(
            polls_df.withColumn(
                "period", period_start("polled_at", self.LONGEST_SILENCE)
            ),
            ["asset_id", "period"],
            "min(polled_at) AS first_heard",
            "max(polled_at) AS last_heard",
        )
        return periods_df.selectExpr(
            "asset_id",
            "last_heard",
            f"timestamp_micros(unix_micros(last_heard) + {self.LONGEST_SILENCE}) AS alert_at",
            "lead(first_heard) OVER (PARTITION BY asset_id ORDER BY period) AS heard_again",
        )


class MovingWhileInactive(MicroBatchStream):
    """Flag units that report as unavailable while their vehicle reports movement.

    Either feed may run ahead. An availability record stays open until the telematics watermark passes its
    time window, and a report is retained while it can still match an open or future record. Both are
    written once, however long they are buffered. A stream-stream join would keep the same state but emit
    every matching pair, which explodes for high-frequency units. Finalized results are written once, and
    open results are replaced after each batch.
    """

    name = "moving_while_inactive"

    FLAGGED = """
        payload_id BIGINT, pos INT, serial_no STRING, polled_at TIMESTAMP, moving_reports BIGINT,
        last_seq {seq_type}, asset_id STRING
    """
    REACH = 10 * MINUTE

    _RECORD = ("payload_id", "pos", "serial_no", "polled_at")
    _SETTLED_NOTE = "records settled before"

    def source(self, files_per_batch: int | None) -> DataFrame:
        read_stream = self.run.inputs.stream
        payloads_df = read_stream("availability_payloads", files_per_batch)
        reports_df = flatten_reports(
            read_stream("telematics_reports", files_per_batch)
        ).selectExpr(
            "'telematics' AS feed",
            "polled_at",
            """IF(reject_reason IS NULL AND is_moving = 1 AND serial_no IS NOT NULL,
                  struct(serial_no, polled_at, seq, asset_id), NULL) AS movement""",
        )
        return payloads_df.selectExpr("*", "'availability' AS feed").unionByName(
            reports_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, draft: DraftVersion, partition: str) -> None:
        incoming_df = filter_unit_records(
            parse_availability(
                ensure_parallelism(batch_df.where("feed = 'availability'"))
            )
        )
        record_log = SegmentedLog(draft, "records")
        movement_log = SegmentedLog(draft, "movements")
        event_time = "unix_micros(polled_at)"
        pending_segments = record_log.parts()
        previous_cutoff = draft.notes.get(self._SETTLED_NOTE)
        new_records_df, _, (availability_watermark, telematics_watermark) = (
            run_concurrently(
                self.run.spark,
                lambda: record_log.append(
                    incoming_df.where("status = 'inactive'").select(*self._RECORD),
                    event_time,
                ),
                lambda: movement_log.append(
                    batch_df.where("movement IS NOT NULL").select("movement.*"),
                    event_time,
                ),
                lambda: advance_feed_watermarks(
                    batch_df, draft, "availability", "telematics"
                ),
            )
        )
        if telematics_watermark is None:
            return

        finalized_cutoff = draft.raise_note(
            self._SETTLED_NOTE, telematics_watermark - self.REACH
        )
        # Records later than this cannot match any report received so far.
        max_match_time = telematics_watermark + self.REACH
        candidate_segments = record_log.parts(high=max_match_time)
        if candidate_segments:
            pending_df = record_log.read(
                sorted(set(candidate_segments) & set(pending_segments))
            )
            if previous_cutoff is not None:
                pending_df = pending_df.where(f"{event_time} >= {previous_cutoff}")
            low = min(segment.low for segment in candidate_segments)
            high = max(segment.high for segment in candidate_segments)
            movements_df = movement_log.read(
                movement_log.parts(low - self.REACH, high + self.REACH)
            )
            flagged_df = self._flag(
                pending_df.union(new_records_df).where(
                    f"{event_time} <= {max_match_time}"
                ),
                movements_df,
            )
            run_concurrently(
                self.run.spark,
                lambda: self.run.outputs.write(
                    self.name,
                    partition,
                    flagged_df.where(f"{event_time} < {finalized_cutoff}"),
                ),
                lambda: self.write_open(
                    flagged_df.where(f"{event_time} >= {finalized_cutoff}")
                ),
            )
        record_log.drop(
            segment for segment in candidate_segments if segment.high < finalized_cutoff
        )
        if availability_watermark is not None:
            eviction_cutoff = min(availability_watermark, finalized_cutoff) - self.REACH
            movement_log.drop(
                segment
                for segment in movement_log.parts()
                if segment.high < eviction_cutoff
            )

    def result(self) -> DataFrame:
        return self.logged(self.FLAGGED)

    def _flag(self, records_df: DataFrame, movements_df: DataFrame) -> DataFrame:
        latest_report_expr = "struct(seq, asset_id)"
        counts_df = count_nearby_events(
            records_df,
            movements_df.distinct(),
            "serial_no",
            "polled_at",
            self.REACH,
            latest_report_expr,
        )
        output_exprs = (
            "near_count AS moving_reports",
            "near_top.seq AS last_seq",
            "near_top.asset_id",
        )
        return materialize(
            counts_df.where("near_count > 0").selectExpr(*self._RECORD, *output_exprs)
        )
