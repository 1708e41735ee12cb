"""Jobs that retain history the current state does not: raw reports, past positions and hourly summaries."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sha2

from crewmap import schemas
from crewmap.analytics.movement import (
    build_position_history,
    extract_position_fixes,
    with_local_date,
)
from crewmap.analytics.sketches import build_hourly_fleet_sketches, merge_fleet_sketches
from crewmap.operators.keyed import first_per_key, aggregate_by_key
from crewmap.plans.run import Run
from crewmap.session import run_concurrently, materialize
from crewmap.sources.inputs import (
    FEEDS,
    REPORT_ARCHIVE,
    REPORTS,
    RESPONSE_ARCHIVE,
    MissingInputError,
)
from crewmap.sources.telematics import to_archive_lines, read_archive
from crewmap.storage.ledger import Ledger
from crewmap.storage.logs import SegmentedLog, LogSegment
from crewmap.storage.versions import DraftVersion, Version, VersionStore

_ARCHIVE_SCHEMA = f"{schemas.RESPONSES_SCHEMA}, sha256 STRING"
_FIXES = "fixes"

# JSON repeats every field name in every report, so even the fastest level compresses well.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def archive_reports(run: Run) -> DataFrame:
    """Archive the reports as gzipped JSON, replacing the previous copy only once the new one is complete."""
    archive_path = run.outputs.path(REPORT_ARCHIVE)
    reports = run.inputs[REPORTS]
    # With dynamic partition overwrite, an empty write would leave the previous copy in place.
    lines = (
        run.spark.sql("""SELECT '{"items":[]}'""")
        if reports.isEmpty()
        else to_archive_lines(reports)
    )
    writer = (
        lines.toDF("value").withColumn("copy", lit("latest")).write.mode("overwrite")
    )
    writer.options(
        partitionOverwriteMode="dynamic", **_COMPRESSION_OPTIONS
    ).partitionBy("copy").text(archive_path)
    return read_archive(run.spark.read, archive_path, run.inputs.seq_type)


def archive_responses(run: Run) -> DataFrame:
    """Archive a byte-exact copy of every feed response, including malformed ones, for replay."""
    if not any(
        run_concurrently(
            run.spark, *(partial(archive_feed, run, feed) for feed in FEEDS)
        )
    ):
        raise MissingInputError(f"There are no responses in {run.inputs.folder.root}.")
    reader = run.spark.read.schema(_ARCHIVE_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    feed_dfs = (
        reader.parquet(run.outputs.path(partition_path)).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed in FEEDS
        if run.outputs.exists(partition_path := f"{RESPONSE_ARCHIVE}/feed={feed}")
    )
    return reduce(DataFrame.union, feed_dfs)


def archive_feed(run: Run, feed: str) -> bool:
    """Append a feed's new responses to the archive. Return False if the input has no responses for the feed.

    Responses are deduplicated by file ID and content hash, regardless of arrival time. Only these two
    columns are read from the archive, and only around the incoming ID range. The archive is append-only,
    so an interrupted run is safe and the next run appends the remainder.
    """
    responses = run.inputs.responses(feed)
    dedup_keys = ["file_id", "sha256"]
    if responses is None:
        return False
    stats_exprs = "min(file_id)", "max(file_id)", "count(*) > count(DISTINCT file_id)"
    min_file_id, max_file_id, has_duplicates = responses.selectExpr(
        *stats_exprs
    ).first()
    incoming_df = responses.withColumn("sha256", sha2("content", 256))
    if has_duplicates:
        incoming_df = first_per_key(incoming_df, dedup_keys, "received_at")
    archive = Ledger(
        run.spark, run.outputs.path(f"{RESPONSE_ARCHIVE}/feed={feed}"), dedup_keys
    )
    archive.add(incoming_df, min_file_id or 0, max_file_id or 0, run.label("archive"))
    return True


def load_position_history(run: Run) -> DataFrame:
    """Append the feed's new and corrected fixes to the position history without rewriting existing data."""
    incoming_df = materialize(
        build_position_history(extract_position_fixes(run.inputs[REPORTS]), run.rules)
    )
    time_range_expr = "struct(min(unix_micros(fix_time)), max(unix_micros(fix_time)))"
    # Safe to collect: one row per calendar day.
    time_ranges = dict(
        aggregate_by_key(incoming_df, "local_date", time_range_expr).collect()
    )

    def append_fixes(draft: DraftVersion) -> None:
        log = SegmentedLog(draft, _FIXES)
        new_df = incoming_df
        if affected_segments := [
            segment
            for segment in log.parts()
            if date.fromordinal(segment.low) in time_ranges
        ]:
            range_filter = (
                "fix_time BETWEEN timestamp_micros({}) AND timestamp_micros({})"
            )
            existing_df = log.read(affected_segments).where(
                " OR ".join(
                    range_filter.format(*bounds) for bounds in time_ranges.values()
                )
            )
            same_fix = (new_df.asset_id == existing_df.asset_id) & (
                new_df.fix_time == existing_df.fix_time
            )
            new_df = materialize(
                new_df.join(
                    existing_df, same_fix & (new_df.seq <= existing_df.seq), "left_anti"
                )
            )
        _append_daily_parts(draft, new_df, sorted(time_ranges))

    return _read_history_version(
        _history_store(run).apply_once(run.label("load", REPORTS), append_fixes), run
    )


def read_position_history(run: Run) -> DataFrame:
    """Read the position history from the output location, with all corrections applied."""
    return _read_history_version(_history_store(run).latest(), run)


def compact_position_history(run: Run) -> DataFrame:
    """Compact each day of the position history that has multiple segments into a single segment."""

    def compact_segments(draft: DraftVersion) -> None:
        log = SegmentedLog(draft, _FIXES)
        if fragmented := _find_fragmented_parts(log):
            log.drop(fragmented)
            days = sorted({date.fromordinal(segment.low) for segment in fragmented})
            _append_daily_parts(
                draft,
                materialize(build_position_history(log.read(fragmented), run.rules)),
                days,
            )

    return _read_history_version(
        _history_store(run).apply(run.label("compact"), compact_segments), run
    )


def _history_store(run: Run) -> VersionStore:
    return VersionStore(run.spark, run.outputs.path("position_history"))


def _append_daily_parts(
    draft: DraftVersion, fixes: DataFrame, days: list[date]
) -> None:
    """Write one segment per day. Range partitioning limits the days per task and splits large days across tasks."""
    output_dir = draft.new_folder(_FIXES)
    store_folder = draft.store.folder
    partitioned_df = fixes.repartitionByRange("local_date", "asset_id", "fix_time")
    partitioned_df.write.partitionBy("local_date").parquet(
        store_folder.path(output_dir)
    )
    segments = (
        LogSegment(f"{output_dir}/local_date={day}", day.toordinal(), day.toordinal())
        for day in days
    )
    written_segments = (
        segment for segment in segments if store_folder.exists(segment.folder)
    )
    SegmentedLog(draft, _FIXES).add(written_segments, fixes.drop("local_date").schema)


def _find_fragmented_parts(log: SegmentedLog) -> list[LogSegment]:
    segments_per_day = Counter(segment.low for segment in log.parts())
    return [segment for segment in log.parts() if segments_per_day[segment.low] > 1]


def _read_history_version(version: Version, run: Run) -> DataFrame:
    """Read a history version. Only multi-segment days need deduplication, so the others avoid a shuffle."""
    log = SegmentedLog(version, _FIXES)
    fragmented = _find_fragmented_parts(log)
    single_segment_df = with_local_date(
        log.read(sorted(set(log.parts()) - set(fragmented))), run.rules
    )
    return single_segment_df.union(
        build_position_history(log.read(fragmented), run.rules)
    )


def update_fleet_sketches(run: Run) -> DataFrame:
    """Merge the feed into the hourly sketches used to estimate fleet size for any period."""
    incoming_df = build_hourly_fleet_sketches(run.inputs["telematics_reports"])

    def merge_sketches(draft: DraftVersion) -> None:
        draft.write(
            "hours", merge_fleet_sketches(draft.plus("hours", incoming_df), "hour")
        )

    return run.update("fleet_sketches", "sketches", merge_sketches, REPORTS)["hours"]
