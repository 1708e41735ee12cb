"""Operators on per-key time intervals, defined by the ``start_time`` and ``end_time`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, struct

from crewmap.operators.keyed import ColumnNames, as_list, lookup_join, aggregate_by_key
from crewmap.operators.pairs import tiled_join
from crewmap.operators.timeline import (
    Timeline,
    last_known,
    max_before,
    min_from,
    running_sum,
)
from crewmap.session import materialize

STARTS_PER_BLOCK = 16


def trim_overlaps(intervals_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Trim half-open intervals to remove overlaps while preserving each key's coverage.

    Each interval keeps only the part extending past all earlier intervals. ``previous_end`` is the
    end of the key's preceding segment, or null for the first.
    """
    timeline = Timeline.of(intervals_df.distinct(), keys, ["start_time", "end_time"])
    return (
        timeline.look(previous_end=max_before("end_time"))
        .rows.where("previous_end IS NULL OR end_time > previous_end")
        .withColumn("start_time", greatest("start_time", "previous_end"))
    )


def merge_intervals(intervals_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Merge adjacent or overlapping intervals for each key."""
    keys = as_list(keys)
    bound_cols = ["start_time", "end_time"]
    timeline = Timeline.of(
        intervals_df.select(*keys, *bound_cols).distinct(), keys, bound_cols
    )
    merged_start = last_known("IF(previous_end >= start_time, NULL, start_time)")
    segments_df = (
        timeline.look(previous_end=max_before("end_time"))
        .look(opened=merged_start)
        .rows
    )
    merged_df = aggregate_by_key(
        segments_df, [*keys, "opened"], "max(end_time) AS end_time"
    )
    return merged_df.withColumnRenamed("opened", "start_time")


def compute_weight_deltas(
    intervals_df: DataFrame, key: str, **weights: str
) -> DataFrame:
    """Compute the net change in the total weights of active intervals for each key and ``time``.

    Timestamps where starts and ends cancel out are omitted.
    """
    endpoints_df = intervals_df.selectExpr(
        "*", "stack(2, start_time, 1, end_time, -1) AS (time, _sign)"
    )
    sum_exprs = (
        f"sum(_sign * ({weight})) AS {name}" for name, weight in weights.items()
    )
    deltas_df = aggregate_by_key(endpoints_df, [key, "time"], *sum_exprs)
    return deltas_df.where(" OR ".join(f"{name} != 0" for name in weights))


def lookup_covering_intervals(
    probes_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    time_col: str,
    label_col: str,
) -> DataFrame:
    """Look up the closed intervals that share each probe row's key and contain its timestamp.

    Adds ``cover_count`` and the label of the earliest-starting match (ties: lowest label, nulls first).
    A sweep line avoids joining probes to intervals: the count is cumulative starts minus cumulative ends,
    and if any interval covers the probe, so does the earliest-starting one that has not yet ended.
    """
    valid_df = intervals_df.where(f"{key} IS NOT NULL AND start_time <= end_time")
    endpoints_df = aggregate_by_key(
        valid_df.selectExpr(
            "*", f"stack(2, start_time, -1, end_time, 1) AS ({time_col}, _turn)"
        ),
        [key, time_col, "_turn"],
        "-sum(_turn) AS _change",
        f"min(IF(_turn = 1, struct(start_time, {label_col}), NULL)) AS _ending",
    )
    probe_events_df = probes_df.selectExpr("*", "0 AS _turn", "0L AS _change")
    timeline = Timeline.of(
        probe_events_df.unionByName(endpoints_df, allowMissingColumns=True),
        key,
        [time_col, "_turn"],
    )
    coverage = timeline.look(
        cover_count=running_sum("_change"), _earliest=min_from("_ending")
    )
    return coverage.rows.where("_turn = 0").selectExpr(
        *probes_df.columns,
        "cover_count",
        f"IF(cover_count > 0, _earliest.{label_col}, NULL) AS {label_col}",
    )


def count_nearby_events(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    tolerance_us: int,
    rank_expr: str,
) -> DataFrame:
    """Count the events with the same key within ``tolerance_us`` microseconds of each probe row.

    Adds ``near_count`` and ``near_top``, the maximum ``rank_expr`` among them; both are null if no events
    match. Time is bucketed into blocks the size of a probe's window, so each window is a suffix of one
    block plus a prefix of the next. Running aggregates per block then avoid a range join.
    """
    counts_df = aggregate_by_key(
        events_df, [key, time_col], "count(*) AS events", f"max({rank_expr}) AS top"
    )
    event_points_df = counts_df.selectExpr(
        key, f"unix_micros({time_col}) AS place", "0 AS side", "events", "top"
    )
    window_bounds_df = (
        probes_df.select(key, time_col)
        .distinct()
        .selectExpr("*", "explode(array(-1, 1)) AS side")
        .selectExpr("*", f"unix_micros({time_col}) + side * {tolerance_us}L AS place")
    )
    combined_df = event_points_df.unionByName(
        window_bounds_df, allowMissingColumns=True
    )
    prefix_window = f"OVER (PARTITION BY {key}, block ORDER BY place, side ROWS UNBOUNDED PRECEDING)"
    suffix_window = f"OVER (PARTITION BY {key}, block ORDER BY -place, -side ROWS UNBOUNDED PRECEDING)"
    partials_df = combined_df.withColumn(
        "block", expr(f"place - pmod(place, {2 * tolerance_us}L)")
    ).selectExpr(
        key,
        time_col,
        f"IF(side = 1, sum(events) {prefix_window}, sum(events) {suffix_window}) AS half_count",
        f"IF(side = 1, max(top) {prefix_window}, max(top) {suffix_window}) AS half_top",
    )
    totals_df = aggregate_by_key(
        partials_df.where(f"{time_col} IS NOT NULL AND half_count > 0"),
        [key, time_col],
        "sum(half_count) AS near_count",
        "max(half_top) AS near_top",
    )
    return lookup_join(probes_df, totals_df, [key, time_col])


def find_range_join_candidates(
    ranges_df: DataFrame, starts_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return candidate pairs for ``range_join_on_start``, with true matches flagged as ``within``.

    Each key's starts are ranked by time, so those inside a range have consecutive ranks. A range joins
    only the blocks containing those ranks, regardless of its length or the key's other rows. This
    yields at most two blocks of false positives per range.
    """
    keys = as_list(keys)
    bounds_df = ranges_df.selectExpr(
        *keys, "a", "stack(2, a.start_time, a.end_time) AS time", "0 AS opens"
    )
    events_df = bounds_df.unionByName(
        starts_df.selectExpr(*keys, "b", "b.start_time AS time", "1 AS opens"), True
    )
    # Tied starts are ranked nondeterministically, so materialize to keep the ranks consistent across uses.
    ranked_df = materialize(
        Timeline.of(events_df, keys, ["time", "opens"])
        .look(rank=running_sum("opens"))
        .rows
    )
    rank_ranges_df = aggregate_by_key(
        ranked_df.where("opens = 0"),
        [*keys, "a"],
        "min(rank) + 1 AS low",
        "max(rank) AS high",
    )
    blocks_expr = f"explode(sequence(low DIV {STARTS_PER_BLOCK}, high DIV {STARTS_PER_BLOCK})) AS block"
    start_blocks_df = ranked_df.where("opens = 1").selectExpr(
        *keys, "b", "rank", f"rank DIV {STARTS_PER_BLOCK} AS block"
    )
    pairs_df = tiled_join(
        rank_ranges_df.where("low <= high").selectExpr("*", blocks_expr),
        start_blocks_df,
        [*keys, "block"],
    )
    return pairs_df.selectExpr(*keys, "a", "b", "rank BETWEEN low AND high AS within")


def range_join_on_start(
    ranges_df: DataFrame, starts_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Join each distinct half-open interval ``a`` to the intervals ``b`` with the same key that start in it.

    Both are structs with ``start_time`` and ``end_time`` fields. The cost is proportional to the number
    of input intervals plus the number of output pairs.
    """
    return (
        find_range_join_candidates(ranges_df, starts_df, keys)
        .where("within")
        .drop("within")
    )


def find_overlapping_pairs(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return all pairs of distinct overlapping intervals per key, as structs with ``a < b``."""
    other_cols = [
        name
        for name in intervals_df.columns
        if name not in {key, "start_time", "end_time"}
    ]
    spans_df = intervals_df.where("end_time > start_time").select(
        key, struct("start_time", "end_time", *other_cols)
    )
    spans_df = spans_df.distinct()
    return range_join_on_start(
        spans_df.toDF(key, "a"), spans_df.toDF(key, "b"), key
    ).where("a < b")
