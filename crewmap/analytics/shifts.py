"""On-call shift and staffing analytics. Shift bounds are local wall-clock times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, greatest, least, sequence

from crewmap.functions.access import can_work_alone, is_safety_leader
from crewmap.functions.times import (
    HOUR,
    SECOND,
    from_wall_clock,
    local_date,
    micros_between,
    period_start,
    to_wall_clock,
)
from crewmap.layer.points import get_active_shifts
from crewmap.operators.intervals import (
    lookup_covering_intervals,
    compute_weight_deltas,
    find_overlapping_pairs,
    trim_overlaps,
)
from crewmap.operators.keyed import flag_matched_keys, aggregate_by_key
from crewmap.operators.timeline import Timeline, as_of_join, following, running_sum
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import materialize


def _filter_valid_shifts(schedules: DataFrame) -> DataFrame:
    return schedules.where("is_deleted = 0 AND external_id != ''").drop("is_deleted")


def _merge_overlapping_shifts(schedules: DataFrame) -> DataFrame:
    """Return shift intervals per person and location, trimming overlaps to avoid double counting."""
    location_shifts = _filter_valid_shifts(schedules).where(
        "vakt_location != '' AND end_time > start_time"
    )
    return trim_overlaps(location_shifts, ["vakt_location", "external_id"])


def build_staffing_timeline(schedules: DataFrame) -> DataFrame:
    """Split each location's timeline into intervals of constant headcount, including unstaffed ones."""
    deltas = compute_weight_deltas(
        _merge_overlapping_shifts(schedules), "vakt_location", people="1"
    )
    headcounts = Timeline.of(deltas, "vakt_location", "time").look(
        on_shift=running_sum("people"), to_time=following("time")
    )
    return headcounts.rows.where("to_time IS NOT NULL").selectExpr(
        "vakt_location", "time AS from_time", "to_time", "on_shift"
    )


def find_leader_gaps(schedules: DataFrame, drivers: DataFrame) -> DataFrame:
    """Find periods when a location is staffed but has no safety leader, and count the people affected.

    The count is the headcount at the start of the gap plus later arrivals not already counted in that gap.
    This avoids joining a long shift to every gap it spans.
    """
    leaders = drivers.where(is_safety_leader("access_group_short"))
    shifts = materialize(
        flag_matched_keys(
            _merge_overlapping_shifts(schedules), leaders, "external_id", "leads"
        )
    )
    deltas = compute_weight_deltas(
        shifts,
        "vakt_location",
        new_leaders="IF(leads, 1, 0)",
        new_others="IF(leads, 0, 1)",
    )
    is_gap = "(others > 0 AND leaders = 0)"
    was_gap = "(others > new_others AND leaders = new_leaders)"
    gaps = materialize(
        Timeline.of(deltas, "vakt_location", "time")
        .look(leaders=running_sum("new_leaders"), others=running_sum("new_others"))
        .where(f"{is_gap} != {was_gap}")
        .look(to_time=following("time"))
        .rows.where(is_gap)
        .selectExpr("vakt_location", "time AS from_time", "to_time", "others AS people")
    )
    arrivals = as_of_join(
        shifts.where("NOT leads").select("vakt_location", "start_time", "previous_end"),
        gaps.selectExpr("*", "from_time AS start_time"),
        "vakt_location",
        "start_time",
        strictly_before=True,
    )
    new_arrivals = arrivals.where(
        "start_time < to_time AND (previous_end > from_time) IS NOT TRUE"
    ).selectExpr("vakt_location", "from_time", "to_time", "1L AS people")
    gap_key = ["vakt_location", "from_time", "to_time"]
    return aggregate_by_key(
        gaps.unionByName(new_arrivals), gap_key, "sum(people) AS people"
    )


def find_overlapping_shifts(schedules: DataFrame) -> DataFrame:
    """Find pairs of overlapping shifts for the same person. Back-to-back shifts do not count."""
    return find_overlapping_pairs(
        _filter_valid_shifts(schedules), "external_id"
    ).selectExpr(
        "external_id",
        "a.start_time AS a_start",
        "a.end_time AS a_end",
        "a.vakt_location AS a_location",
        "b.start_time AS b_start",
        "b.end_time AS b_end",
        "b.vakt_location AS b_location",
        "(least(a.end_time, b.end_time) - b.start_time) DIV INTERVAL 1 SECOND AS overlap_seconds",
        "a.vakt_location <=> b.vakt_location AS same_location",
    )


def compute_on_call_hours(
    schedules: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute elapsed on-call hours per person and local day. DST transition days have 23 or 25 hours."""
    time_zone = rules.time_zone
    bounds = {
        name: from_wall_clock(name, time_zone) for name in ("start_time", "end_time")
    }
    shifts = _filter_valid_shifts(schedules).drop("vakt_location").withColumns(bounds)
    disjoint_shifts = trim_overlaps(
        shifts.where("end_time > start_time"), "external_id"
    )

    days = sequence(
        local_date("start_time", time_zone), local_date("end_time", time_zone)
    )
    midnight, next_midnight = (
        from_wall_clock(
            expr(f"CAST(local_date + {day_offset} AS TIMESTAMP_NTZ)"), time_zone
        )
        for day_offset in (0, 1)
    )
    overlap_micros = micros_between(
        greatest("start_time", midnight), least("end_time", next_midnight)
    )
    per_day = disjoint_shifts.withColumn("local_date", explode(days)).withColumn(
        "covered", overlap_micros
    )
    return aggregate_by_key(
        per_day.where("covered > 0"),
        ["external_id", "local_date"],
        f"sum(covered) / {HOUR} AS hours",
    )


def with_shifts(
    df: DataFrame, schedules: DataFrame, time_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``shift_count`` and ``vakt_location`` for each row's person as of ``time_col``."""
    probes = df.withColumn(
        "_probe", to_wall_clock(period_start(time_col, SECOND), rules.time_zone)
    )
    shifts = schedules.where("is_deleted = 0")
    joined = lookup_covering_intervals(
        probes, shifts, "external_id", "_probe", "vakt_location"
    )
    return joined.withColumnRenamed("cover_count", "shift_count").drop("_probe")


def summarize_competence(
    drivers: DataFrame,
    schedules: DataFrame,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count technicians per course by base, by company and overall. Those with no course form a null group."""
    on_shift = get_active_shifts(schedules, run_time, rules)
    courses_expr = "array_remove(array_distinct(split(courses, ', ')), '')"
    per_course = (
        flag_matched_keys(
            drivers.where("is_montor = 1"), on_shift, "external_id", "has_shift"
        )
        .withColumn("alone", can_work_alone("access_group_short"))
        .selectExpr("*", f"explode_outer({courses_expr}) AS course")
    )
    group_cols = ["course", "company", "base_location"]
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'base' WHEN 1 THEN 'company' ELSE 'all' END"
    )
    counts = per_course.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        expr(f"{level_expr} AS level"),
        expr("count(*) AS technicians"),
        expr("count_if(alone) AS work_alone"),
        expr("count_if(has_shift) AS on_shift"),
    )
    return counts.select(
        "level",
        "company",
        "base_location",
        "course",
        "technicians",
        "work_alone",
        "on_shift",
    )
