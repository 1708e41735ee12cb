"""Queries over the on-call schedule: staffing, gaps, overlapping shifts and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.analytics import shifts
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run


def shift_staffing_timeline(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the on-shift headcount at each on-call location over time."""
    run = create_scratch_run(spark, folder, setup)
    return shifts.build_staffing_timeline(run.inputs["schedules"])


def safety_leader_gaps(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the intervals in which an on-call location is staffed without a safety leader."""
    run = create_scratch_run(spark, folder, setup)
    return shifts.find_leader_gaps(run.inputs["schedules"], run.inputs["drivers"])


def overlapping_shifts(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return pairs of overlapping shifts assigned to the same person."""
    run = create_scratch_run(spark, folder, setup)
    return shifts.find_overlapping_shifts(run.inputs["schedules"])


def on_call_hours(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the actual on-call time per person and day."""
    run = create_scratch_run(spark, folder, setup)
    return shifts.compute_on_call_hours(run.inputs["schedules"], run.rules)


def competence_rollup(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Count technicians per course, including how many may work alone and are on shift."""
    run = create_scratch_run(spark, folder, setup)
    return shifts.summarize_competence(
        run.inputs["drivers"], run.inputs["schedules"], run.time, run.rules
    )
