"""Queries over employees, their qualifications and their matching driver records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.fleet.state import init_run_columns
from crewmap.plans import Run, ingest, learning
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run
from crewmap.staff import identity, matching, qualifications


def _matches(run: Run) -> DataFrame:
    return matching.match_employees(
        run.inputs["employees"], run.inputs["drivers"], run.rules
    )


def normalize_employee_records(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return employees with normalized join keys, parsed birth dates and the technician flag."""
    run = create_scratch_run(spark, folder, setup)
    return matching.normalize_employees(run.inputs["employees"]).select(
        "seq",
        "employee_id",
        "phone_key",
        "display_phone",
        "email_key",
        "date_of_birth",
        "is_montor",
    )


def match_employee_driver(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each employee's matched driver, the match rule, and whether the driver may be enriched."""
    run = create_scratch_run(spark, folder, setup)
    matches = _matches(run)
    return matches.select(
        "seq", "employee_id", "rule", "match_key", "driver_id", "outcome"
    )


def employee_match_conflicts(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return employee-to-driver matches that may be false positives."""
    run = create_scratch_run(spark, folder, setup)
    return matching.find_match_conflicts(_matches(run))


def suggest_employee_matches(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Suggest drivers for unmatched employees by fuzzy matching on the email local part."""
    run = create_scratch_run(spark, folder, setup)
    return identity.suggest_matches(_matches(run), run.inputs["drivers"])


def driver_identity_clusters(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return clusters of driver records that refer to the same person."""
    run = create_scratch_run(spark, folder, setup)
    return identity.cluster_driver_identities(run.inputs["drivers"])


def resolve_access_level(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Resolve each employee's safety cards to a single access code and label."""
    run = create_scratch_run(spark, folder, setup)
    return qualifications.resolve_access_levels(run.inputs["safety_cards"])


def derive_capability_flags(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Flag employees who are safety leaders, may work alone, or are learners."""
    return qualifications.compute_capability_flags(
        resolve_access_level(spark, folder, setup)
    )


def course_list(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the catalogue courses that each employee has completed."""
    run = create_scratch_run(spark, folder, setup)
    return qualifications.build_course_lists(
        run.inputs["employees"], run.inputs["course_completions"], run.rules
    )


def enrich_qualifications(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the drivers after the nightly enrichment."""
    return ingest.enrich_qualifications(create_scratch_run(spark, folder, setup))[
        "drivers"
    ].selectExpr(
        "driver_id",
        "email",
        "job_position",
        "base_location",
        "access_group_short",
        "access_group_name",
        "courses",
        "date_of_birth",
        "is_montor",
        "updated_at",
        "action = 'updated' AS enriched",
    )


def qualification_changes(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Dry-run the enrichment and return the qualifications that drivers would gain or lose."""
    run = create_scratch_run(spark, folder, setup)
    enriched = qualifications.enrich_drivers(
        qualifications.snapshot_qualifications(init_run_columns(run.inputs["drivers"])),
        _matches(run),
        run.inputs["safety_cards"],
        run.inputs["course_completions"],
        run.now,
        run.rules,
    )
    return qualifications.detect_qualification_changes(enriched)


def predict_missing_technicians(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return each driver's predicted probability of being a technician."""
    return learning.find_missing_technicians(
        create_scratch_run(spark, folder, setup)
    ).drop("label")
