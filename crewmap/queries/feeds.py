"""Queries that parse, validate, archive and monitor the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewmap.analytics import audits, sketches
from crewmap.operators.keyed import deduplicate_by_key
from crewmap.plans import history, ingest
from crewmap.queries import DEFAULT_QUERY_CONFIG, Setup, create_scratch_run
from crewmap.sources.payloads import filter_records
from crewmap.sources.telematics import flatten_reports


def flatten_telematics_vehicles(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return deduplicated telematics reports as flat vehicle rows with their reject reasons."""
    run = create_scratch_run(spark, folder, setup)
    return deduplicate_by_key(flatten_reports(run.inputs["telematics_reports"]), "seq")


def scan_contractor_json(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the records from parseable contractor responses."""
    run = create_scratch_run(spark, folder, setup)
    return filter_records(run.inputs.contractor_entries())


def scan_availability_xml(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the records from parseable availability responses."""
    run = create_scratch_run(spark, folder, setup)
    return filter_records(run.inputs.availability_entries()).drop("reject_reason")


def scan_roster_csv(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the rows from parseable roster files."""
    run = create_scratch_run(spark, folder, setup)
    return filter_records(run.inputs.roster_entries())


def quarantine_bad_rows(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return every malformed payload and rejected record from the four feeds, with its reject reason."""
    return ingest.check_feeds(create_scratch_run(spark, folder, setup))


def archive_telematics_json(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the main fields of each report, read back from the raw JSON archive."""
    return history.archive_reports(create_scratch_run(spark, folder, setup)).selectExpr(
        "seq",
        "polled_at",
        "asset_id",
        "location.latitude",
        "location.longitude",
        "location.timestamp AS time_text",
        "odometer.value AS odometer_value",
        "driver.name AS driver_name",
        "location IS NOT NULL AS has_location",
        "driver IS NOT NULL AS has_driver",
    )


def archive_raw_responses(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return the size and SHA-256 digest of every response, read back from the byte-exact archive."""
    archived = history.archive_responses(create_scratch_run(spark, folder, setup))
    metadata_exprs = (
        "BIGINT(length(content)) AS byte_count",
        "sha2(content, 256) AS sha256",
    )
    return archived.selectExpr(
        "feed", "file_id AS source_id", "received_at", *metadata_exprs
    )


def feed_key_collisions(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find key collisions where one company's feed would overwrite another company's driver."""
    run = create_scratch_run(spark, folder, setup)
    return audits.find_key_collisions(
        run.inputs["drivers"],
        run.inputs["telematics_reports"],
        run.inputs.contractor_entries(),
        run.inputs.roster_entries(),
        run.rules,
    )


def feed_health_hourly(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Return hourly poll, record and reject counts for the three per-minute feeds."""
    run = create_scratch_run(spark, folder, setup)
    return audits.compute_feed_health(
        {
            feed: run.inputs[f"{feed}_payloads"]
            for feed in ("contractor", "availability")
        },
        run.inputs["telematics_reports"],
        run.inputs.contractor_entries(),
        run.inputs.availability_entries(),
        run.inputs["drivers"],
        run.rules,
    )


def approx_active_fleet(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Estimate the number of distinct vehicles and drivers reporting per hour, per day and overall."""
    return sketches.estimate_active_fleet(
        history.update_fleet_sketches(create_scratch_run(spark, folder, setup))
    )


def approx_report_delay(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Estimate the arrival latency of position reports per day and signal source."""
    run = create_scratch_run(spark, folder, setup)
    return sketches.compute_report_latency(run.inputs["telematics_reports"], run.rules)


def approx_chatty_assets(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> DataFrame:
    """Find the heavy hitters among units and shared accounts in the telematics feed."""
    run = create_scratch_run(spark, folder, setup)
    return sketches.find_heavy_hitters(run.inputs["telematics_reports"])
