"""Quarantine rejected input in a common schema for all feeds, so that nothing is dropped silently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, expr

from crewmap.fleet.vehicles import CONTRACTOR_COLUMNS, VALID_CONTRACTOR_ENTRY
from crewmap.operators.keyed import first_per_key, lookup_join
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import run_concurrently, materialize_observed
from crewmap.sources.inputs import FEEDS
from crewmap.sources.payloads import WHOLE_PAYLOAD
from crewmap.sources.telematics import reports_to_entries
from crewmap.storage.ledger import Ledger

QUARANTINE_SCHEMA = "feed STRING, source_id BIGINT, pos INT, reason STRING, raw STRING"

# Map points and map service responses can be rejected as well as feed records.
_REJECT_SOURCES = (*FEEDS, "map", "answers")


def quarantine_rejects(rejects: DataFrame, table_path: str, run: str) -> DataFrame:
    """Append rejects to a quarantine table, skipping ``feed, source_id, pos`` keys already written by any run.

    Returns all the input rejects, deduplicated on that key.
    """
    spark = rejects.sparkSession
    key_columns = ["source_id", "pos"]
    aggs = ("min", "max")
    bounds_sql = (
        f"{agg}(IF(feed = '{f}', source_id, NULL)) AS {agg}_{f}"
        for f in _REJECT_SOURCES
        for agg in aggs
    )
    rejects, bounds = materialize_observed(
        first_per_key(rejects, ["feed", *key_columns], ["reason", "raw"]), *bounds_sql
    )

    def append_rejects(feed: str) -> None:
        feed_rejects = rejects.where(f"feed = '{feed}'").drop("feed")
        Ledger(spark, f"{table_path}/feed={feed}", key_columns).add(
            feed_rejects, bounds[f"min_{feed}"], bounds[f"max_{feed}"], run
        )

    run_concurrently(
        spark,
        *(
            partial(append_rejects, feed)
            for feed in _REJECT_SOURCES
            if bounds[f"min_{feed}"] is not None
        ),
    )
    return rejects


def entries_to_quarantine_rows(
    entries: DataFrame, feed: str, source_id: str = "payload_id"
) -> DataFrame:
    """Convert feed entries that have a reject reason to quarantine rows."""
    return entries.where("reject_reason IS NOT NULL").selectExpr(
        f"'{feed}' AS feed",
        f"{source_id} AS source_id",
        "pos",
        "reject_reason AS reason",
        "raw",
    )


def get_telematics_rejects(reports: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed responses and reports without a valid vehicle."""
    return entries_to_quarantine_rows(reports_to_entries(reports), "telematics")


def payloads_to_quarantine_rows(
    payloads: DataFrame, feed: str, source_id: str, raw_sql: str
) -> DataFrame:
    """Convert whole payloads to quarantine rows, given SQL expressions for their id and raw content."""
    reject_exprs = (
        f"{WHOLE_PAYLOAD} AS pos",
        "'unreadable' AS reject_reason",
        f"{raw_sql} AS raw",
    )
    return entries_to_quarantine_rows(
        payloads.selectExpr(source_id, *reject_exprs), feed, source_id
    )


def get_malformed_responses(responses: DataFrame) -> DataFrame:
    """Return quarantine rows for parsed map service responses that were empty or truncated."""
    return payloads_to_quarantine_rows(
        responses.where("unreadable"), "answers", "call_id", "raw"
    )


def get_availability_rejects(entries: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed responses and records without a serial number."""
    return entries_to_quarantine_rows(entries, "availability")


def get_roster_rejects(entries: DataFrame) -> DataFrame:
    """Return quarantine rows for files with no phone column and lines missing a phone or parsable position."""
    return entries_to_quarantine_rows(entries, "roster", "file_id")


def mark_company_mismatch(entries: DataFrame, condition: str) -> DataFrame:
    """Mark contractor entries matching ``condition`` as rejected for having another company's driver."""
    entry_json_sql = (
        f"to_json(struct({', '.join(CONTRACTOR_COLUMNS)}, asset_id, external_id, name))"
    )
    return entries.withColumns(
        {
            "raw": expr(f"IF({condition}, {entry_json_sql}, raw)"),
            "reject_reason": expr(f"IF({condition}, 'foreign_driver', reject_reason)"),
        }
    )


def reject_other_company_drivers(
    entries: DataFrame, drivers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reject otherwise valid entries whose driver exists only under other companies."""
    is_contractor = col("company").eqNullSafe(rules.contractor_company)
    driver_flags = drivers.groupBy("external_id").agg(
        bool_and(~is_contractor).alias("is_foreign")
    )
    flagged_entries = lookup_join(
        entries, driver_flags.where("is_foreign"), "external_id"
    )
    return mark_company_mismatch(
        flagged_entries, f"is_foreign AND {VALID_CONTRACTOR_ENTRY}"
    ).drop("is_foreign")


def get_contractor_rejects(
    entries: DataFrame, drivers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return quarantine rows for malformed responses, invalid records and driver company mismatches."""
    return entries_to_quarantine_rows(
        reject_other_company_drivers(entries, drivers, rules), "contractor"
    )
