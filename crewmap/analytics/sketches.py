"""Approximate aggregates over the full telematics feed using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_estimate

from crewmap.functions.times import (
    DAY,
    HOUR,
    SECOND,
    local_date,
    micros_between,
    period_start,
)
from crewmap.operators.keyed import aggregate_by_key
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.telematics import get_valid_reports

# 2^14 registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Keys tracked per key reported. A frequent-items sketch's overcount shrinks as it tracks more keys.
_TRACKED_PER_REPORTED_KEY = 40


def build_hourly_fleet_sketches(reports: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the reporting assets and drivers for each UTC hour."""
    return aggregate_by_key(
        reports.withColumn("hour", period_start("polled_at", HOUR)),
        "hour",
        f"hll_sketch_agg(nullif(asset_id, ''), {_REGISTER_BITS}) AS assets",
        f"hll_sketch_agg(nullif(driver.external_id, ''), {_REGISTER_BITS}) AS drivers",
    )


def merge_fleet_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge the asset and driver sketches per key. Merging is idempotent."""
    union_exprs = (f"hll_union_agg({name}) AS {name}" for name in ("assets", "drivers"))
    return aggregate_by_key(sketches, keys, *union_exprs)


def estimate_active_fleet(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct assets and drivers per hour, per UTC day and overall, using only the sketches."""
    periods = hourly_sketches.withColumn("day", period_start("hour", DAY)).selectExpr(
        "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period_start)",
        "assets",
        "drivers",
    )
    return merge_fleet_sketches(periods, "grain", "period_start").withColumns(
        {name: hll_sketch_estimate(name) for name in ("assets", "drivers")}
    )


def compute_report_latency(
    reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the latency from position fix to poll, in seconds, per UTC day and signal source."""
    delays = (
        get_valid_reports(reports)
        .where("location_timestamp IS NOT NULL")
        .select(
            "seq",
            "signal_source",
            local_date("polled_at", "UTC").alias("poll_date"),
            (micros_between("location_timestamp", "polled_at") / SECOND).alias("delay"),
        )
        .distinct()
    )
    return aggregate_by_key(
        delays,
        ["poll_date", "signal_source"],
        "count(*) AS reports",
        f"count_if(delay > {rules.tolerance_seconds}) AS over_minute",
        f"percentile_approx(delay, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS p",
    ).selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")


def find_heavy_hitters(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find assets and driver accounts that produce at least ``min_share`` of all input rows, in one pass.

    The threshold is set 25% below ``min_share``, leaving ample margin for sketch error in either direction.
    """
    threshold = 0.75 * min_share
    max_keys = int(1 / threshold) + 1
    top_k_args = f"{max_keys}, {max_keys * _TRACKED_PER_REPORTED_KEY}"
    return (
        reports.selectExpr(
            "count(*) AS total_rows",
            f"approx_top_k(asset_id, {top_k_args}) AS assets",
            f"approx_top_k(driver.external_id, {top_k_args}) AS drivers",
        )
        .selectExpr(
            "total_rows", "stack(2, 'asset', assets, 'driver', drivers) AS (kind, top)"
        )
        .selectExpr("kind", "inline(top) AS (hot_key, est_rows)", "total_rows")
        .where(f"hot_key != '' AND est_rows >= {threshold}D * total_rows")
    )
