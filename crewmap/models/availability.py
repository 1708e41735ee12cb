"""Forecast the probability that a unit's driver is available at a given time.

The forecast is the fleet-wide profile by local hour, plus two per-unit effects: an offset in
availability and a gain on the hourly profile. All three are closed-form ridge estimates, so training
takes two aggregations, and units with little history are shrunk towards the fleet profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, hour

from crewmap.functions.times import to_wall_clock
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.availability import filter_unit_records

# Prior strength: the number of observations needed to move an estimate halfway from its prior.
_HOUR_PRIOR = 10
_UNIT_PRIOR = 6


def build_observations(
    availability_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unit records with their local ``hour`` and the label ``actual`` (1 if active, else 0)."""
    return (
        filter_unit_records(availability_df)
        .selectExpr(
            "payload_id",
            "pos",
            "serial_no",
            "polled_at",
            "IF(status = 'active', 1, 0) AS actual",
        )
        .withColumn("hour", hour(to_wall_clock("polled_at", rules.time_zone)))
    )


def fit_hourly_profile(train_df: DataFrame) -> DataFrame:
    """Return 24 rows with the overall active rate (``mean``) and each hour's deviation from it (``swing``)."""
    observed_df = aggregate_by_key(
        train_df, "hour", "count(*) AS polls", "sum(actual) AS active"
    )
    all_hours_df = train_df.sparkSession.range(0, 24, 1, 1).selectExpr(
        "INT(id)", "0L", "0L"
    )
    hourly_df = aggregate_by_key(
        observed_df.union(all_hours_df),
        "hour",
        "sum(polls) AS polls",
        "sum(active) AS active",
    )
    return (
        hourly_df.selectExpr(
            "(sum(active) + 1) / (sum(polls) + 2) AS mean",
            "collect_list(struct(*)) AS day",
        )
        .selectExpr("mean", "inline(day)")
        .selectExpr(
            "hour",
            "mean",
            f"(active - mean * polls) / (polls + {_HOUR_PRIOR}) AS swing",
        )
    )


def fit_unit_effects(train_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Estimate each unit's offset from the hourly profile (``level``) and its ``gain`` on the hourly deviations."""
    residual_expr = "actual - mean - swing"
    return aggregate_by_key(
        train_df.join(broadcast(profile_df), "hour"),
        "serial_no",
        f"sum({residual_expr}) / (count(*) + {_UNIT_PRIOR}) AS level",
        f"sum(({residual_expr}) * swing) / (sum(swing * swing) + {_UNIT_PRIOR} / 4) AS gain",
    )


def forecast(
    df: DataFrame, profile_df: DataFrame, unit_effects_df: DataFrame
) -> DataFrame:
    """Add the predicted ``score`` for each row's unit and hour, along with the baseline ``mean``."""
    probability_expr = "mean + coalesce(level, 0) + swing * (1 + coalesce(gain, 0))"
    return lookup_join(
        df.join(broadcast(profile_df), "hour"), unit_effects_df, "serial_no"
    ).selectExpr(
        *df.columns, "mean", f"least(greatest({probability_expr}, 0), 1) AS score"
    )


def evaluate_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecasts and of a baseline that always predicts the mean."""
    return forecasts_df.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(score - actual, 2)) AS squared_error",
        "avg(pow(mean - actual, 2)) AS squared_error_of_mean",
    )
