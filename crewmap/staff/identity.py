"""Entity resolution and fuzzy matching for duplicate drivers and misspelt emails."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.functions.text import PHONE_LENGTH, email_name, phone_key
from crewmap.operators.components import connected_components
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.operators.pairs import tiled_join
from crewmap.operators.similar import edit_distance_join
from crewmap.session import materialize
from crewmap.staff.qualifications import UNKNOWN_PLACEHOLDER

# Shorter names produce too many false positives within an edit distance of 2.
_MIN_NAME_LENGTH = 5


def cluster_driver_identities(drivers: DataFrame) -> DataFrame:
    """Cluster driver records that are transitively linked by a shared phone, email name or external id.

    The cluster id is its lowest ``driver_id``. Drivers that share a key are linked only to that key's
    lowest driver, so a switchboard number produces one edge per driver rather than one per pair.
    """
    normalized = drivers.withColumns(
        {"phone": phone_key("phone_number"), "email_name": email_name("email")}
    )
    keys = materialize(
        normalized.selectExpr(
            "driver_id AS a",
            f"""stack(3, 'phone', IF(length(phone) = {PHONE_LENGTH}, phone, NULL),
                         'email', IF(contains(email, '@'), email_name, NULL),
                         'external', external_id) AS (kind, key)""",
        ).where("key != ''")
    )
    key_stats = aggregate_by_key(
        keys, ["kind", "key"], "min(a) AS b", "count(*) AS holders"
    )
    edges = lookup_join(
        keys, key_stats.where("holders > 1"), ["kind", "key"], "inner"
    ).select("a", "b")

    members = materialize(connected_components(edges).toDF("driver_id", "component"))
    clusters = aggregate_by_key(
        members, "component", "min(driver_id) AS lowest", "count(*) AS members"
    )
    clustered = lookup_join(members, clusters, "component", "inner")
    return drivers.join(clustered, "driver_id", "left").selectExpr(
        "driver_id",
        "coalesce(lowest, driver_id) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def _extract_email_names(people: DataFrame, id_col: str) -> DataFrame:
    names = people.select(id_col, email_name("email").alias("text"))
    return materialize(
        names.where(
            f"length(text) >= {_MIN_NAME_LENGTH} AND text != '{UNKNOWN_PLACEHOLDER.lower()}'"
        )
    )


def suggest_matches(matches: DataFrame, drivers: DataFrame) -> DataFrame:
    """For each unmatched employee, return every driver whose email name is within an edit distance of 2."""
    employee_names = _extract_email_names(matches.where("outcome = 'unmatched'"), "seq")
    driver_names = _extract_email_names(drivers, "driver_id")
    similar_names = edit_distance_join(employee_names, driver_names)
    candidates = tiled_join(
        employee_names.toDF("seq", "left_text"), similar_names, "left_text"
    ).drop("left_text")
    suggestions = tiled_join(
        candidates, driver_names.toDF("driver_id", "right_text"), "right_text"
    )
    return suggestions.select("seq", "driver_id", "distance")
