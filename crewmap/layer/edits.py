"""Diff the current map points against the published layer.

An edit is a feature (``object_id``, ``attributes``, ``geometry``) with an ``op``: 'add', 'update' or
'delete'. Adds have no object ID yet, and deletes populate only the ``asset_id`` attribute.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from crewmap import schemas
from crewmap.functions.access import can_work_alone, is_safety_leader
from crewmap.functions.geo import point_geometry, visible
from crewmap.functions.text import display_phone
from crewmap.functions.times import SECOND, to_wall_clock
from crewmap.layer.points import deduplicate_points_by_asset
from crewmap.operators.keyed import lookup_join, anti_join
from crewmap.operators.upsert import with_surrogate_ids
from crewmap.rules import DEFAULT_RULES, Rules

FEATURE_COLUMNS = ["object_id", "attributes", "geometry"]

# Attributes set on insert. The rest are populated by the feature's first update.
INSERT_ATTRIBUTES = (
    "asset_id",
    "name",
    "access_group",
    "phone",
    "direction",
    "last_updated",
    "external_id",
    "is_active",
    "has_shift",
    "vakt_location",
    "visible",
)

_DESCRIPTIVE_ATTRIBUTES = [
    name
    for name, data_type in schemas.FEATURE_ATTRIBUTES.items()
    if data_type == "STRING" and name != "asset_id"
]


def _attributes_sql(populated_attributes: Collection[str], prefix: str = "") -> str:
    """Build SQL for the full attribute struct, with nulls for all but ``populated_attributes``."""
    fields = (
        (
            f"{prefix}{name}"
            if name in populated_attributes
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
        for name, data_type in schemas.FEATURE_ATTRIBUTES.items()
    )
    return f"struct({', '.join(fields)})"


def build_desired_features(
    points: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the desired attributes (``fresh``) and geometry (``place``) of each asset's feature."""
    enriched = deduplicate_points_by_asset(points).withColumns(
        {
            "point_time": expr("last_updated"),
            "last_updated": unix_millis("last_updated"),
            "access_group": expr("access_group_name"),
            "phone": display_phone("phone_number"),
            "visible": visible(rules),
            "is_safety_leader": is_safety_leader("access_group_short").cast("int"),
            "can_work_alone": can_work_alone("access_group_short").cast("int"),
            # Driver records do not store the safety card area needed to identify learners.
            "is_learner": lit(0),
            "place": point_geometry(),
        }
    )
    attributes_expr = _attributes_sql(schemas.FEATURE_ATTRIBUTES.keys() - {"id"})
    return enriched.selectExpr(
        "asset_id", "vehicle_id", "point_time", f"{attributes_expr} AS fresh", "place"
    )


def _needs_update(rules: Rules) -> Column:
    """Build the update condition: a newer position, a changed activity or shift flag, or a hidden feature."""
    lag_micros = (
        "unix_micros(point_time) - CAST(attributes.last_updated AS DECIMAL(19)) * 1000"
    )
    return expr(f"""point_time IS NOT NULL AND attributes.last_updated IS NOT NULL AND (
                {lag_micros} > {rules.tolerance_seconds * SECOND}
                OR NOT attributes.is_active <=> fresh.is_active
                OR NOT attributes.has_shift <=> fresh.has_shift
                OR attributes.visible <=> 0)""")


def _by_asset(features: DataFrame) -> DataFrame:
    return features.select("object_id", "attributes", "attributes.asset_id")


def reconcile(
    desired: DataFrame, features: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the edits needed to sync the layer with the desired features.

    Partner features are never deleted. A point without a timestamp produces no edit, but still prevents
    its features from being deleted. New features are added as visible regardless of location.
    """
    stored = _by_asset(features)
    is_protected = col("attributes.company").eqNullSafe(rules.partner_company)
    op = when(_needs_update(rules), "update").when(
        isnull("fresh") & ~is_protected, "delete"
    )
    feature_id = expr("coalesce(attributes.id, object_id)")
    changes = (
        lookup_join(stored, desired, "asset_id")
        .withColumns({"op": op, "fresh": col("fresh").withField("id", feature_id)})
        .where("op IS NOT NULL")
        .selectExpr(
            "op",
            "object_id",
            f"coalesce(fresh, {_attributes_sql(['asset_id'])}) AS attributes",
            "place AS geometry",
        )
    )
    adds = anti_join(
        desired.where("point_time IS NOT NULL"), stored, "asset_id"
    ).select(
        expr("'add' AS op"),
        expr(_attributes_sql(INSERT_ATTRIBUTES, "fresh."))
        .withField("visible", lit(1))
        .alias("attributes"),
        expr("place AS geometry"),
    )
    return changes.unionByName(adds, allowMissingColumns=True)


def get_missing_timestamp_rejects(desired: DataFrame) -> DataFrame:
    """Return quarantine rows for points that cannot be published because they have no timestamp."""
    return desired.where("point_time IS NULL").selectExpr(
        "'map' AS feed",
        "vehicle_id AS source_id",
        "0 AS pos",
        "'no_time' AS reason",
        "to_json(fresh) AS raw",
    )


def find_attribute_drift(
    desired: DataFrame, features: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per stale string attribute on features that ``reconcile`` does not update."""
    matched = lookup_join(_by_asset(features), desired, "asset_id", "inner")
    stack_args = ", ".join(
        f"'{name}', attributes.{name}, fresh.{name}" for name in _DESCRIPTIVE_ATTRIBUTES
    )
    return (
        matched.where(~_needs_update(rules))
        .selectExpr(
            "object_id",
            "asset_id",
            f"stack({len(_DESCRIPTIVE_ATTRIBUTES)}, {stack_args}) AS (attribute, layer_value, fresh_value)",
        )
        .where("NOT layer_value <=> fresh_value")
        .select("object_id", "attribute", "asset_id", "layer_value", "fresh_value")
    )


def apply_changes(features: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply updates and deletes, setting ``action`` to 'kept' or 'updated' on the remaining features.

    Features that have no object ID yet are matched on ``asset_id``.
    """
    join_key_expr = "IF(object_id IS NULL, 'of ' || attributes.asset_id, STRING(object_id)) AS feature"
    changes = edits.where("op != 'add'").selectExpr(join_key_expr, "struct(*) AS edit")
    return (
        features.selectExpr("*", join_key_expr)
        .join(changes, "feature", "left")
        .where("NOT edit.op <=> 'delete'")
        .selectExpr(
            "object_id",
            "IF(edit IS NULL, attributes, edit.attributes) AS attributes",
            "IF(edit IS NULL, geometry, edit.geometry) AS geometry",
            "IF(edit IS NULL, 'kept', 'updated') AS action",
        )
    )


def apply_edits(features: DataFrame, edits: DataFrame, ids_above: int) -> DataFrame:
    """Apply all edits. New features get the ``action`` 'added' and surrogate IDs local to this table."""
    remaining = apply_changes(features, edits)
    adds = with_surrogate_ids(
        edits.where("op = 'add'"), "attributes.asset_id", "object_id", ids_above
    )
    return remaining.unionByName(adds.drop("op").withColumn("action", lit("added")))


def flat(features: DataFrame) -> DataFrame:
    """Flatten features or edits so that their attributes, ``x``, ``y`` and ``wkid`` are top-level columns."""
    return features.selectExpr(
        "* EXCEPT (attributes, geometry)",
        "attributes.*",
        "geometry.x",
        "geometry.y",
        "geometry.spatial_reference.wkid",
    )


def summarize_edits(edits: DataFrame, *leading_columns: str) -> DataFrame:
    """Select each edit's identifiers, position and the attributes that can trigger an update."""
    return flat(edits).selectExpr(
        *leading_columns,
        "op",
        "object_id",
        "asset_id",
        "external_id",
        "name",
        "last_updated",
        "is_active",
        "has_shift",
        "visible",
        "x",
        "y",
    )


def summarize_features(features: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select each feature's identifiers, position and last update, both as a timestamp and in local time."""
    return (
        flat(features)
        .withColumn("last_updated", timestamp_millis("last_updated"))
        .withColumn("local_time", to_wall_clock("last_updated", rules.time_zone))
        .selectExpr(
            "object_id",
            "asset_id",
            "name",
            "company",
            "visible",
            "last_updated",
            "local_time",
            "x",
            "y",
            "wkid",
        )
    )
