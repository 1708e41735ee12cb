"""Readers and parsers for map service data: exported feature pages, requests and responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, expr, inline

from crewmap import schemas
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.payloads import Reader, parse_json

# Path within a folder of published requests that records the number assigned to each run.
ISSUES = "_issues"

ERROR_TYPE = "STRUCT<code INT, description STRING, details ARRAY<STRING>>"

_RESULT_TYPE = f"STRUCT<objectId BIGINT, success BOOLEAN, error {ERROR_TYPE}>"
_UNREADABLE_ERROR_EXPR = "raise_error('Unreadable request: ' || payload_id)"
_RESPONSE_TYPE = f"""STRUCT<
    addResults ARRAY<{_RESULT_TYPE}>, updateResults ARRAY<{_RESULT_TYPE}>, deleteResults ARRAY<{_RESULT_TYPE}>,
    error {ERROR_TYPE}>"""


def service_field_name(field: str, rules: Rules) -> str:
    """Return the map service's name for an internal field, as a quoted identifier."""
    name = {"object_id": rules.object_id_field, **dict(rules.layer_fields)}.get(
        field, field
    )
    return "`" + name.replace("`", "``") + "`"


def service_attribute_types(rules: Rules) -> dict[str, str]:
    """Return the types of the service's attributes by internal name, including the object id."""
    id_field = service_field_name("object_id", rules)
    others = {
        n: dtype
        for n, dtype in schemas.FEATURE_ATTRIBUTES.items()
        if service_field_name(n, rules) != id_field
    }
    return {"object_id": "BIGINT", **others}


def service_geometry_type(rules: Rules) -> str:
    """Return the DDL type of a geometry, using the service's field names."""
    return schemas.GEOMETRY_TYPE.replace(
        "spatial_reference", service_field_name("spatial_reference", rules)
    )


def service_feature_type(rules: Rules) -> str:
    """Return the DDL type of a feature, using the service's field names."""
    fields = (
        f"{service_field_name(name, rules)} {dtype}"
        for name, dtype in service_attribute_types(rules).items()
    )
    return f"STRUCT<attributes STRUCT<{', '.join(fields)}>, geometry {service_geometry_type(rules)}>"


def normalize_service_features(features: DataFrame, rules: Rules) -> DataFrame:
    """Rename service fields to their internal names and extract the object id into a top-level column."""
    source_types = service_attribute_types(rules)
    fields = ", ".join(f"{name} {dtype}" for name, dtype in source_types.items())
    attributes = (
        f"sent.{n if n in source_types else 'object_id'} AS {n}"
        for n in schemas.FEATURE_ATTRIBUTES
    )
    # A cast renames by position, so that a field such as 'ID' cannot be confused with 'id'.
    return features.selectExpr(
        "*", f"CAST(attributes AS STRUCT<{fields}>) AS sent"
    ).selectExpr(
        "* EXCEPT (attributes, geometry, sent)",
        "sent.object_id",
        f"struct({', '.join(attributes)}) AS attributes",
        f"CAST(geometry AS {schemas.GEOMETRY_TYPE}) AS geometry",
    )


def read_layer_pages(
    reader: Reader,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    page_per_line: bool = False,
) -> DataFrame:
    """Read exported pages, one per file or per line, into the ``layer_features`` schema.

    A malformed page fails the job, since its features would otherwise all be added again.
    """
    pages = reader.text(folder, wholetext=not page_per_line)
    features = coalesce(
        parse_json("value", f"STRUCT<features ARRAY<{service_feature_type(rules)}>>")[
            "features"
        ],
        expr(
            "raise_error('Unreadable page of the layer export: ' || _metadata.file_name)"
        ),
    )
    return normalize_service_features(pages.select(inline(features)), rules)


def read_request_bodies(spark: SparkSession, *folders: str) -> DataFrame:
    """Read published requests as payloads with their ``op``, using the call id as ``payload_id``."""
    return (
        spark.read.schema("body STRING")
        .text(list(folders), recursiveFileLookup=True)
        .selectExpr(
            "BIGINT(regexp_extract(_metadata.file_path, 'call_id=([0-9]+)/[^/]+$')) AS payload_id",
            "_metadata.file_modification_time AS polled_at",
            "body",
            "regexp_extract(_metadata.file_path, 'op=([a-z]+)/[^/]+/[^/]+$') AS op",
        )
    )


def with_default_attempt(payloads: DataFrame) -> DataFrame:
    """Default a missing or null ``attempt`` to 1 in request or response payloads."""
    attempt_expr = "attempt" if "attempt" in payloads.columns else "NULL"
    return payloads.withColumn("attempt", expr(f"INT(coalesce({attempt_expr}, 1))"))


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each response into its results or error (``refusal``), keeping the ``raw`` body if ``unreadable``.

    ``results`` holds the update results; ``add_results`` and ``delete_results`` cover the other operations.
    """
    parsed = with_default_attempt(payloads).withColumn(
        "answer", explode(array(parse_json("body", _RESPONSE_TYPE)))
    )
    return parsed.selectExpr(
        "payload_id AS call_id",
        "attempt",
        "polled_at AS answered_at",
        "answer IS NULL AS unreadable",
        "answer.error AS refusal",
        "answer.updateResults AS results",
        "answer.addResults AS add_results",
        "answer.deleteResults AS delete_results",
        "IF(answer IS NULL, body, NULL) AS raw",
    )


def parse_updates(payloads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse update requests, each a JSON array of features, into ``call_id, attempt, object_id, sent_at``.

    A malformed request fails the job, since the updates it contained cannot be determined.
    """
    id_field = service_field_name("object_id", rules)
    features = _parse_request_features(f"{id_field} BIGINT")
    return (
        with_default_attempt(payloads)
        .withColumn("features", features)
        .selectExpr(
            "payload_id AS call_id",
            "attempt",
            f"explode(array_distinct(features.attributes.{id_field})) AS object_id",
            "polled_at AS sent_at",
        )
    )


def parse_adds_and_deletes(
    payloads: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse 'add' and 'delete' requests into one ``call_id, attempt, op, sent_at, pos`` row per edit.

    Adds also have an ``asset_id``, and deletes an ``object_id``. A malformed request fails the job.
    """
    requests = with_default_attempt(payloads)
    asset_field = service_field_name("asset_id", rules)
    request_cols = "payload_id AS call_id", "attempt", "op", "polled_at AS sent_at"
    adds = requests.where("op = 'add'").withColumn(
        "features", _parse_request_features(f"{asset_field} STRING")
    )
    adds = adds.selectExpr(
        *request_cols,
        f"posexplode(features.attributes.{asset_field}) AS (pos, asset_id)",
    )
    ids = f"transform(split(coalesce(body, ''), ','), id -> coalesce(try_cast(id AS BIGINT), {_UNREADABLE_ERROR_EXPR}))"
    deletes = requests.where("op = 'delete'").selectExpr(
        *request_cols, f"posexplode({ids}) AS (pos, object_id)"
    )
    return adds.unionByName(deletes, allowMissingColumns=True)


def _parse_request_features(attribute_schema: str) -> Column:
    features = parse_json(
        "body", f"ARRAY<STRUCT<attributes STRUCT<{attribute_schema}>>>"
    )
    return coalesce(features, expr(_UNREADABLE_ERROR_EXPR))
