"""The telematics feed: nested reports on the in-house fleet's vehicles and their drivers.

Reports come from a table or from raw responses. Those parsed from responses have an extra metadata
column, ``sent``, with each report's position in the payload, raw text and validation errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    sort_array,
    struct,
    to_json,
    try_variant_get,
)

from crewmap import schemas
from crewmap.functions.times import parse_instant
from crewmap.session import get_shuffle_partitions
from crewmap.sources.payloads import (
    ARRIVAL_NUMBER_TYPE,
    Reader,
    arrival_sequence_number,
    explode_entries,
    parse_json,
)

_ITEM_SCHEMA = f"STRUCT<{schemas.TELEMATICS_REPORTS_SCHEMA.replace('polled_at TIMESTAMP', 'polled_at STRING')}>"

# Number of consecutive items in a response that are parsed by the same task.
_ITEMS_PER_SLICE = 64

# Location fields that default to 0 when omitted, but stay null when explicitly null.
_GPS_FIELDS = ("latitude", "longitude", "accuracy")

# Fields that may be omitted, but must not be explicitly null.
_NON_NULLABLE_FIELDS = (
    "license_plate",
    "manufacturer",
    "model",
    "location.in_movement",
    "odometer.value",
)

# Numeric and boolean fields, regardless of the JSON type they arrive as.
_MEASUREMENT_FIELDS = (
    *(f"location.{name}" for name in (*_GPS_FIELDS, "course", "in_movement")),
    "odometer.value",
    "fuel_consumption",
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_REJECT_REASON = """
    CASE WHEN coalesce(asset_id, '') = '' THEN 'no_asset'
         WHEN location IS NULL THEN 'no_location'
         WHEN location.timestamp IS NOT NULL AND location_timestamp IS NULL THEN 'bad_time'
    END
"""


def validate_reports(reports: DataFrame) -> DataFrame:
    """The reports with their parsed ``location_timestamp`` and a ``reject_reason``, if any."""
    with_timestamp = reports.withColumn(
        "location_timestamp", parse_instant("location.timestamp")
    )
    reason = _REJECT_REASON
    if "sent" in reports.columns:
        reason = f"IF(sent.unreadable, 'unreadable', coalesce({reason}, sent.fault))"
    return with_timestamp.withColumn("reject_reason", expr(reason))


def reports_to_entries(reports: DataFrame) -> DataFrame:
    """Convert reports to feed entries. Each report from a table is treated as a separate payload."""
    source_cols = [
        "seq AS payload_id",
        "0 AS pos",
        f"to_json(struct({', '.join(reports.columns)})) AS raw",
    ]
    if "sent" in reports.columns:
        source_cols = ["sent.payload_id", "sent.pos", "sent.raw"]
    return validate_reports(reports).selectExpr(
        *source_cols, "polled_at", "reject_reason"
    )


def flatten_reports(reports: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Flatten each report into a vehicle row, applying defaults and converting the odometer to kilometres.

    Reports are not deduplicated. Most callers keep one row per key anyway, so deduplicating here
    would shuffle the whole feed unnecessarily.
    """

    def gps_field_sql(name: str) -> str:
        default = (
            f"IF(sent.null_{name} OR sent.unreadable, NULL, 0)"
            if "sent" in reports.columns
            else "0"
        )
        return f"coalesce(location.{name}, {default}) AS {name}"

    is_moving_default = (
        "IF(sent.unreadable, NULL, 0)" if "sent" in reports.columns else "0"
    )
    return validate_reports(reports).selectExpr(
        *key,
        "polled_at",
        "asset_id",
        "nullif(driver.external_id, '') AS external_id",
        "unit.serial_number AS serial_no",
        "license_plate.number AS license_plate",
        "manufacturer.name AS make",
        "model.name AS model",
        "vin",
        "color",
        "unit.type AS unit_type",
        gps_field_sql("latitude"),
        gps_field_sql("longitude"),
        "location.course AS direction",
        gps_field_sql("accuracy"),
        f"IF(location.in_movement, 1, {is_moving_default}) AS is_moving",
        "location.signal_source AS signal_source",
        "odometer.value / 1000 AS odometer",
        "fuel_type",
        "fuel_consumption",
        "location_timestamp",
        "reject_reason",
    )


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the flattened reports that pass validation."""
    return flatten_reports(reports).where("reject_reason IS NULL").drop("reject_reason")


def extract_reported_drivers(reports: DataFrame) -> DataFrame:
    """Extract the driver from every report with a ``driver.external_id``, even if its vehicle is rejected."""
    return reports.where("driver.external_id != ''").select(
        "seq", "polled_at", "driver.*"
    )


def parse_telematics(payloads: DataFrame) -> DataFrame:
    """Parse reports from raw responses, each a JSON object with an ``items`` array.

    Items are parsed independently. Quoted numbers and 0/1 booleans are coerced; a value that cannot be
    coerced is flagged 'bad_value', and a null in a non-nullable field 'null_field'. A malformed or
    truncated response yields one row with ``sent.unreadable`` set and the raw body. Items without
    their own ``seq`` and ``polled_at`` derive them from the response.

    One poll may list the whole fleet, so its task only splits it into items, which are then
    repartitioned and parsed in parallel.
    """

    def is_null_sql(field: str) -> str:
        return f"is_variant_null(try_variant_get(json, '$.{field}'))"

    def is_mistyped_sql(field: str) -> str:
        return f"item.{field} IS NULL AND try_variant_get(json, '$.{field}', 'string') != ''"

    metadata_expr = f"""struct(
        payload_id, pos, unreadable, coalesce(raw, record) AS raw,
        {", ".join(f"{is_null_sql(f'location.{name}')} AS null_{name}" for name in _GPS_FIELDS)},
        CASE WHEN {" OR ".join(map(is_null_sql, _NON_NULLABLE_FIELDS))} THEN 'null_field'
             WHEN {" OR ".join(map(is_mistyped_sql, _MEASUREMENT_FIELDS))} THEN 'bad_value' END AS fault) AS sent"""
    items = parse_json("body", "STRUCT<items ARRAY<STRING>>")["items"]
    return (
        explode_entries(payloads, items, "body", "payload_id", "polled_at")
        .repartition(
            get_shuffle_partitions(payloads.sparkSession),
            "payload_id",
            expr(f"pos DIV {_ITEMS_PER_SLICE}"),
        )
        # The explode blocks predicate pushdown, which would otherwise parse the JSON twice.
        .selectExpr("*", "explode(array(try_parse_json(record))) AS json")
        .select(
            "*",
            explode(array(try_variant_get("json", "$", _ITEM_SCHEMA))).alias("item"),
        )
        .withColumns(
            {
                "seq": coalesce("item.seq", arrival_sequence_number()),
                "polled_at": coalesce(parse_instant("item.polled_at"), "polled_at"),
                "fields": col("item").dropFields("seq", "polled_at"),
            }
        )
        .selectExpr("seq", "polled_at", "fields.*", metadata_expr)
    )


def to_archive_lines(reports: DataFrame, max_items: int = 1000) -> DataFrame:
    """Serialize reports to one JSON payload per row, each holding reports from one poll in ``seq`` order.

    A payload covers at most ``max_items`` consecutive ``seq`` values, which bounds its size however
    large the poll is. Reports are deduplicated map-side, before the shuffle.
    """
    if "sent" in reports.columns:
        reports = reports.where("NOT sent.unreadable").drop("sent")
    payloads = reports.groupBy("polled_at", expr(f"seq - pmod(seq, {max_items})")).agg(
        sort_array(collect_set(struct(*reports.columns))).alias("items")
    )
    return payloads.select(to_json(struct("items"), _JSON_OPTIONS).alias("value"))


def read_archive(
    reader: Reader, folder: str, seq_type: str = ARRIVAL_NUMBER_TYPE
) -> DataFrame:
    """Read reports from a folder of ``to_archive_lines`` output."""
    fields = schemas.TELEMATICS_REPORTS_SCHEMA.replace("seq BIGINT", f"seq {seq_type}")
    json_reader = reader.schema(f"items ARRAY<STRUCT<{fields}>>").options(
        **_JSON_OPTIONS, recursiveFileLookup=True
    )
    return json_reader.json(folder).selectExpr("inline(items)")
