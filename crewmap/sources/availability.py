"""Parser for the availability feed: XML responses reporting driver availability per tracking unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
)

from crewmap.functions.text import null_if_empty, parse_decimal, strip
from crewmap.functions.times import parse_instant
from crewmap.sources.payloads import explode_entries

# Child elements of Position, using the source service's names.
_POSITION_FIELDS = (
    "SerialNo",
    "DriverAvailable",
    "Latitude",
    "Longitude",
    "Direction",
    "Timestamp",
)

_POSITION_SCHEMA = ", ".join(f"{field} STRING" for field in _POSITION_FIELDS)
_DOCUMENT_SCHEMA = (
    f"Positions ARRAY<STRUCT<Position ARRAY<STRUCT<{_POSITION_SCHEMA}>>>>"
)

# Whitespace, comments and processing instructions may surround the root element.
_XML_MISC_PATTERN = r"(?:\s++|<!--(?>.*?-->)|<\?(?!xml\s)(?>.*?\?>))*+"
_PROLOG_PATTERN = rf"\uFEFF?(?:<\?xml\s[^>]*\?>)?{_XML_MISC_PATTERN}(?:<!DOCTYPE[^>\[]*>{_XML_MISC_PATTERN})?"
_ROOT_PATTERN = r"<Positions(?:\s[^>]*)?/>|<Positions[\s>].*</Positions\s*>"
_DOCUMENT_PATTERN = rf"(?s)\A{_PROLOG_PATTERN}({_ROOT_PATTERN}){_XML_MISC_PATTERN}\z"

# Match everything up to the next tag name that differs from an expected name only by case.
_TAG_NAMES_PATTERN = "|".join(("Positions", "Position", *_POSITION_FIELDS))
_MISCASED_TAG_PATTERN = (
    rf"(?!(?:{_TAG_NAMES_PATTERN})[\s/>])(?i:{_TAG_NAMES_PATTERN})[\s/>]"
)
_OTHER_TEXT_PATTERN = (
    rf"[^<]++|<!--.*?-->|<!\[CDATA\[.*?\]\]>|<(?!/?{_MISCASED_TAG_PATTERN})"
)
_BEFORE_MISCASED_TAG_PATTERN = rf"(?s)\G(?:{_OTHER_TEXT_PATTERN})*+</?"


def _parse_positions(body_column: str) -> Column:
    """Return the Position elements of a well-formed document rooted at Positions, or null otherwise.

    ``from_xml`` neither validates the root's name nor reads past its end, so the root is extracted and
    parsed inside a wrapper element, where it must be the only child. Unlike XML, ``from_xml`` is also
    case-insensitive, so tags that differ from the expected names only by case are renamed first.
    """
    root = regexp_replace(
        regexp_extract(body_column, _DOCUMENT_PATTERN, 1),
        _BEFORE_MISCASED_TAG_PATTERN,
        "$0other-",
    )
    wrapped = concat(lit("<response>"), root, lit("</response>"))
    roots = from_xml(wrapped, _DOCUMENT_SCHEMA, {"excludeAttribute": "true"})[
        "Positions"
    ]
    single_root = get(F.filter(array(roots), lambda elements: size(elements) == 1), 0)
    return flatten(array_compact(single_root["Position"]))


def parse_availability(payloads: DataFrame) -> DataFrame:
    """Parse availability responses into one row per entry.

    A truncated response is marked unreadable, even if some of its records are complete.
    Unparseable numbers and timestamps become null; only records without a serial number are rejected.
    """
    return (
        explode_entries(
            payloads, _parse_positions("body"), "body", "payload_id", "polled_at"
        )
        .withColumns({field: strip(f"record.{field}") for field in _POSITION_FIELDS})
        .withColumns(
            {
                "SerialNo": null_if_empty("SerialNo"),
                "latitude": parse_decimal("Latitude"),
                "longitude": parse_decimal("Longitude"),
                "direction": parse_decimal("Direction"),
                "location_timestamp": parse_instant("Timestamp"),
            }
        )
        .selectExpr(
            "payload_id",
            "pos",
            "polled_at",
            "SerialNo AS serial_no",
            "IF(DriverAvailable IN ('1', 'true'), 'active', 'inactive') AS status",
            "latitude",
            "longitude",
            "direction",
            "location_timestamp",
            """CASE WHEN unreadable THEN 'unreadable' WHEN SerialNo IS NULL THEN 'no_serial'
               END AS reject_reason""",
            "IF(SerialNo IS NULL, coalesce(raw, to_json(record)), NULL) AS raw",
        )
    )


def filter_unit_records(entries: DataFrame) -> DataFrame:
    """Return the entries that have a tracking unit serial number."""
    return entries.where("serial_no IS NOT NULL").drop("reject_reason", "raw")
