"""Parsers for the staff system's JSON files: the staff list, safety cards and course completions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    inline,
    posexplode,
    regexp_extract,
    regexp_replace,
)

from crewmap import schemas
from crewmap.sources.payloads import (
    arrival_sequence_number,
    files_to_payloads,
    parse_file_names,
    parse_json,
    decode_utf8,
)


def _parse_camel_case_json(text: Column | str, schema: str) -> Column:
    """Parse the staff system's camelCase JSON into the given snake_case schema."""
    camel_case_schema = re.sub(r"_([a-z])", lambda match: match[1].upper(), schema)
    return parse_json(text, camel_case_schema).cast(schema)


def parse_employee_files(files: DataFrame) -> DataFrame:
    """Parse employees from numbered pages, each a JSON array. A malformed page fails the job."""
    page = coalesce(
        _parse_camel_case_json("body", f"ARRAY<STRUCT<{schemas.EMPLOYEE_FIELDS}>>"),
        expr("raise_error('Unreadable page of the staff list: ' || payload_id)"),
    )
    exploded = files_to_payloads(parse_file_names(files)).select(
        "payload_id", posexplode(page)
    )
    return exploded.select(arrival_sequence_number().alias("seq"), "col.*")


def parse_card_files(files: DataFrame) -> DataFrame:
    """Parse safety cards from one ``<employee_id>.json`` array per employee; ``cards`` is null if malformed."""
    return files.select(
        regexp_replace("file_name", r"\.json\z", "").alias("employee_id"),
        _parse_camel_case_json(decode_utf8("content"), schemas.CARD_LIST_TYPE).alias(
            "cards"
        ),
    )


def parse_completion_files(files: DataFrame) -> DataFrame:
    """Parse completions from JSON arrays in one ``course_id=<id>`` folder per course.

    A malformed file fails the job: skipping it would remove the course from every employee it lists.
    """
    page = coalesce(
        _parse_camel_case_json(
            decode_utf8("content"), "ARRAY<STRUCT<employee_id STRING>>"
        ),
        expr("raise_error('Unreadable page of course completions: ' || path)"),
    )
    course_id = regexp_extract("path", ".*/course_id=([^/]*)/", 1)
    return files.select(course_id.alias("course_id"), inline(page))
