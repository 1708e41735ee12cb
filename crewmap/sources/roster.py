"""Parser for the partner's rosters: uploaded CSV files whose column order varies by file.

Spark's CSV reader applies one header to all files, so the files are split into fields here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import decode, expr, lit, regexp_extract_all

from crewmap.functions.text import parse_decimal
from crewmap.sources.payloads import explode_entries

ENCODING = "ISO-8859-1"

# Maps each internal column name to its header in the partner's files.
_COLUMN_HEADERS = {
    "phone": "Telefon",
    "name": "Montør",
    "company": "Selskap",
    "north": "Nord",
    "east": "Øst",
}

# A field is quoted only if the quotes enclose all of it; a stray quote is a literal character.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_FIELD_PATTERN}(?=;|\r?\n|\z)|(?:[^;\r\n]++|\r(?!\n))*+)"
_LINE_PATTERN = rf"({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

_REJECT_REASON = """
    CASE WHEN unreadable THEN 'unreadable'
         WHEN coalesce(trim(phone), '') = '' THEN 'no_phone'
         WHEN north IS NOT NULL AND latitude IS NULL OR east IS NOT NULL AND longitude IS NULL
             THEN 'bad_coordinate'
    END
"""


def _split_fields_sql(line_expr: str) -> str:
    """Build a SQL expression that splits a CSV line into unquoted fields."""
    return rf"""
        transform(
            regexp_extract_all({line_expr} || ';', r'({_FIELD_PATTERN});', 1),
            field -> IF(field RLIKE r'\A{_QUOTED_FIELD_PATTERN}\z',
                        replace(substring(field, 2, length(field) - 2), '""', '"'),
                        field))
    """


def parse_roster(files: DataFrame) -> DataFrame:
    """Parse roster files into one entry per non-empty line after the header.

    The phone number is the person's key, so it stays a string, preserving leading zeros and spaces.
    """
    data_lines = expr(
        "IF(phone_at >= 0, array_remove(slice(lines, 2, size(lines)), ''), NULL)"
    )
    column_indexes = {
        f"{name}_at": expr(f"CAST(array_position(header, '{header}') AS INT) - 1")
        for name, header in _COLUMN_HEADERS.items()
    }
    with_header = (
        files.withColumn("text", decode("content", ENCODING))
        .withColumn("lines", regexp_extract_all("text", lit(_LINE_PATTERN), 1))
        .withColumn("header", expr(_split_fields_sql("get(lines, 0)")))
        .withColumns(column_indexes)
    )
    return (
        explode_entries(with_header, data_lines, "text", "file_id", *column_indexes)
        # The explode blocks predicate pushdown, which would otherwise evaluate the split twice.
        .selectExpr("*", f"explode(array({_split_fields_sql('record')})) AS fields")
        .withColumns(
            {
                name: expr(f"nullif(get(fields, {name}_at), '')")
                for name in _COLUMN_HEADERS
            }
        )
        .withColumns(
            {"latitude": parse_decimal("north"), "longitude": parse_decimal("east")}
        )
        .withColumn("reject_reason", expr(_REJECT_REASON))
        .selectExpr(
            "file_id",
            "pos",
            "phone",
            "name",
            "company",
            "latitude",
            "longitude",
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, coalesce(raw, record)) AS raw",
        )
    )


def filter_entries_with_phone(entries: DataFrame) -> DataFrame:
    """Return the entries that have a phone number, even if their coordinates are invalid."""
    return entries.where("reject_reason IS NULL OR reject_reason = 'bad_coordinate'")
