"""Shared helpers for raw feeds: reading landed files and parsing payloads that hold a list of records.

A feed's parser returns *entries*: one row per record, with a zero-based ``pos``, and one row with
``pos`` -1 for each payload that cannot be parsed at all. Every entry has a ``reject_reason`` and, if
rejected, the ``raw`` input, so a single pass over the payloads feeds both the merge and the quarantine.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, from_json, get, inline, lit
from pyspark.sql.streaming import DataStreamReader

from crewmap.storage.files import File, Folder
from crewmap.storage.listing import FileListing

Reader = DataFrameReader | DataStreamReader

WHOLE_PAYLOAD = -1

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

_FILE_NAME_EXPR = "substring_index(path, '/', -1) AS file_name"
_FILE_NUMBER_EXPR = r"""
    coalesce(
        try_cast(regexp_extract(file_name, r'^-?\d+', 0) AS BIGINT),
        raise_error('A landed file must be named by its number: ' || file_name))
"""
_FILE_TIME_EXPR = r"""
    coalesce(
        try_to_timestamp(
            replace(regexp_substr(file_name, r'\d{8}T\d{6}Z'), 'T', ' '), 'yyyyMMdd HHmmssX'),
        modificationTime)
"""

# Fits any 64-bit payload id (19 digits) followed by any array index (10 digits).
ARRIVAL_NUMBER_TYPE = "DECIMAL(29, 0)"


def read_files(reader: Reader, folder: Folder) -> DataFrame:
    """Read one row per file under a folder: ``path``, ``file_name``, ``modificationTime`` and ``content``.

    Spark's readers skip empty files, which is what a failed fetch leaves behind. Batch reads add them
    from the file listing; streaming callers must add them with ``build_empty_file_rows``.
    """
    source = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    files = source.load(folder.root).selectExpr(
        "path", _FILE_NAME_EXPR, "modificationTime", "content"
    )
    empty_files = (
        [] if files.isStreaming else FileListing(files.sparkSession, folder).empty()
    )
    return (
        files.union(build_empty_file_rows(files.sparkSession, empty_files))
        if empty_files
        else files
    )


def build_empty_file_rows(spark: SparkSession, files: Sequence[File]) -> DataFrame:
    """Build rows for zero-byte files, with the same schema as ``read_files``."""
    listing = lit(json.dumps([file._asdict() for file in files]))
    rows = inline(from_json(listing, "ARRAY<STRUCT<path STRING, modified BIGINT>>"))
    columns = (
        "path",
        _FILE_NAME_EXPR,
        "timestamp_millis(modified) AS modificationTime",
        "X'' AS content",
    )
    return spark.range(1, numPartitions=1).select(rows).selectExpr(*columns)


def parse_file_names(files: DataFrame) -> DataFrame:
    """Return ``file_id, received_at, content`` for files named ``<number>[_<yyyyMMddTHHmmssZ>].<ext>``.

    The number defines the arrival order. If the name has no timestamp, the modification time is used.
    """
    return files.selectExpr(
        f"{_FILE_NUMBER_EXPR} AS file_id",
        f"{_FILE_TIME_EXPR} AS received_at",
        "content",
    )


def decode_utf8(content_col: str) -> Column:
    """Decode file content as UTF-8, stripping the byte order mark and replacing invalid bytes."""
    return expr(rf"ltrim('\uFEFF', make_valid_utf8(CAST({content_col} AS STRING)))")


def files_to_payloads(numbered_files: DataFrame) -> DataFrame:
    """Convert numbered UTF-8 files, one response each, to ``payload_id, polled_at, body``."""
    files = numbered_files.withColumn("body", decode_utf8("content"))
    return files.selectExpr("file_id AS payload_id", "received_at AS polled_at", "body")


def files_to_payloads_with_attempt(files: DataFrame) -> DataFrame:
    """Convert numbered UTF-8 files to payloads, parsing ``attempt`` from ``_attempt<n>`` in the file name."""
    return files.withColumn("body", decode_utf8("content")).selectExpr(
        f"{_FILE_NUMBER_EXPR} AS payload_id",
        f"{_FILE_TIME_EXPR} AS polled_at",
        "body",
        "try_cast(regexp_extract(file_name, '_attempt([0-9]+)') AS INT) AS attempt",
    )


def arrival_sequence_number() -> Column:
    """Encode any ``(payload_id, pos)`` pair as a single order-preserving sequence number.

    The encoding is stateless, so a file gets the same numbers in every run and every batch that reads it.
    """
    return expr(f"CAST(payload_id * 1E10BD + pos AS {ARRIVAL_NUMBER_TYPE})")


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse strict JSON, returning null for malformed input.

    ``from_json`` stops after the first value and ignores trailing text. Wrapping the text in an
    object, followed by a sentinel field, forces the parser to consume all of it.
    """
    wrapped = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped, f"value {schema}, complete BOOLEAN", STRICT_JSON_OPTIONS
    )
    return get(F.filter(array(parsed), lambda wrapper: wrapper["complete"]), 0)["value"]


def explode_entries(
    payloads: DataFrame, records: Column, body_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode each payload's array of records (null if malformed) into ``pos`` and ``record``.

    ``raw`` holds the body of a malformed payload and is null on all other rows.
    """
    return (
        payloads.withColumn("records", records)
        .selectExpr(
            *passthrough_cols,
            "records",
            "records IS NULL AS unreadable",
            f"IF(records IS NULL, {body_col}, NULL) AS raw",
        )
        .selectExpr(
            *passthrough_cols,
            "unreadable",
            "raw",
            "posexplode_outer(records) AS (pos, record)",
        )
        .where("unreadable OR pos IS NOT NULL")
        .withColumn("pos", expr(f"coalesce(pos, {WHOLE_PAYLOAD})"))
    )


def filter_records(entries: DataFrame) -> DataFrame:
    """Return the record-level entries, including rejected ones."""
    return entries.where(f"pos != {WHOLE_PAYLOAD}").drop("raw")
