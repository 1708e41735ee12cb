"""Corpus-wide deduplication of repeated line sequences, such as footers, menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from crewmap.llm.columns import (
    DOC_KEY_COLUMNS,
    bind,
    select_key_and_text,
    text_or_empty,
    join_findings,
)
from crewmap.llm.words import WHITE_SPACE
from crewmap.llm.workspace import workspace
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.session import materialize_as_table

_FINGERPRINT_COLUMNS = ["high_bits", "low_bits"]
_POSITION_EXPR = "struct(doc_id, text_key, start)"


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove the lines in every repeat occurrence of a window of ``width`` consecutive lines.

    Lines are trimmed before comparison. Blank lines do not count towards a window and are removed only
    if they fall inside a duplicate one. Occurrences are ordered by ``doc_id`` and then by line number, so
    duplicates within a document are also removed, even where they overlap the first occurrence.

    Adds ``n_lines``, ``n_removed_lines``, ``removed_lines`` (merged zero-based line ranges, end
    exclusive) and ``clean_text``, overwriting existing columns with those names. Windows are shuffled as
    128-bit hashes, and map-side aggregation reduces hot keys to their first occurrence in each task.
    Texts are shuffled once.

    Null text stays null, and null or empty text has zero lines. Long texts are not truncated. Rows with
    the same id and text count as one document and get the same result; rows that share only the id are
    ordered by text hash. Rows with a null id are excluded from deduplication and keep their full text.
    Empty input produces empty output.
    """
    keyed_docs = select_key_and_text(docs).where("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as materialize:
        windows = materialize(
            keyed_docs.select(
                *DOC_KEY_COLUMNS, inline(_build_line_windows(col("text"), width))
            )
        )
        first_occurrences = aggregate_by_key(
            windows,
            _FINGERPRINT_COLUMNS,
            f"min({_POSITION_EXPR}) AS earliest",
            "count(*) AS occurrences",
        )
        repeated_windows = lookup_join(
            windows,
            first_occurrences.where("occurrences > 1"),
            _FINGERPRINT_COLUMNS,
            "inner",
        )
        duplicates = repeated_windows.where(f"{_POSITION_EXPR} != earliest")
        duplicate_spans = materialize_as_table(
            aggregate_by_key(
                duplicates,
                DOC_KEY_COLUMNS,
                "sort_array(collect_set(struct(start, end))) AS later",
            )
        )
    return join_findings(
        docs,
        duplicate_spans,
        lambda findings: bind(_merge_windows(findings["later"]), _remove_spans),
    )


def _build_line_windows(text: Column, width: int) -> Column:
    def index_and_trim(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(WHITE_SPACE)).alias("content")
        )

    def fingerprint_window(window: Column) -> Column:
        hash_columns = (
            xxhash64(lit(name), window["content"]).alias(name)
            for name in _FINGERPRINT_COLUMNS
        )
        start = window[0]["number"]
        end = window[width - 1]["number"] + 1
        return struct(*hash_columns, start.alias("start"), end.alias("end"))

    def build_sliding_windows(lines: Column) -> Column:
        start_lines = F.slice(lines, 1, greatest(size(lines) - width + 1, lit(0)))
        return transform(
            start_lines,
            lambda _, index: bind(F.slice(lines, index + 1, width), fingerprint_window),
        )

    lines = transform(split(text, "\n"), index_and_trim)
    return bind(
        F.filter(lines, lambda line: line["content"] != ""), build_sliding_windows
    )


def _merge_windows(windows: Column) -> Column:
    """Merge sorted windows that are adjacent or overlap. Return an empty array for null input."""

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get(windows, index - 1)["end"] < get(windows, index)["start"], lit(True)
        )

    starts = F.filter(windows, lambda _, index: has_gap_before(index))["start"]
    ends = F.filter(windows, lambda _, index: has_gap_before(index + 1))["end"]
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return coalesce(spans, array())


def _remove_spans(spans: Column) -> Column:
    def build_result(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        retained_lines = flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )
        removed_count = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return struct(
            when(text_or_empty("text") == "", 0)
            .otherwise(size(lines))
            .cast("long")
            .alias("n_lines"),
            removed_count.cast("long").alias("n_removed_lines"),
            spans.alias("removed_lines"),
            array_join(retained_lines, "\n").alias("clean_text"),
        )

    return bind(split("text", "\n"), build_result)
