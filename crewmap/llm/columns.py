"""Helpers for adding result columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

DOC_KEY_COLUMNS = ["doc_id", "text_key"]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` uses it or how the plan is optimized."""
    return transform(array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same names."""
    temp_name = unused_column_name(df)
    df = df.select("*", struct_col.alias(temp_name))
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def text_key() -> Column:
    """Return a non-null hash that distinguishes rows with the same ``doc_id`` but different text."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty("text"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key columns and the text, replacing null text with the empty string."""
    return docs.select(
        col("doc_id").cast("long"), text_key(), text_or_empty("text")
    ).toDF(*DOC_KEY_COLUMNS, "text")


def join_findings(
    docs: DataFrame, findings: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join findings and add the fields ``derive_fields`` computes from each match (null if unmatched).

    ``findings`` must include ``DOC_KEY_COLUMNS`` and have at most one row per document.
    """
    temp_name = unused_column_name(docs)
    finding = col(temp_name)
    join_condition = (col("doc_id") == finding["doc_id"]) & (
        text_key() == finding["text_key"]
    )
    # Findings grow with the corpus, so use a sort-merge join to get the same plan at any corpus size.
    joined = docs.join(
        findings.select(struct("*").alias(temp_name)).hint("merge"),
        join_condition,
        "left",
    )
    return with_struct_fields(joined, derive_fields(finding)).drop(temp_name)
