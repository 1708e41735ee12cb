"""URL allowlist and blocklist matching by host and path, without joining pages to rules."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from crewmap.llm.bloom_cascade import BloomCascade
from crewmap.llm.columns import text_or_empty, unused_column_name, with_struct_fields
from crewmap.llm.workspace import Materializer, workspace
from crewmap.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "STRUCT<length: INT, host_length: INT, rule: STRING, blocks: BOOLEAN>"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    Rules are rows of ``verdict, host, path``. A rule matches its host and all subdomains if its path is a
    prefix of the page's path. Host matching is ASCII case-insensitive. The longest rule takes precedence,
    with ties broken by the longer host. Unmatched pages get the ``default`` verdict.

    A Bloom filter cascade is built over all candidate keys (host suffix plus path prefix) in the pages,
    so rule lookups have no false positives. A second cascade identifies the block rules.
    Pages are never shuffled. Each pass over them uses the cascades for about ``rules_per_pass`` rules,
    at roughly ten bytes per rule. Pages are scanned several times and must not change between scans.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs are never
    truncated, and each row is classified independently. A rule listed as both allow and block is treated
    as block. A null rule path is treated as empty. Rules with no host, an unknown verdict or a non-empty
    path without a leading ``/`` are ignored. Either input may be empty. Output columns overwrite existing
    columns with the same names.
    """
    host = _ascii_lower(regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2)
    parsed = with_struct_fields(pages, struct(host.alias("host"), path.alias("path")))
    best_match_col = unused_column_name(parsed)
    classified = parsed.withColumn(best_match_col, lit(None).cast(_MATCH_TYPE))
    with workspace(pages.sparkSession) as materializer:
        valid_rules = materializer(_prepare_rules(rules))
        num_passes = math.ceil(valid_rules.count() / rules_per_pass)
        for pass_index in range(num_passes):
            rule_bucket = valid_rules.where(
                f"pmod(xxhash64(key), {num_passes}) = {pass_index}"
            )
            match = _best_match(parsed, rule_bucket, materializer)
            classified = (
                materialize(classified) if pass_index else classified
            ).withColumn(best_match_col, greatest(best_match_col, match))
    is_blocked = col(best_match_col)["blocks"]
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    decision = struct(
        col(best_match_col)["rule"].alias("rule"), verdict.alias("verdict")
    )
    return with_struct_fields(classified, decision).drop(best_match_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        "verdict",
        _ascii_lower(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    is_well_formed = col("host").rlike("^[^/]+$") & col("path").rlike(r"^(/|\z)")
    grouped = normalized.where(
        is_well_formed & col("verdict").isin(ALLOW, BLOCK)
    ).groupBy(
        concat("host", "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    return grouped.agg(bool_or(col("verdict") == BLOCK).alias("blocks"))


def _best_match(
    pages: DataFrame, rules: DataFrame, materializer: Materializer
) -> Column:
    """Build an expression that evaluates to a page's best matching rule, or null if none matches."""
    distinct_sizes = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in distinct_sizes
    )

    def build_candidate_keys(label_count: Column) -> Column:
        host_suffix = call_function(
            "substring_index", col("host"), lit("."), -label_count
        )
        return transform(
            path_lengths, lambda length: concat(host_suffix, left("path", length))
        )

    candidate_keys = array_distinct(
        flatten(transform(label_counts, build_candidate_keys))
    )
    rule_filter = BloomCascade.build(
        rules.select("key"),
        pages.select(explode(candidate_keys).alias("key")),
        materializer,
    )
    block_filter = BloomCascade.build(
        rules.where("blocks").select("key"), rules.select("key"), materializer
    )

    def build_match_struct(rule: Column) -> Column:
        host_length = F.length(substring_index(rule, "/", 1))
        return struct(F.length(rule), host_length, rule, block_filter.holds(rule)).cast(
            _MATCH_TYPE
        )

    return array_max(
        transform(
            F.filter(candidate_keys, lambda key: rule_filter.holds(key)),
            build_match_struct,
        )
    )
