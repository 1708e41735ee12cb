"""Exact substring deduplication across documents using relative Lempel-Ziv (RLZ) factorization.

Each document is split into overlapping reference blocks, so every window is fully contained in one block.
A document is factorized against the blocks of all earlier documents, and long factors are duplicates.
Very few of these blocks can yield a long factor, so an index selects the candidate blocks for each
document. The result is the same as comparing against every block:

- A window's *anchor* is its minimizer, the minimum hash of its n-grams, so equal windows have equal anchors.
  Adjacent windows usually share an anchor, so the index stores one row per run of windows.
- For an anchor with only a few runs, a self-join pairs each run with the blocks of the earlier runs.
- That join would be quadratic for a passage shared by many documents. For these frequent anchors, each
  window is paired only with the first block that contains its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from crewmap.llm.columns import (
    DOC_KEY_COLUMNS,
    select_key_and_text,
    text_or_empty,
    join_findings,
)
from crewmap.llm.relative_lz import ReferenceIndex
from crewmap.llm.tasks import list_lengths, map_batches, apply_batch_udf
from crewmap.llm.words import (
    SPANS_TYPE,
    TokenizedTexts,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from crewmap.llm.workspace import Materializer, workspace
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.session import materialize_as_table

_RUNS_SCHEMA = "anchor BIGINT, doc_id BIGINT, text_key BIGINT, start INT, windows INT"
_BLOCKS_SCHEMA = "source_id BIGINT, source_key BIGINT, block INT, content STRING"
_RESULT_SCHEMA = (
    f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, clean_text STRING"
)
_BLOCK_KEY = ["source_id", "source_key", "block"]


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_words: int = 128, few_runs: int = 4
) -> DataFrame:
    """Remove every sequence of ``width`` consecutive words that also occurs in a document with a smaller id.

    Words are split on whitespace and compared exactly, and windows are matched against the original input.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (in code points) and ``clean_text`` (the text without
    those spans). ``block_words`` and ``few_runs`` only tune the index and never affect the result.

    Null text stays null and, like empty text, has no words. Long texts are not truncated; their block count
    is proportional to their length. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. Rows with a null id are excluded from matching and keep their full text.
    Empty input yields empty output. Output columns overwrite existing columns with the same names.
    """
    if width < 2:
        raise ValueError("A passage has at least two words.")
    texts = select_key_and_text(docs).where("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as materializer:
        candidates = materializer(
            _find_candidate_spans(texts, width, block_words, few_runs, materializer)
        )
        references = materialize_as_table(
            _attach_reference_blocks(texts, candidates, width, block_words)
        )

    def deduplicate(findings: Column) -> Column:
        inputs = text_or_empty("text").alias("text"), findings["references"].alias(
            "references"
        )
        return apply_batch_udf(
            docs.sparkSession,
            partial(_deduplicate_batch, width),
            _RESULT_SCHEMA,
            *inputs,
        )

    return join_findings(docs, references, deduplicate).withColumn(
        "clean_text", coalesce("clean_text", "text")
    )


def _find_candidate_spans(
    texts: DataFrame,
    width: int,
    block_words: int,
    few_runs: int,
    materializer: Materializer,
) -> DataFrame:
    """Return candidate (document, reference block) pairs with the ``start`` to ``end`` span to factorize."""
    runs = materializer(
        map_batches(
            texts, partial(_compute_anchor_runs, width, block_words), _RUNS_SCHEMA
        )
    )
    anchor_aggs = (
        f"count(*) > {few_runs} AS common",
        "min(doc_id) < max(doc_id) AS shared",
    )
    shared_anchors = (
        aggregate_by_key(runs, "anchor", *anchor_aggs).where("shared").drop("shared")
    )
    runs = materializer(lookup_join(runs, shared_anchors, "anchor", "inner"))
    block_expr = f"int(start DIV {block_words})"

    rare_runs = runs.where("NOT common").drop("common")
    source_blocks = rare_runs.selectExpr(
        "anchor",
        "doc_id AS source_id",
        "text_key AS source_key",
        f"{block_expr} AS block",
    )

    common_runs = aggregate_by_key(
        runs.where("common"),
        DOC_KEY_COLUMNS,
        "collect_set(struct(start, windows)) AS runs",
    )
    common_runs = lookup_join(texts, common_runs, DOC_KEY_COLUMNS, "inner")
    windows = materializer(
        map_batches(common_runs, partial(_explode_windows, width), _RUNS_SCHEMA)
    )
    first_source_blocks = aggregate_by_key(
        windows,
        "anchor",
        "min(doc_id) AS source_id",
        "min_by(text_key, doc_id) AS source_key",
        f"min_by({block_expr}, doc_id) AS block",
    )

    candidates = rare_runs.join(source_blocks, "anchor").unionByName(
        lookup_join(windows, first_source_blocks, "anchor", "inner")
    )
    span_aggs = "min(start) AS start", f"max(start + windows + {width - 1}) AS end"
    return aggregate_by_key(
        candidates.where("source_id < doc_id"),
        [*DOC_KEY_COLUMNS, *_BLOCK_KEY],
        *span_aggs,
    )


def _attach_reference_blocks(
    texts: DataFrame, candidates: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Extract each candidate block once and collect the ``references`` for each document."""
    required_blocks = aggregate_by_key(
        candidates, ["source_id", "source_key"], "collect_set(block) AS blocks"
    )
    sources = lookup_join(
        texts,
        required_blocks.toDF(*DOC_KEY_COLUMNS, "blocks"),
        DOC_KEY_COLUMNS,
        "inner",
    )
    blocks = map_batches(
        sources, partial(_extract_blocks, width, block_words), _BLOCKS_SCHEMA
    )
    candidates_with_content = lookup_join(
        candidates, blocks.distinct(), _BLOCK_KEY, "inner"
    )
    references_expr = "sort_array(collect_list(struct(start, end, content)))"
    return aggregate_by_key(
        candidates_with_content, DOC_KEY_COLUMNS, f"{references_expr} AS references"
    )


def _compute_anchor_runs(width: int, block_words: int, batch: pa.RecordBatch) -> dict:
    """Return the runs of consecutive windows that share an anchor and a block."""
    words = TokenizedTexts.split(batch["text"])
    covered_width = max(width // 3, 1)
    min_hashes = window_hashes(words.hashes(), covered_width)
    step = 1
    while covered_width < width:
        step = min(step, width - covered_width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_width = covered_width + step
        step = 2 * step
    starts = words.window_starts(width)
    relative_starts = starts - np.repeat(
        words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
    )
    run_starts = np.flatnonzero(
        differs_from_previous(min_hashes[starts]) | (relative_starts % block_words == 0)
    )
    return _build_run_columns(
        batch,
        words,
        min_hashes,
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _explode_windows(width: int, batch: pa.RecordBatch) -> dict:
    """Explode runs into single-window runs, using each window's fingerprint as its anchor."""
    words = TokenizedTexts.split(batch["text"])
    runs = batch["runs"].flatten()
    run_starts = (
        np.repeat(words.bounds[:-1], list_lengths(batch["runs"]))
        + runs.field("start").to_numpy()
    )
    starts = concat_ranges(run_starts, runs.field("windows").to_numpy())
    return _build_run_columns(
        batch, words, window_hashes(words.hashes(), width), starts, np.ones_like(starts)
    )


def _build_run_columns(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    anchors: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    row_indices = words.text_of(starts)
    return {
        "anchor": anchors[starts].view(np.int64),
        "doc_id": batch["doc_id"].take(row_indices),
        "text_key": batch["text_key"].take(row_indices),
        "start": starts - words.bounds[row_indices],
        "windows": window_counts,
    }


def _extract_blocks(width: int, block_words: int, batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts.split(batch["text"])
    blocks = batch["blocks"].flatten()
    row_indices = np.repeat(np.arange(len(batch)), list_lengths(batch["blocks"]))
    first_words = words.bounds[row_indices] + blocks.to_numpy() * block_words
    last_words = (
        np.minimum(first_words + block_words + width - 1, words.bounds[row_indices + 1])
        - 1
    )
    text_bytes = b"".join(words.texts.tolist())
    return {
        "source_id": batch["doc_id"].take(row_indices),
        "source_key": batch["text_key"].take(row_indices),
        "block": blocks,
        "content": [
            text_bytes[start:end]
            for start, end in zip(words.starts[first_words], words.ends[last_words])
        ],
    }


def _deduplicate_batch(width: int, batch: pa.RecordBatch) -> dict:
    """Factorize each document's candidate spans against its reference blocks and remove the duplicates."""
    num_docs = len(batch)
    references = batch["references"].flatten()
    # Tokenize documents and blocks together so identical words map to the same symbol.
    words = TokenizedTexts.split(
        pa.concat_arrays([batch["text"], references.field("content")])
    )
    spans = list(
        zip(references.field("start").tolist(), references.field("end").tolist())
    )
    ref_offsets = lengths_to_offsets(list_lengths(batch["references"]))
    is_duplicate = np.zeros(len(words.symbols), bool)
    for row_index in np.flatnonzero(np.diff(ref_offsets)):
        ref_start, ref_end = ref_offsets[row_index : row_index + 2]
        reference = ReferenceIndex(
            words.symbols, words.bounds[num_docs + ref_start : num_docs + ref_end + 1]
        )
        for span in _merge_overlapping_spans(
            spans[ref_start:ref_end], words.bounds[row_index]
        ):
            for start, stop in reference.duplicate_spans(words.symbols[span], width):
                is_duplicate[span][start:stop] = True
    removal = words.remove(is_duplicate)
    return {
        "n_words": words.counts[:num_docs],
        "n_removed": removal.counts[:num_docs],
        "removed_spans": removal.spans[:num_docs],
        "clean_text": removal.remainders[:num_docs],
    }


def _merge_overlapping_spans(
    spans: list[tuple[int, int]], offset: int
) -> Iterator[slice]:
    """Merge overlapping spans into slices shifted by ``offset``. The spans must be sorted."""
    merged_start, merged_end = spans[0]
    for start, end in spans:
        if start >= merged_end:
            yield slice(offset + merged_start, offset + merged_end)
            merged_start = start
        merged_end = max(merged_end, end)
    yield slice(offset + merged_start, offset + merged_end)
