"""Detect benchmark contamination in training documents, using one FM-index per document shard."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from crewmap.llm.benchmark_blocks import (
    NUM_BIGRAM_BUCKETS,
    ItemBlock,
    load_blocks,
    hash_bigrams,
    write_blocks,
)
from crewmap.llm.columns import text_or_empty, with_struct_fields
from crewmap.llm.fm_index import FMIndex
from crewmap.llm.tasks import BATCH_BYTES, apply_batch_udf
from crewmap.llm.words import (
    NOT_ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedTexts,
    concat_ranges,
)

_RESULT_SCHEMA = (
    "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, contaminated BOOLEAN,"
    f" hit_spans {SPANS_TYPE}, clean_text STRING"
)

# Reserved symbols precede the word symbols. The index uses 0 as its end-of-text sentinel.
_BETWEEN_DOCUMENTS = 1
_UNKNOWN_WORD = 2
_FIRST_WORD = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Search each document for every ``width``-word window in the benchmark's ``item_id, text`` rows.

    A shorter item forms a single window. Words are compared with A-Z lowercased, and non-alphanumeric
    ASCII characters act only as separators. Every word inside a matching window counts as a hit.

    Adds ``n_words``, ``n_hit``, the sorted matching ``item_ids``, ``contaminated`` (at least ``percent`` percent
    of the words are hits), the merged ``hit_spans`` in code points, and ``clean_text`` with those spans removed.

    Documents are not shuffled. Each task indexes about ``shard_bytes`` of whole documents at a time. The
    benchmark is tokenized and encoded once, into blocks in the shared folder. Each shard prefilters with one
    table lookup per benchmark word and searches only for windows whose bigrams may all occur in the shard.

    Null or empty text, in a document or an item, has no words and is left unchanged. A long text enlarges
    its shard. Document rows are evaluated independently, regardless of ID. Rows that share an ``item_id``
    form one item; an item with a null ID produces hits but is omitted from ``item_ids``. Either DataFrame may
    be empty. Result columns replace existing columns of the same names.
    """
    annotated = with_struct_fields(
        docs, _contamination_expr(docs, benchmark, width, percent, shard_bytes)
    )
    return annotated.withColumn("clean_text", coalesce("clean_text", "text"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, percent: int = 5
) -> DataFrame:
    """Drop documents that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    return docs.where(
        ~_contamination_expr(docs, benchmark, width, percent, BATCH_BYTES)[
            "contaminated"
        ]
    )


def _contamination_expr(
    docs: DataFrame, benchmark: DataFrame, width: int, percent: int, shard_bytes: int
) -> Column:
    search = partial(_search_shard, write_blocks(benchmark), width, percent)
    return apply_batch_udf(
        docs.sparkSession,
        search,
        _RESULT_SCHEMA,
        text_or_empty("text").alias("text"),
        size=shard_bytes,
    )


def _search_shard(
    block_files: list[str], width: int, percent: int, batch: pa.RecordBatch
) -> dict:
    shard = _Shard(batch["text"])
    for block in chain.from_iterable(map(load_blocks, block_files)):
        shard.mark(block, width)
    removal = shard.words.remove(shard.is_hit)
    return {
        "n_words": shard.words.counts,
        "n_hit": removal.counts,
        "item_ids": [sorted(matched_ids - {None}) for matched_ids in shard.item_ids],
        "contaminated": (removal.counts > 0)
        & (100 * removal.counts >= percent * shard.words.counts),
        "hit_spans": removal.spans,
        "clean_text": removal.remainders,
    }


class _Shard:
    """A batch of documents with its FM-index and accumulated matches."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts.split(
            texts, NOT_ALPHANUMERIC, fold_case=True
        )
        delimited_symbols = np.insert(
            words.symbols + _FIRST_WORD, words.bounds[1:], _BETWEEN_DOCUMENTS
        )
        self._index = FMIndex(delimited_symbols, len(words.vocabulary) + _FIRST_WORD)
        self._separators = words.bounds[1:] + np.arange(len(texts))
        self._has_pair = np.zeros(NUM_BIGRAM_BUCKETS, bool)
        self._has_pair[hash_bigrams(words)] = True
        self.is_hit = np.zeros(len(words.symbols), bool)
        self.item_ids = [set() for _ in range(len(texts))]

    def mark(self, block: ItemBlock, width: int) -> None:
        """Mark the words matched by the block's windows and record the matching item IDs per document."""
        matches = self._matches(block, width)
        # Distinct windows of equal length match disjoint index rows, so each pass is bounded by the shard's word count.
        for length in {length for _, _, length in matches}:
            same_length = [match for match in matches if match[2] == length]
            start_rows, end_rows, _ = np.array(same_length).T
            positions = self._index.locate(
                concat_ranges(start_rows, end_rows - start_rows)
            )
            doc_indices = np.searchsorted(self._separators, positions)
            for offset in range(length):
                self.is_hit[positions - doc_indices + offset] = True
            match_indices = np.repeat(
                np.arange(len(same_length)), end_rows - start_rows
            )
            for doc_index, match in set(
                zip(doc_indices.tolist(), match_indices.tolist())
            ):
                self.item_ids[doc_index] |= matches[same_length[match]]

    def _matches(self, block: ItemBlock, width: int) -> dict[tuple[int, int, int], set]:
        """Return the item IDs of each distinct matching window, keyed by (start row, end row, length)."""
        starts, lengths, item_indices = block.windows_with_pairs(self._has_pair, width)
        if not len(starts):
            return {}
        vocab_indices = pc.index_in(block.vocabulary, self.words.vocabulary)
        symbols = pc.fill_null(
            pc.add(vocab_indices, _FIRST_WORD), _UNKNOWN_WORD
        ).to_numpy()[block.symbols]
        start_rows, end_rows = self._index.search(symbols, starts, lengths)

        matches = {}
        for *match, item_index in np.stack(
            [start_rows, end_rows, lengths, item_indices], 1
        )[start_rows < end_rows].tolist():
            matches.setdefault(tuple(match), set()).add(block.item_ids[item_index])
        return matches
