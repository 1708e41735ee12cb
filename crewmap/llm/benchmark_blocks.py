"""Tokenize and encode benchmark items once, for reuse across all document shards."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewmap.llm.columns import text_or_empty
from crewmap.llm.tasks import locate, map_batches
from crewmap.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, window_hashes
from crewmap.session import scratch_folder

_BIGRAM_HASH_BITS = 22
NUM_BIGRAM_BUCKETS = 1 << _BIGRAM_HASH_BITS

_ARRAY_FIELDS = ("symbols", "bounds", "pairs")
_BLOCKS_SCHEMA = "item_ids ARRAY<STRING>, vocabulary ARRAY<BINARY>, symbols BINARY, bounds BINARY, pairs BINARY"

# Each block takes about 8 MB. A benchmark that exceeds the cache is reloaded for every shard.
_BLOCKS_IN_MEMORY = 16


@dataclass(frozen=True)
class ItemBlock:
    """Encoded items and their ``hash_bigrams`` output. Item ``i`` spans ``symbols[bounds[i]:bounds[i + 1]]``."""

    item_ids: list[str | None]
    vocabulary: pa.LargeBinaryArray
    symbols: np.ndarray
    bounds: np.ndarray
    pairs: np.ndarray

    def windows_with_pairs(
        self, has_bigram: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and item index of each window whose bigrams are all set in ``has_bigram``."""
        cum_misses = np.zeros(len(self.pairs) + 1, np.int32)
        np.cumsum(~has_bigram[self.pairs], out=cum_misses[1:])
        word_counts = np.diff(self.bounds)
        misses_at_end = cum_misses[width - 1 :]
        candidate_starts = np.flatnonzero(
            misses_at_end == cum_misses[: len(misses_at_end)]
        )
        starts = np.union1d(
            candidate_starts,
            self.bounds[:-1][(word_counts > 0) & (word_counts < width)],
        )
        starts = starts[starts < len(self.symbols)]
        item_indices = np.searchsorted(self.bounds, starts, "right") - 1
        lengths = np.minimum(word_counts[item_indices], width)
        ends = starts + lengths
        is_valid = (ends <= self.bounds[item_indices + 1]) & (
            cum_misses[ends - 1] == cum_misses[starts]
        )
        return starts[is_valid], lengths[is_valid], item_indices[is_valid]


def hash_bigrams(words: TokenizedTexts) -> np.ndarray:
    """Hash each word bigram to a bucket index below ``NUM_BIGRAM_BUCKETS``."""
    return (
        window_hashes(words.hashes(), 2) >> np.uint64(64 - _BIGRAM_HASH_BITS)
    ).astype(np.int32)


def write_blocks(benchmark: DataFrame) -> list[str]:
    """Encode ``item_id, text`` rows into the shared scratch folder and return the file paths, one per block."""
    spark = benchmark.sparkSession
    folder = scratch_folder(benchmark.sparkSession)
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    map_batches(items, _encode_items, _BLOCKS_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder)
    return list(
        map(unquote, spark.read.schema(_BLOCKS_SCHEMA).parquet(folder).inputFiles())
    )


@lru_cache(_BLOCKS_IN_MEMORY)
def load_blocks(file: str) -> list[ItemBlock]:
    """Load the block, if any, from a file written by ``write_blocks``."""
    filesystem, path = locate(file)
    with filesystem.open_input_file(path) as source:
        columns = pq.ParquetFile(source).read(use_threads=False).columns
    return [
        ItemBlock(
            item_ids.as_py(),
            vocabulary.values.cast(pa.large_binary()),
            *(np.frombuffer(array.as_py(), "<i4") for array in arrays),
        )
        for item_ids, vocabulary, *arrays in zip(*columns)
    ]


def _encode_items(items: pa.RecordBatch) -> dict:
    words = TokenizedTexts.split(items["text"], NOT_ALPHANUMERIC, fold_case=True)
    arrays = zip(_ARRAY_FIELDS, (words.symbols, words.bounds, hash_bigrams(words)))
    list_columns = {
        "item_ids": [items["item_id"].tolist()],
        "vocabulary": [words.vocabulary.tolist()],
    }
    return list_columns | {
        name: [array.astype("<i4").tobytes()] for name, array in arrays
    }
