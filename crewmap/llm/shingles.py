"""Word shingling and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crewmap.llm.tasks import BATCH_BYTES, map_batches, map_partitions, split_batch
from crewmap.llm.words import TokenizedTexts, differs_from_previous, window_hashes
from crewmap.operators.keyed import lookup_join, aggregate_by_key

_MIN_BITS = 2048
_BITMAP_WORDS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over shingles of ``width`` words. Texts scoring at least ``percent`` are similar."""

    width: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
        words = TokenizedTexts.split(texts, fold_case=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.width)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.width:
                shingle_sets.append(
                    window_hashes(hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                shingle_sets.append(
                    sorted_shingles[differs_from_previous(sorted_shingles)]
                )
        return shingle_sets

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold."""
        intersection_size = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def bitmaps(self, texts: pa.Array) -> list[bytes]:
        """Build a bitmap per text with at least two bits per shingle; each shingle flips one (Sandes et al., 2020)."""
        bitmaps = []
        for shingles in self.sets(texts):
            num_bits = max(2 << len(shingles).bit_length(), _MIN_BITS)
            flip_counts = np.bincount(
                (shingles >> np.uint64(24)).astype(np.int64) % num_bits,
                minlength=num_bits,
            )
            bitmaps.append(np.packbits(flip_counts & 1).tobytes())
        return bitmaps

    def screen(
        self, bitmaps: list[bytes], sizes: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Prefilter ``pairs`` (columns of indices into ``bitmaps`` and ``sizes``) with no false negatives.

        Once the wider bitmap is folded, the Hamming distance is a lower bound on the number of differing shingles.
        """
        pairs = pairs[
            :, 100 * sizes[pairs].min(0) >= self.percent * sizes[pairs].max(0)
        ]
        words = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        min_widths = np.array(list(map(len, words)))[pairs].min(0)
        distances = np.zeros(pairs.shape[1], np.int64)
        for width in np.unique(min_widths):
            pair_indices = np.flatnonzero(min_widths == width)
            folded = np.zeros((len(words), width), np.uint64)
            for i in np.flatnonzero(np.bincount(pairs[:, pair_indices].ravel())):
                folded[i] = np.bitwise_xor.reduce(words[i].reshape(-1, width))
            for chunk in np.array_split(
                pair_indices, 1 + len(pair_indices) * width // _BITMAP_WORDS_PER_CHUNK
            ):
                distances[chunk] = np.bitwise_count(
                    folded[pairs[0, chunk]] ^ folded[pairs[1, chunk]]
                ).sum(1)
        return pairs[
            :,
            distances * (100 + self.percent)
            <= sizes[pairs].sum(0) * (100 - self.percent),
        ]


def filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the node pairs ``a, b`` whose full shingle sets are similar. ``texts`` has columns ``node, text``."""
    schema = pairs.schema.toNullable().toDDL()
    for join_key in "ab":
        pairs = lookup_join(
            pairs,
            texts.select("node", "text").toDF(join_key, f"text_{join_key}"),
            join_key,
            "inner",
        )
    return map_batches(pairs, partial(_filter_similar_batch, similarity), schema)


def find_spanning_edges(
    pairs: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return edges ``a, b`` that form the same connected components as all similar pairs in ``tile, a, b``.

    ``texts`` must include ``node`` and ``component``. Each text is shuffled once per tile, regardless of how many
    pairs it appears in, and pairs whose endpoints are already connected within the tile are skipped.
    """
    endpoints = (
        "stack(2, least(a, b), NULL, greatest(a, b), least(a, b)) AS (node, earlier)"
    )
    nodes = aggregate_by_key(
        pairs.selectExpr("tile", endpoints),
        ["tile", "node"],
        "collect_list(earlier) AS partners",
    )
    nodes = lookup_join(
        nodes, texts.select("node", "component", "text"), "node", "inner"
    )
    sorted_nodes = nodes.repartition("tile").sortWithinPartitions("tile", "node")
    return map_partitions(
        sorted_nodes,
        partial(_find_spanning_edges_in_tiles, similarity),
        "a BIGINT, b BIGINT",
    )


def _find_spanning_edges_in_tiles(
    similarity: ShingleSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_tile, seen, parents = None, {}, {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for nodes in (
        chunk for batch in batches for chunk in split_batch(batch, BATCH_BYTES)
    ):
        columns = (
            nodes[name].tolist() for name in ("tile", "node", "component", "partners")
        )
        edges = []
        for tile, node, component, neighbours, shingles in zip(
            *columns, similarity.sets(nodes["text"])
        ):
            if tile != current_tile:
                current_tile, seen, parents = tile, {}, {}
            seen[node] = component, shingles
            for other, other_shingles in map(seen.get, neighbours):
                if find_root(component) != find_root(other) and similarity.are_alike(
                    shingles, other_shingles
                ):
                    parents[find_root(component)] = find_root(other)
                    edges.append((component, other))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _filter_similar_batch(similarity: ShingleSimilarity, pairs: pa.RecordBatch) -> dict:
    texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]]).dictionary_encode()
    shingle_sets = similarity.sets(texts.dictionary)
    index_pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
    is_similar = pa.array(
        [
            similarity.are_alike(shingle_sets[a], shingle_sets[b])
            for a, b in index_pairs
        ],
        pa.bool_(),
    )
    return {
        name: pairs[name].filter(is_similar)
        for name in pairs.schema.names
        if not name.startswith("text_")
    }
