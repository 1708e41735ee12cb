"""An LSH forest (Bawa, Condie and Ganesan, 2005) of MinHash signatures, represented as sorted leaves."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from crewmap.llm.shingles import ShingleSimilarity
from crewmap.llm.tasks import arrow_schema, map_partitions
from crewmap.llm.words import differs_from_previous
from crewmap.operators.keyed import lookup_join, aggregate_by_key

LABELS_SCHEMA = "regions ARRAY<BIGINT>, paths ARRAY<INT>"

_NEIGHBOURS_SCHEMA = "a BIGINT, b BIGINT, prefix INT, pull_a BIGINT, pull_b BIGINT"
_TILED_PAIRS_SCHEMA = "tile BIGINT, a BIGINT, b BIGINT"
_PATH_DEPTH = 4
_PATHS_PER_DESCENT = 6
_TILES_PER_UNSPLIT_REGION = 8
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Forest:
    """An LSH forest that labels each set with a sequence of MinHash values in each of ``trees`` trees.

    The first ``root_depth`` values identify the set's *region* (LSH bucket). The next four, reduced to one
    byte each, form its *path* within the region. Sets with Jaccard similarity s share a region in at least
    one tree with probability ``1 - (1 - s**root_depth)**trees``; the default false negative rate is five
    per million at s = 0.75. A branch with more than ``capacity`` sets is flagged as ``crowded``.

    A region of up to ``tile_size`` sets forms one *tile* (a block for pairwise comparison). In larger
    regions, labels are extended with the paths of the following trees, and the sorted leaves are split
    into tiles at branch boundaries, at whatever depth is needed.
    """

    trees: int = 32
    root_depth: int = 4
    capacity: int = 8
    seed: int = 0
    tile_size: int = 512

    def labels(self, shingle_sets: list[np.ndarray]) -> dict[str, pa.Array]:
        """Compute the ``LABELS_SCHEMA`` columns for sets of uniformly distributed 64-bit hashes."""
        depth = self.root_depth + _PATH_DEPTH
        multipliers = np.random.PCG64(self.seed).random_raw(
            (2, self.trees * depth)
        ) | np.uint64(1)
        permutations = multipliers[0].astype(np.uint32)
        mixers = multipliers[1].reshape(self.trees, depth)
        signatures = np.full(
            (len(shingle_sets), len(permutations)), 2**32 - 1, np.uint32
        )
        for signature, hashes in zip(signatures, shingle_sets):
            odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32)[
                :, None
            ] | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (
                        odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * permutations
                    ).min(0),
                    out=signature,
                )
        mixed_hashes = signatures.reshape(-1, self.trees, depth) * mixers
        regions = mixed_hashes[:, :, : self.root_depth].sum(2).view(np.int64)
        paths = (
            (mixed_hashes[:, :, self.root_depth :] >> np.uint64(56))
            .astype(np.uint8)
            .view(">i4")
        )
        offsets = np.arange(len(shingle_sets) + 1) * self.trees
        return {
            "regions": pa.ListArray.from_arrays(offsets, regions.ravel()),
            "paths": pa.ListArray.from_arrays(offsets, paths.ravel().astype(np.int32)),
        }

    def plant(self, nodes: DataFrame) -> DataFrame:
        """Build the leaves from ``node``, ``n_shingles`` and the labels, excluding singleton regions.

        ``pull`` is the total size of a node's shared regions across all trees. Among variants of a text, it
        is highest for those closest to the original. ``busiest`` flags one leaf per node, the one in its
        largest region.
        """
        label_expr = f"inline(arrays_zip(regions, paths, sequence(1, {self.trees}))) AS (region, path, tree)"
        leaves = nodes.selectExpr("node", "n_shingles AS size", label_expr)
        region_sizes = aggregate_by_key(
            nodes.selectExpr("explode(regions) AS region"),
            "region",
            "count(*) AS company",
        )
        return lookup_join(
            leaves, region_sizes.where("company > 1"), "region", "inner"
        ).selectExpr(
            *leaves.columns,
            "company",
            f"company > {self.capacity} AS crowded",
            "row_number() OVER (PARTITION BY node ORDER BY company DESC, region) = 1 AS busiest",
            "sum(company) OVER (PARTITION BY node) AS pull",
        )

    def neighbours(self, leaves: DataFrame, threshold_percent: int) -> DataFrame:
        """Return candidate pairs ``a, b``, once per tree, with the length of their common ``prefix``.

        Each leaf is paired with the other leaves of its shallowest branch that fits within ``capacity``,
        and with the adjacent leaves in sort order, which share the longest prefix with it. Pairs whose
        set sizes differ too much to reach a similarity of ``threshold_percent`` are filtered out.

        A region over capacity may span many partitions, and only a subset of its pairs is returned.
        """
        salt = xxhash64("region", "node")
        split_keys = (when(col("crowded"), key) for key in (col("path"), salt))
        partitioned = leaves.drop("busiest", "tree", "company").repartitionByRange(
            "region", *split_keys
        )
        sorted_leaves = partitioned.sortWithinPartitions("region", "path", salt)
        return map_partitions(
            sorted_leaves,
            partial(self._scan, threshold_percent, arrow_schema(_NEIGHBOURS_SCHEMA)),
            _NEIGHBOURS_SCHEMA,
        )

    def tile_pairs(
        self, leaves: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity
    ) -> DataFrame:
        """Return the distinct candidate pairs ``a, b, tile`` that could connect two components.

        ``nodes`` must have ``paths``, ``component`` and ``bitmap`` columns. Each leaf is compared only with
        other components' leaves in the same tile, so the cost is linear in the number of leaves.
        """
        extended_path_expr = f"slice(concat(paths, paths), tree, {min(_PATHS_PER_DESCENT, self.trees)}) AS path"
        columns = (
            "region",
            "company",
            "node",
            "size",
            "component",
            "bitmap",
            "xxhash64(region, node) AS tile",
        )
        enriched_leaves = lookup_join(leaves, nodes, "node", "inner").selectExpr(
            *columns, extended_path_expr
        )
        is_large = col("company") > _TILES_PER_UNSPLIT_REGION * self.tile_size
        split_keys = (when(is_large, col(key)) for key in ("path", "tile"))
        partitioned = enriched_leaves.repartitionByRange("region", *split_keys)
        screen_partition = partial(
            self._screen, similarity, arrow_schema(_TILED_PAIRS_SCHEMA)
        )
        pairs = map_partitions(
            partitioned.sortWithinPartitions("region", "path", "tile"),
            screen_partition,
            _TILED_PAIRS_SCHEMA,
        )
        return aggregate_by_key(pairs, ["a", "b"], "min(tile) AS tile")

    def _screen(
        self, similarity: ShingleSimilarity, schema: pa.Schema, batches: Iterator
    ) -> Iterator:
        for tile in self._tiles(batches):
            node, size, component = (
                tile[name].to_numpy() for name in ("node", "size", "component")
            )
            pairs = np.array(np.nonzero(component[:, None] < component))
            if (
                pairs.size
                and (
                    pairs := similarity.screen(tile["bitmap"].tolist(), size, pairs)
                ).size
            ):
                a, b = np.sort(node[pairs], 0)
                yield pa.record_batch(
                    [pa.repeat(tile["tile"][0], len(a)), a, b], schema=schema
                )

    def _tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each region as a tile, splitting large ones where adjacent leaves share the shortest prefix."""
        pending = []
        for batch in batches:
            leaves = _filter_mixed_regions(pa.concat_batches([*pending, batch]))
            while len(leaves) > self.tile_size:
                yield leaves[: (split_index := self._first_cut(leaves))]
                leaves = leaves[split_index:]
            pending = [leaves]
        for leaves in pending:
            while len(leaves):
                yield leaves[: (split_index := self._first_cut(leaves))]
                leaves = leaves[split_index:]

    def _first_cut(self, leaves: pa.RecordBatch) -> int:
        head = leaves[: self.tile_size + 1]
        regions = head["region"].to_numpy()
        if (region_size := np.count_nonzero(regions == regions[0])) <= self.tile_size:
            return region_size
        midpoint = self.tile_size // 2
        labels = (
            head["path"]
            .flatten()
            .to_numpy()
            .astype(">i4")
            .view(np.uint8)
            .reshape(len(head), -1)[midpoint:]
        )
        prefix_lengths = np.logical_and.accumulate(labels[1:] == labels[:-1], 1).sum(1)
        return self.tile_size - int(prefix_lengths[::-1].argmin())

    def _scan(
        self, threshold_percent: int, schema: pa.Schema, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        previous_tail = []
        for batch in batches:
            leaves = pa.concat_batches([*previous_tail, batch])
            node, size, centrality = (
                leaves[name].to_numpy() for name in ("node", "size", "pull")
            )
            for a, b, prefix_lengths in self._pairs(
                leaves["region"].to_numpy(), leaves["path"].to_numpy()
            ):
                is_candidate = 100 * np.minimum(
                    size[a], size[b]
                ) >= threshold_percent * np.maximum(size[a], size[b])
                is_candidate &= b >= len(leaves) - len(batch)
                a, b = a[is_candidate], b[is_candidate]
                columns = [
                    node[a],
                    node[b],
                    prefix_lengths[is_candidate],
                    centrality[a],
                    centrality[b],
                ]
                yield pa.record_batch(columns, schema=schema)
            previous_tail = [leaves[-self.capacity :]]

    def _pairs(
        self, regions: np.ndarray, paths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices and common prefix lengths of paired leaves for each distance in sort order."""
        is_branch_start = differs_from_previous(regions)
        branches = []
        for depth in range(_PATH_DEPTH + 1):
            if depth:
                is_branch_start |= differs_from_previous(
                    paths >> 8 * (_PATH_DEPTH - depth)
                )
            branches.append(np.cumsum(is_branch_start))
        over_capacity_levels = sum(
            np.bincount(branch)[branch] > self.capacity for branch in branches
        )
        for distance in range(1, max(self.capacity, 2)):
            shared_levels = sum(
                branch[distance:] == branch[:-distance] for branch in branches
            )
            left_indices = np.flatnonzero(
                shared_levels > (over_capacity_levels[distance:] if distance > 1 else 0)
            )
            yield left_indices, left_indices + distance, shared_levels[
                left_indices
            ] + self.root_depth - 1


def _filter_mixed_regions(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Keep regions with multiple components, plus the last region, which may continue in the next batch."""
    starts = np.flatnonzero(differs_from_previous(leaves["region"].to_numpy()))
    component = leaves["component"].to_numpy()
    is_mixed = np.minimum.reduceat(component, starts) < np.maximum.reduceat(
        component, starts
    )
    is_mixed[-1:] = True
    return leaves.filter(np.repeat(is_mixed, np.diff(starts, append=len(leaves))))
