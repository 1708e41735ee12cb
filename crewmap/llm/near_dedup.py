"""Near-duplicate document clustering, using an LSH forest for candidate generation.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is compared with its top few neighbours in the forest. This connects most of each cluster,
   at a cost linear in the cluster size.
3. Remaining pairs that could connect two components are compared: those that share a tile of the forest
   and pass the bitmap filter.

Every edge is verified against the full shingle sets. A similar pair is found if, in any tree, it shares
either a region that fits in one tile or a tile of a larger region. The cost therefore stays linear even
for large sets of templated pages that all fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, monotonically_increasing_id

from crewmap.llm.columns import select_key_and_text, unused_column_name, text_key
from crewmap.llm.lsh_forest import LABELS_SCHEMA, Forest
from crewmap.llm.shingles import (
    ShingleSimilarity,
    find_spanning_edges,
    filter_similar_pairs,
)
from crewmap.llm.tasks import map_batches, map_partitions
from crewmap.llm.workspace import Materializer, workspace
from crewmap.operators.components import connected_components
from crewmap.operators.keyed import first_per_key, lookup_join, aggregate_by_key
from crewmap.session import materialize_as_table

_SKETCHES_SCHEMA = (
    f"doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, digest BINARY, {LABELS_SCHEMA}"
)
_BITMAP_SCHEMA = "node BIGINT, component BIGINT, paths ARRAY<INT>, bitmap BINARY"
_INITIAL_CANDIDATES = 2
_SMALL_GRAPH_EDGES = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is tokenized on whitespace and compared after ASCII lowercasing. ``component_id`` is the smallest
    id in a connected component of similar documents, and ``kept`` flags the document with that id.

    Text that is null or has no words has no shingles and forms a singleton group. Long texts are not
    truncated. Duplicate rows get the same result, and rows that share only an id are separate documents.
    Null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    return _compute_groups(docs, similarity, forest).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicate_groups``, with all columns unchanged."""
    retained_keys = (
        _compute_groups(docs, similarity, forest)
        .where("kept")
        .select(_row_key(col("text_key")))
    )
    key_column = unused_column_name(docs)
    keyed_docs = docs.select("*", _row_key(text_key()).alias(key_column))
    temp_column = unused_column_name(keyed_docs)
    row_number = F.row_number().over(Window.partitionBy(key_column).orderBy(key_column))
    deduplicated = (
        keyed_docs.select("*", row_number.alias(temp_column))
        .where(col(temp_column) == 1)
        .drop(temp_column)
    )
    return deduplicated.join(
        retained_keys.toDF(temp_column), col(key_column) == col(temp_column), "semi"
    ).drop(key_column)


def _row_key(text_hash: Column) -> Column:
    """Build a non-null join key from a document's id and text hash."""
    return concat_ws(
        ":", col("doc_id").cast("long").cast("string"), text_hash.cast("string")
    )


def _compute_groups(
    docs: DataFrame, similarity: ShingleSimilarity, forest: Forest
) -> DataFrame:
    keyed_docs = select_key_and_text(docs)
    with workspace(docs.sparkSession) as materialize:
        sketches = map_batches(
            keyed_docs, partial(_sketch_batch, similarity, forest), _SKETCHES_SCHEMA
        )
        # Materialize the generated node ids, as they could change on recomputation.
        sketches = materialize(
            sketches.withColumn("node", monotonically_increasing_id())
        )
        sort_keys = ["doc_id IS NULL", "doc_id", "node"]
        nodes = materialize(
            first_per_key(sketches.where("n_shingles > 0"), "digest", sort_keys)
        )
        leaves = materialize(forest.plant(nodes))
        texts = materialize(_get_candidate_texts(keyed_docs, nodes, leaves))
        components = materialize(
            _find_connected_components(leaves, texts, similarity, forest, materialize)
        )

        with_min_id = lookup_join(
            components,
            aggregate_by_key(components, "component", "min(doc_id) AS lowest"),
            "component",
        )
        candidate_ids = with_min_id.select("digest", "lowest").union(
            nodes.select("digest", "doc_id")
        )
        canonical_ids = aggregate_by_key(
            candidate_ids, "digest", "min(lowest) AS lowest"
        )
        labelled = lookup_join(sketches, canonical_ids, "digest").selectExpr(
            "doc_id",
            "text_key",
            "n_shingles",
            "coalesce(lowest, doc_id) AS component_id",
        )
        return materialize_as_table(
            labelled.selectExpr("*", "doc_id <=> component_id AS kept")
        )


def _sketch_batch(
    similarity: ShingleSimilarity, forest: Forest, batch: pa.RecordBatch
) -> dict:
    shingle_sets = similarity.sets(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "text_key": batch["text_key"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        **forest.labels(shingle_sets),
    }


def _get_candidate_texts(
    keyed_docs: DataFrame, nodes: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return the nodes that share a region with another node, joined to their text."""
    join_key = _row_key(col("text_key")).alias("key")
    candidates = nodes.join(leaves.where("busiest").select("node"), "node")
    # A sort-merge join co-locates duplicate rows, so distinct() does not shuffle the texts again.
    candidates = candidates.select(join_key, "node", "digest", "doc_id", "paths").hint(
        "merge"
    )
    return (
        keyed_docs.select(join_key, "text")
        .join(candidates, "key")
        .distinct()
        .drop("key")
    )


def _find_connected_components(
    leaves: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    forest: Forest,
    materialize: Materializer,
) -> DataFrame:
    """Return ``digest``, ``doc_id`` and ``component`` for each node that shares a region with another."""
    initial_edges = filter_similar_pairs(
        _select_top_pairs(forest.neighbours(leaves, similarity.percent)),
        texts,
        similarity,
    )
    components = connected_components(initial_edges, _finish_small_graph, repeats=False)
    labelled = materialize(
        _relabel_components(texts.withColumn("component", col("node")), components)
    )

    nodes = materialize(
        map_batches(labelled, partial(_with_bitmap, similarity), _BITMAP_SCHEMA)
    )
    # These edges connect whole components, so the graph is already contracted.
    edges = materialize(
        find_spanning_edges(
            forest.tile_pairs(leaves, nodes, similarity), labelled, similarity
        )
    )
    if (components := _finish_small_graph(edges)) is None:
        components = connected_components(edges, _finish_small_graph)
    return _relabel_components(
        labelled.select("digest", "doc_id", "component"), components
    )


def _with_bitmap(similarity: ShingleSimilarity, batch: pa.RecordBatch) -> dict:
    passthrough_columns = {name: batch[name] for name in ("node", "component", "paths")}
    return {**passthrough_columns, "bitmap": similarity.bitmaps(batch["text"])}


def _select_top_pairs(neighbours: DataFrame) -> DataFrame:
    """Return distinct pairs that are a top candidate for either node, by total prefix length or ``pull``."""
    bidirectional_expr = "stack(2, a, b, pull_b, b, a, pull_a) AS (node, partner, pull)"
    directed_pairs = neighbours.selectExpr(bidirectional_expr, "prefix").repartition(
        "node"
    )
    rank_exprs = ", ".join(
        f"row_number() OVER (PARTITION BY node ORDER BY {score_column} DESC, xxhash64(node, partner))"
        for score_column in ("prefix", "pull")
    )
    ranked = aggregate_by_key(
        directed_pairs, ["node", "partner", "pull"], "sum(prefix) AS prefix"
    ).selectExpr(
        "least(node, partner) AS a",
        "greatest(node, partner) AS b",
        f"least({rank_exprs}) AS rank",
    )
    return ranked.where(f"rank <= {_INITIAL_CANDIDATES}").select("a", "b").distinct()


def _relabel_components(labels: DataFrame, components: DataFrame) -> DataFrame:
    """Update ``component`` from an old-to-new id mapping, leaving unmatched rows unchanged."""
    joined = lookup_join(labels, components.toDF("component", "merged"), "component")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _finish_small_graph(edges: DataFrame) -> DataFrame | None:
    """Compute connected components in one task, or return None if the graph is empty or too large.

    Once contraction leaves at most 16 MB of edges, this avoids a dozen nearly empty distributed passes.
    """
    if not 0 < edges.count() <= _SMALL_GRAPH_EDGES:
        return None
    return map_partitions(
        edges.coalesce(1), _hook_and_compress, "node BIGINT, component BIGINT"
    )


def _hook_and_compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges[name].to_numpy() for name in "ab"], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(0), endpoint_roots.min(0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
