"""Exact k-means on integer vectors stored as dictionary-encoded subvectors.

Vectors are encoded once, shard by shard, into a table in the shared folder. A global dictionary would grow
with the corpus and require a join in every pass; a per-shard dictionary is bounded and stored with its
codes. Each pass therefore shuffles only one matrix of sums per task, regardless of cluster skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat_ws, lit, sha2, size, when

from crewmap.llm.columns import with_struct_fields
from crewmap.llm.model_files import load_arrays, save_arrays
from crewmap.llm.subvectors import BLOCKS_TYPE, MAX_ROWS, Shard
from crewmap.llm.tasks import arrow_schema, map_partitions, apply_batch_udf
from crewmap.llm.vectors import as_matrix, matrix_sum
from crewmap.llm.workspace import session_settings, workspace
from crewmap.operators.keyed import aggregate_by_key
from crewmap.session import materialize_as_table

# Caps the centroid matrix at 128 MB, which bounds the data collected to the driver and sent to tasks.
MAX_CENTROID_ENTRIES = 1 << 24

_SHARDS_SCHEMA = f"ids ARRAY<BIGINT>, blocks {BLOCKS_TYPE}"
_ASSIGNMENTS_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"
_ENTRIES_PER_SHARD = 1 << 21
_CENTROID_BATCH_SIZE = 64

# Each shard is one row of several megabytes, so Parquet must not buffer hundreds of rows at a time.
_WRITE_ROW_BY_ROW = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_READ_ROW_BY_ROW = {"spark.sql.parquet.columnarReaderBatchSize": "1"}


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``centroids`` as matrix rows, and each vector's ``vec_id, cluster, distance`` (squared)."""

    centroids: np.ndarray
    assignments: DataFrame

    def inertias(self) -> list[int]:
        """Return the exact sum of squared distances for each cluster."""
        # Collects only one row per cluster.
        sums = dict(
            aggregate_by_key(
                self.assignments, "cluster", "sum(CAST(distance AS DECIMAL(28)))"
            ).collect()
        )
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]

    def save_centroids(self, location: str) -> None:
        """Save the centroids for assigning new vectors later. The folder must not already contain centroids."""
        save_arrays(
            self.assignments.sparkSession,
            location,
            "centroids",
            centroids=self.centroids,
        )


def load_centroids(spark: SparkSession, location: str) -> np.ndarray:
    """Load centroids saved by ``Clustering.save_centroids``."""
    return load_arrays(spark, location, "centroids")["centroids"]


def cluster_vectors(
    df: DataFrame,
    width: int,
    clusters: int,
    iterations: int,
    seed: int = 0,
    block_width: int = 2,
    vector_col: str = "embedding",
    start: np.ndarray | None = None,
) -> Clustering:
    """Run k-means on rows with an integer ``vec_id`` and a vector of ``width`` integers in ``vector_col``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    non-empty cluster's centroid to its mean, rounded down. A final pass reassigns the vectors. Only integer
    arithmetic is used, so the result is independent of both partitioning and ``block_width``.

    To warm-start from earlier centroids, on the same or additional vectors, pass them as ``start``. This
    overrides ``clusters`` and ``seed`` and preserves cluster indices.

    Vectors are dropped if they are null, contain a null, have the wrong length, or have a norm of 2**30 or more
    (their distances could overflow 64 bits). Duplicate rows each count. A null ID is hashed as '', and rows with
    the same ID are ordered by vector. With fewer vectors than ``clusters``, each vector seeds one cluster. Empty
    input produces no centroids or assignments. Other columns are ignored.
    """
    spark = df.sparkSession
    vectors = df.select(
        col("vec_id").cast("long"), col(vector_col).cast("array<long>").alias("vector")
    )
    vectors = vectors.where(_is_valid_vector(col("vector"), width))
    centroids = (
        _sample_initial_centroids(vectors, width, clusters, seed)
        if start is None
        else _validate_centroids(start, width)
    )

    with workspace(spark) as materialize:
        shard_rows = min(max(_ENTRIES_PER_SHARD // width, 1), MAX_ROWS)
        encode = partial(
            _encode_shards, shard_rows, width, block_width, arrow_schema(_SHARDS_SCHEMA)
        )
        with session_settings(spark, _WRITE_ROW_BY_ROW):
            shards = materialize(map_partitions(vectors, encode, _SHARDS_SCHEMA))
        with session_settings(spark, _READ_ROW_BY_ROW):
            for _ in range(iterations):
                if np.array_equal(
                    new_centroids := _update_centroids(shards, centroids), centroids
                ):
                    break
                centroids = new_centroids
            assign = partial(
                _assign_shards, centroids, arrow_schema(_ASSIGNMENTS_SCHEMA)
            )
            return Clustering(
                centroids,
                materialize_as_table(
                    map_partitions(shards, assign, _ASSIGNMENTS_SCHEMA)
                ),
            )


def assign_clusters(
    df: DataFrame,
    centroids: np.ndarray,
    block_width: int = 2,
    vector_col: str = "embedding",
) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and its squared ``distance``, without a shuffle.

    Ties go to the lowest index. Both columns are null if ``cluster_vectors`` would drop the vector or there are
    no centroids, and they replace existing columns of the same names. Rows are processed independently, so
    duplicates and other columns have no effect. Empty input produces empty output.
    """
    centroids = _validate_centroids(centroids, centroids.shape[-1])
    spark = df.sparkSession
    vector = col(vector_col).cast("array<long>")
    valid_vector = when(
        _is_valid_vector(vector, centroids.shape[1]) & lit(len(centroids) > 0), vector
    )
    assign = partial(
        _assign_batch, spark.sparkContext.broadcast(centroids), block_width
    )
    return with_struct_fields(
        df,
        apply_batch_udf(
            spark, assign, "cluster INT, distance BIGINT", valid_vector.alias("vector")
        ),
    )


def _sample_initial_centroids(
    vectors: DataFrame, width: int, clusters: int, seed: int
) -> np.ndarray:
    _check_centroid_limit(clusters * width)
    sort_key = sha2(concat_ws("", lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        vectors.orderBy(sort_key, "vector").select("vector").limit(clusters).collect()
    )
    return np.array([vector for (vector,) in sample], np.int64).reshape(
        len(sample), width
    )


def _validate_centroids(centroids: np.ndarray, width: int) -> np.ndarray:
    """Validate the centroids and cast them to int64, rejecting any that would make distances inexact."""
    _check_centroid_limit(centroids.size)
    if centroids.shape[1:] != (width,) or centroids.dtype.kind not in "iu":
        raise ValueError(f"The centroids must be rows of {width} integers.")
    if np.linalg.norm(centroids, axis=1).max(initial=0) >= 2**30:
        raise ValueError("The centroids must have a norm below 2**30.")
    return centroids.astype(np.int64)


def _check_centroid_limit(num_entries: int) -> None:
    if num_entries > MAX_CENTROID_ENTRIES:
        raise ValueError(
            f"The centroids may have {MAX_CENTROID_ENTRIES} entries in all."
        )


def _is_valid_vector(vector: Column, width: int) -> Column:
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (size(vector) == width) & (squared_norm < 2.0**60)


def _assign_batch(
    centroids: Broadcast[np.ndarray], block_width: int, batch: pa.RecordBatch
) -> dict:
    is_null = batch["vector"].is_null().to_numpy(zero_copy_only=False)
    matrix = as_matrix(batch["vector"], centroids.value.shape[1])
    valid_indices = np.flatnonzero(~is_null)
    labels = np.zeros(len(batch), np.int32)
    distances = np.zeros(len(batch), np.int64)
    for start in range(0, len(matrix), MAX_ROWS):
        chunk = slice(start, start + MAX_ROWS)
        shard = Shard.encode(matrix[chunk], block_width)
        labels[valid_indices[chunk]], distances[valid_indices[chunk]] = (
            _find_nearest_centroids(shard, centroids.value)
        )
    return {
        "cluster": pa.array(labels, mask=is_null),
        "distance": pa.array(distances, mask=is_null),
    }


def _encode_shards(
    shard_rows: int,
    width: int,
    block_width: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for vectors in _rebatch(batches, shard_rows):
        shard = Shard.encode(as_matrix(vectors["vector"], width), block_width)
        yield pa.record_batch(
            [[vectors["vec_id"].tolist()], [shard.save()]], schema=schema
        )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _update_centroids(shards: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shape = len(centroids), centroids.shape[1] + 1
    totals = matrix_sum(
        shards.select("blocks"),
        partial(_compute_cluster_totals, centroids),
        shape,
        "BIGINT",
    )
    counts, sums = totals[:, :1], totals[:, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _compute_cluster_totals(centroids: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per centroid: the count of its assigned vectors, followed by their sum."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for shard in map(Shard.load, batch["blocks"]):
        labels, _ = _find_nearest_centroids(shard, centroids)
        order = np.argsort(labels)
        cluster_ids, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        totals[cluster_ids] += np.column_stack(
            [counts, np.add.reduceat(shard.decode()[order], starts)]
        )
    return totals


def _assign_shards(
    centroids: np.ndarray, schema: pa.Schema, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, shard in zip(batch["ids"], map(Shard.load, batch["blocks"])):
            yield pa.record_batch(
                [ids.values, *_find_nearest_centroids(shard, centroids)], schema=schema
            )


def _find_nearest_centroids(
    shard: Shard, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid and squared distance, batching centroids to bound memory use."""
    labels = np.int32(0)
    min_distances = np.iinfo(np.int64).max
    for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
        distances = shard.distances(centroids[start : start + _CENTROID_BATCH_SIZE])
        batch_min = distances.min(1)
        labels = np.where(
            batch_min < min_distances, start + distances.argmin(1), labels
        )
        min_distances = np.minimum(batch_min, min_distances)
    return labels.astype(np.int32), min_distances
