"""Helpers for converting embedding columns to NumPy matrices and summing small matrices across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from crewmap.llm.tasks import arrow_schema, map_partitions
from crewmap.operators.keyed import aggregate_by_key

MatrixFunction = Callable[[pa.RecordBatch], np.ndarray]

_NUMPY_TYPES = {"DOUBLE": np.float64, "BIGINT": np.int64}


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN elements. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Return ``floor(scale * x) + offset`` element-wise, or null unless all scaled values are finite and fit in 62 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**62)
    return when(in_range, transform(scaled, lambda x: floor(x) + offset))


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack the non-null vectors as the rows of a matrix. Each must have ``dim`` elements."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)


def as_vectors(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to a list array, inserting nulls where the optional ``valid_mask`` is false."""
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.append(0, np.cumsum(valid_mask) * matrix.shape[1])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.ravel(), mask=pa.array(~valid_mask)
    )


def matrix_sum(
    df: DataFrame,
    func: MatrixFunction,
    shape: tuple[int, int],
    sql_type: str = "DOUBLE",
) -> np.ndarray:
    """Sum the matrices that ``func`` returns for each batch, using ``sql_type`` as the element type.

    Each task emits one partial sum, which is shuffled and aggregated by cell, so the driver collects only
    the total regardless of the number of tasks.
    """
    cell_schema = f"cell INT, value {sql_type}"
    output_schema = arrow_schema(cell_schema)
    dtype = _NUMPY_TYPES[sql_type]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(shape, dtype)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            [nonzero_indices.astype(np.int32), partial_sum[nonzero_indices]],
            schema=output_schema,
        )

    sums = aggregate_by_key(
        map_partitions(df, sum_partition, cell_schema), "cell", "sum(value) AS value"
    ).toArrow()
    total = np.zeros(shape, dtype)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
