"""PCA whitening of embeddings, so that the leading components are uncorrelated with unit variance.

Spark computes the mean and covariance over all distinct vectors. The covariance matrix, whose size depends
only on the embedding dimension, is decomposed with QDWH, and the resulting projection is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import IntegralType

from crewmap.llm.columns import with_struct_fields
from crewmap.llm.model_files import load_arrays, save_arrays
from crewmap.llm.qdwh import eigenpairs
from crewmap.llm.tasks import apply_batch_udf
from crewmap.llm.vectors import as_matrix, as_vectors, is_finite, matrix_sum
from crewmap.llm.workspace import workspace
from crewmap.operators.keyed import aggregate_by_key

# A covariance matrix of this dimension takes 128 MB, which bounds everything collected or broadcast.
MAX_WIDTH = 4096

# Variances below this fraction of the largest are indistinguishable from rounding error in the covariance.
_EPSILON = 1e-12

# Sum integers in three bit ranges. This is exact for up to 2**42 vectors and avoids slow decimal arithmetic.
_SPLIT_SUM_EXPRS = (
    "sum(BIGINT(col) >> 42)",
    f"sum((col >> 21) & {2**21 - 1})",
    f"sum(col & {2**21 - 1})",
)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension totals ``sums``.

    ``axes`` holds the unit eigenvectors of the covariance as columns, and ``variances`` the eigenvalues in
    descending order. ``identity_error`` is the maximum absolute difference between the covariance of the
    whitened training vectors and the identity matrix.
    """

    count: int
    sums: tuple[int | float, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def centre(self, vectors: pa.ListArray) -> np.ndarray:
        """Subtract the mean. For integer vectors, subtract its integer part first to preserve precision."""
        matrix = as_matrix(vectors, len(self.sums))
        if matrix.dtype.kind == "f":
            return matrix - np.array(self.sums, float) / self.count
        mean_floor = np.array([total // self.count for total in self.sums])
        return (
            matrix
            - mean_floor
            - np.array([total % self.count / self.count for total in self.sums])
        )

    def apply(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the whitened components of the non-null vectors."""
        return self.centre(vectors) @ (self.axes / np.sqrt(self.variances))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a directory that does not already contain a whitening model."""
        # Serialize the sums as JSON because they may overflow 64-bit integers.
        save_arrays(
            spark, path, "whitening", **{**vars(self), "sums": json.dumps(self.sums)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path, "whitening")
        fields = {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
        return cls(**{**fields, "sums": tuple(json.loads(fields["sums"]))})


@dataclass(frozen=True)
class DriftMetrics:
    """Drift of ``count`` distinct whitened vectors relative to the model's training data.

    ``mean_shift`` is the largest absolute component mean, in training standard deviations.
    ``identity_error`` is the maximum absolute difference between their covariance and the identity matrix.
    """

    count: int
    mean_shift: float
    identity_error: float


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on a column's distinct vectors, keeping up to ``components`` (default: all).

    Uses the population covariance (divisor ``count``), centring vectors before multiplying them. Integer
    sums are exact. Vectors are deduplicated map-side, so a very frequent vector does not become a hot key.

    Vectors that are null or empty, or contain a null or non-finite element, are excluded. So are those whose
    length is not the most common among distinct vectors (ties go to the greater length). Zero-variance
    directions cannot be whitened and are dropped, so fewer than two vectors yield no components.
    Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.
    """
    vectors_df = df.select(col(column).alias("vector"))
    valid_df = vectors_df.where(is_finite(col("vector")) & (size("vector") > 0))
    with workspace(df.sparkSession) as materialize:
        distinct_df = materialize(valid_df.distinct())
        widths_df = aggregate_by_key(
            distinct_df.selectExpr("size(vector) AS width"),
            "width",
            "count(*) AS vectors",
        )
        count, width = widths_df.selectExpr("max(struct(vectors, width))").first()[
            0
        ] or (0, 0)
        if width > MAX_WIDTH:
            raise ValueError(
                f"The vectors have {width} entries; at most {MAX_WIDTH} can be whitened."
            )
        train_df = distinct_df.where(size("vector") == width)
        model = WhiteningModel(
            count, _sum_by_dimension(train_df), np.zeros((width, 0)), np.zeros(0), 0.0
        )
        if count < 2:
            return model

        covariance = (
            matrix_sum(train_df, partial(_scatter_matrix, model.centre), (width, width))
            / count
        )
        variances, axes = eigenpairs(covariance, components)
        rank = np.count_nonzero(variances > _EPSILON * variances.max(initial=0))
        model = WhiteningModel(
            count,
            model.sums,
            axes[:, :rank],
            variances[:rank],
            float(np.trace(covariance)),
        )
        whitened_cov = (
            matrix_sum(train_df, partial(_scatter_matrix, model.apply), (rank, rank))
            / count
        )
        return replace(
            model,
            identity_error=float(np.abs(whitened_cov - np.eye(rank)).max(initial=0)),
        )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` array column without a shuffle.

    The result is null if the vector is null, contains a null or non-finite element, or does not match the
    model's dimension. Rows are transformed independently, so duplicates and other columns have no effect.
    Empty input yields empty output.
    """
    spark, vector = df.sparkSession, col(column)
    valid_vector = when(_can_whiten(vector, model), vector)
    batch_fn = partial(_whiten_batch, spark.sparkContext.broadcast(model))
    return with_struct_fields(
        df,
        apply_batch_udf(
            spark, batch_fn, "whitened ARRAY<DOUBLE>", valid_vector.alias("vector")
        ),
    )


def measure_drift(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DriftMetrics:
    """Compute drift metrics on new vectors to show whether a saved model needs refitting.

    As in fitting, vectors are deduplicated and centred before being multiplied. Vectors that ``whiten``
    maps to null are excluded, and other columns are ignored. Both metrics are 0 if no vectors remain.
    """
    vectors_df = df.select(col(column).alias("vector"))
    rank = len(model.variances)
    with workspace(df.sparkSession) as materialize:
        distinct_df = materialize(
            vectors_df.where(_can_whiten(col("vector"), model)).distinct()
        )
        if not (count := distinct_df.count()) or not rank:
            return DriftMetrics(count, 0.0, 0.0)
        recentred_model = replace(
            model, count=count, sums=_sum_by_dimension(distinct_df)
        )
        mean = (
            matrix_sum(distinct_df, partial(_batch_sum, model.apply), (1, rank)) / count
        )
        covariance = (
            matrix_sum(
                distinct_df,
                partial(_scatter_matrix, recentred_model.apply),
                (rank, rank),
            )
            / count
        )
    return DriftMetrics(
        count, float(np.abs(mean).max()), float(np.abs(covariance - np.eye(rank)).max())
    )


def _can_whiten(vector: Column, model: WhiteningModel) -> Column:
    return is_finite(vector) & (size(vector) == len(model.sums)) & lit(model.count > 0)


def _sum_by_dimension(vectors_df: DataFrame) -> tuple[int | float, ...]:
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    sum_exprs = _SPLIT_SUM_EXPRS if is_integral else ["sum(CAST(col AS DOUBLE))"]
    # Collects only one row per dimension.
    sums = sorted(
        aggregate_by_key(
            vectors_df.selectExpr("posexplode(vector)"), "pos", *sum_exprs
        ).collect()
    )
    if is_integral:
        return tuple(
            (high << 42) + (middle << 21) + low for _, high, middle, low in sums
        )
    return tuple(value for _, value in sums)


def _batch_sum(
    transform: Callable[[pa.ListArray], np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    return transform(batch["vector"]).sum(0, keepdims=True)


def _scatter_matrix(
    transform: Callable[[pa.ListArray], np.ndarray], batch: pa.RecordBatch
) -> np.ndarray:
    matrix = transform(batch["vector"])
    return matrix.T @ matrix


def _whiten_batch(model: Broadcast[WhiteningModel], batch: pa.RecordBatch) -> dict:
    vectors = batch["vector"]
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    return {"whitened": as_vectors(model.value.apply(vectors), valid_mask)}
