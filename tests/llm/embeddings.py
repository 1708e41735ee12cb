"""Small synthetic embedding tables for tests."""

import math

from tests.llm.corpus import with_extra_columns
from tests.support import make_df


def invalid_vectors(width):
    """Return rows whose vector is null, empty, too short or contains a null or non-finite element."""
    non_finite_vectors = (
        [0.5] * (width - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    )
    return list(enumerate([None, [], [0.5] * (width - 1), *non_finite_vectors], -10))


def make_embeddings_df(spark, rows, element_type="DOUBLE"):
    """Build a multi-partition embeddings DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, f"vec_id BIGINT, embedding ARRAY<{element_type}>", *rows)
    return with_extra_columns(
        df, "vector", "Whitened", "cluster", "pos", "n"
    ).repartition(3)


def quantize_rows(rows, scale, offset=0, width=64):
    """Quantize finite vectors of length ``width`` to integers, dropping all other rows."""
    return [
        (vec_id, tuple(math.floor(scale * value) + offset for value in vector))
        for vec_id, vector in rows
        if vector
        and len(vector) == width
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
