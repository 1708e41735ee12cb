"""Skew-aware join for keys that may be hot on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.operators.keyed import ColumnNames, as_list, lookup_join, aggregate_by_key
from crewmap.session import run_concurrently, materialize, get_shuffle_partitions

ROWS_PER_TILE = 500


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join two DataFrames, salting each join key in proportion to its output size.

    Spark splits a skewed join by input bytes, so it misses keys where a few thousand rows on each side
    produce millions of pairs. This join counts both sides and splits each key's pairs into tiles of about
    ``rows_per_tile`` rows per side. A row is replicated once per tile it belongs to, that is, once for
    every ``rows_per_tile`` matches. Unmatched rows are dropped before replication.
    """
    spark, keys = left.sparkSession, as_list(keys)
    left, right = run_concurrently(
        spark, lambda: materialize(left), lambda: materialize(right)
    )
    tagged_keys = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    tile_counts = aggregate_by_key(
        tagged_keys,
        keys,
        f"ceil(count_if(_is_left) / {rows_per_tile}) AS _rows",
        f"ceil(count_if(NOT _is_left) / {rows_per_tile}) AS _columns",
    ).where("_rows > 0 AND _columns > 0")
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_column}s) AS {salt_column}"
        )
        replica_expr = (
            f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}"
        )
        salted_df = lookup_join(df, tile_counts, keys, "inner").selectExpr(
            *df.columns, salt_expr, replica_expr
        )
        # An explicit partition count stops AQE from coalescing the small partitions.
        return salted_df.repartition(get_shuffle_partitions(spark), *salted_keys)

    joined_df = (
        salt_and_replicate(left, "_row", "_column")
        .hint("merge")
        .join(salt_and_replicate(right, "_column", "_row"), salted_keys)
    )
    return joined_df.drop("_row", "_column")
