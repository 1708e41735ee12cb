"""Skew-tolerant aggregation, deduplication and lookup joins by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def aggregate_by_key(df: DataFrame, keys: ColumnNames, *agg_exprs: str) -> DataFrame:
    """Group by the keys and compute aggregates given as SQL expressions."""
    return df.groupBy(as_list(keys)).agg(*map(F.expr, agg_exprs))


def last_per_key(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, *agg_exprs: str
) -> DataFrame:
    """Return the last row per key in sort order, plus optional aggregates over all rows for that key.

    Rows are reduced map-side to one per key before the shuffle. Nulls sort first.
    """
    return _select_row_per_key(
        df, as_list(keys), as_list(order_by), agg_exprs, last=True
    )


def first_per_key(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, *agg_exprs: str
) -> DataFrame:
    """Return the first row per key in sort order. See ``last_per_key``."""
    return _select_row_per_key(
        df, as_list(keys), as_list(order_by), agg_exprs, last=False
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows sharing a key are identical. Cheaper than a wide ``distinct``."""
    return first_per_key(df, key, key)


def _select_row_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    agg_exprs: Sequence[str],
    last: bool,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if agg_exprs or df.isStreaming:
        agg_fn = "max_by" if last else "min_by"
        row_expr = f"{agg_fn}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _picked"
        grouped_df = aggregate_by_key(df, keys, row_expr, *agg_exprs)
        return grouped_df.selectExpr(
            *keys, "_picked.*", *grouped_df.columns[len(keys) + 1 :]
        )
    # Spark optimizes 'rank = 1' into a window group limit on both sides of the shuffle. On wide rows
    # this is twice as fast as the aggregate and still allows column pruning.
    order_clause = ", ".join(f"{expr} DESC" if last else expr for expr in order_by)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause}) AS _rank"
    return (
        df.selectExpr("*", rank_expr).where("_rank = 1").selectExpr(*keys, *value_cols)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table. Null keys never match.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions.
    Skew splitting requires both join inputs to come directly from shuffles, but a table just grouped
    by the join key would reuse its partitioning. Null-safe equality hashes differently from a grouping,
    which forces a separate shuffle on each side.
    """
    key_aliases = {key: f"_table_{key}" for key in as_list(keys)}
    non_null_df = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in key_aliases)
    )
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        non_null_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def flag_matched_keys(
    df: DataFrame, lookup_df: DataFrame, keys: ColumnNames, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in the lookup table."""
    lookup_keys_df = (
        lookup_df.select(as_list(keys))
        .distinct()
        .selectExpr("*", f"true AS {flag_col}")
    )
    return lookup_join(df, lookup_keys_df, keys).withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the rows whose key has no match in the lookup table."""
    return (
        flag_matched_keys(df, lookup_df, keys, "_known")
        .where("NOT _known")
        .drop("_known")
    )
