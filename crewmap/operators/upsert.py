"""Set-based update and upsert for tables that are rewritten as snapshots.

The tables have an ``action`` column that records what the current run did to each row:
'kept', 'updated', 'locked' (a change was rejected) or 'inserted'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from crewmap.operators.keyed import lookup_join

# Generated IDs depend on this bucket count, so it must not vary with cluster size.
ID_LANES = 16_384


def with_surrogate_ids(
    df: DataFrame, key: str, id_column: str, above: int
) -> DataFrame:
    """Assign unique surrogate IDs greater than ``above`` to rows with distinct keys.

    Keys are hashed into buckets. Each bucket numbers its own keys and uses every
    ``ID_LANES``-th ID, which avoids a global sort. The IDs depend only on the set of keys,
    so they are deterministic across task retries. They are not consecutive.
    """
    row_number = (
        f"CAST(row_number() OVER (PARTITION BY _lane ORDER BY {key}) AS BIGINT)"
    )
    return (
        df.withColumn("_lane", expr(f"pmod(xxhash64({key}), {ID_LANES})"))
        .withColumn(
            id_column, expr(f"({row_number} - 1) * {ID_LANES} + _lane + {above + 1}")
        )
        .drop("_lane")
    )


def update(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    *,
    allowed: str = "true",
    values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update target rows from the matching rows of ``changes_df``, which must have one row per key.

    Columns with the same name are copied, including nulls. ``values`` overrides columns with SQL
    expressions, and ``allowed`` is the condition a row must meet to be updated. Both can reference the
    target columns and the ``change`` struct.
    """
    values = {
        name: f"change.{name}" for name in changes_df.columns if name != key
    } | dict(values or {})
    action_expr = """
        CASE WHEN change IS NULL OR action = 'inserted' THEN action
             WHEN _write THEN 'updated'
             WHEN action = 'kept' THEN 'locked'
             ELSE action END AS action
    """
    column_exprs = [
        f"IF(_write, {values[name]}, {name}) AS {name}" if name in values else name
        for name in target_df.columns
        if name != "action"
    ]
    return (
        lookup_join(target_df, changes_df.selectExpr(key, "struct(*) AS change"), key)
        .withColumn("_write", expr(f"change IS NOT NULL AND ({allowed})"))
        .selectExpr(*column_exprs, action_expr)
    )


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    *,
    id_column: str,
    ids_above: int,
    allowed: str = "true",
    values: Mapping[str, str] | None = None,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``update`` to the target rows, and insert one row with a new ID for each unmatched key.

    Inserted rows take their columns from ``changes_df`` and ``on_insert``; all other columns are null.
    A full outer join would do both in one pass, but Spark can neither broadcast it nor split it for skew.
    """
    changes_df = changes_df.where(f"{key} IS NOT NULL")
    updated_df = update(target_df, changes_df, key, allowed=allowed, values=values)
    # Both sides have one row per key here, so there is no skew and they keep their partitioning.
    unmatched_df = changes_df.join(target_df.select(key).distinct(), key, "left_anti")
    inserted_df = with_surrogate_ids(unmatched_df, key, id_column, ids_above)
    inserted_df = inserted_df.withColumns(
        {**(on_insert or {}), "action": lit("inserted")}
    )
    extra_columns = set(inserted_df.columns) - set(target_df.columns)
    return updated_df.unionByName(
        inserted_df.drop(*extra_columns), allowMissingColumns=True
    )
