"""Skew-aware ordered window functions that spread hot keys over multiple tasks.

A plain window sorts all rows of a key in a single task. This module detects hot keys by sampling
and splits their rows into slices at quantiles of the ordering column. Windows run per slice, and
the results are combined with those of the key's other slices through a small table with one summary
per slice. Other keys are not split, and without hot keys the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    last,
    least,
    max_by,
    min_by,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from crewmap.functions.times import wall_clock_micros
from crewmap.operators.keyed import ColumnNames, as_list
from crewmap.session import materialize_with_count, get_shuffle_partitions

_SLICES_PER_TASK = 2
_SAMPLES_PER_SLICE = 200
_MAX_TRACKED_KEYS = 1_000_000
_MOST_BROADCAST_SUMMARIES = 100_000


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding or following rows with the same key."""

    value: str
    fold: Callable[[Column], Column]
    combine: Callable[[str, str], Column]
    ahead: bool = False
    own_row: bool = False

    def over(
        self, value: Column, partition_keys: list[str], order: list[str], own_row: bool
    ) -> Column:
        """Apply the aggregate to ``value`` as a window function."""
        ordering = [desc(name) for name in order] if self.ahead else order
        window = Window.partitionBy(partition_keys).orderBy(ordering)
        frame = window.rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
        return self.fold(value).over(frame)

    def of_slice(self, order: list[str]) -> Column:
        """Aggregate a whole slice without requiring sorted input."""
        if self.fold is not _last_non_null:
            return self.fold(expr(self.value))
        sort_key = expr(f"IF(({self.value}) IS NULL, NULL, struct({', '.join(order)}))")
        return (min_by if self.ahead else max_by)(expr(self.value), sort_key)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(near: str, far: str) -> Column:
    return expr(f"coalesce({near}, 0) + coalesce({far}, 0)")


def previous(value: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value in the preceding rows."""
    return WindowAggregate(value, _last_non_null, coalesce)


def following(value: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value in the following rows."""
    return WindowAggregate(value, _last_non_null, coalesce, ahead=True)


def last_known(value: str) -> WindowAggregate:
    """Build a forward fill: the last non-null value up to and including the current row."""
    return WindowAggregate(value, _last_non_null, coalesce, own_row=True)


def running_sum(value: str) -> WindowAggregate:
    """Build a cumulative sum that includes the current row. The value must not be null."""
    return WindowAggregate(value, F.sum, _null_safe_add, own_row=True)


def max_before(value: str) -> WindowAggregate:
    """Build an aggregate for the maximum over the preceding rows."""
    return WindowAggregate(value, F.max, greatest)


def min_from(value: str) -> WindowAggregate:
    """Build an aggregate for the minimum over the current and following rows."""
    return WindowAggregate(value, F.min, least, ahead=True, own_row=True)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Create with ``Timeline.of``."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]
    most_slices: int

    @classmethod
    def of(cls, rows: DataFrame, keys: ColumnNames, order: ColumnNames) -> Timeline:
        """Materialize the rows and split hot keys into slices.

        Ordering columns must not be null, and the first must be numeric or a timestamp.
        """
        keys, order = as_list(keys), as_list(order)
        rows, count = materialize_with_count(rows)
        is_timestamp_ntz = isinstance(rows.schema[order[0]].dataType, TimestampNTZType)
        sort_key = (
            wall_clock_micros(order[0]) if is_timestamp_ntz else col(order[0])
        ).cast("double")
        keyed_df = rows.withColumns({"_key": xxhash64(*keys), "_place": sort_key})
        hot_keys, boundaries = _profile_skew(keyed_df, count)
        if not hot_keys:
            return cls(rows, keys, order, 0)
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_place",
            outputCol="_cut",
        )
        slice_expr = (
            f"IF(_key IN ({', '.join(map(str, hot_keys))}), CAST(_cut AS INT), NULL)"
        )
        sliced_df = bucketizer.transform(keyed_df).selectExpr(
            *rows.columns, f"{slice_expr} AS _slice"
        )
        return cls(sliced_df, keys, order, len(hot_keys) * (len(boundaries) + 1))

    @property
    def rows(self) -> DataFrame:
        """The rows, with every column added so far."""
        return self.sliced.drop("_slice")

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows. Later window aggregates see only the remaining rows and reuse the same slices."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def look(self, **aggregates: WindowAggregate) -> Timeline:
        """Add one column per window aggregate."""
        partition_keys = [*self.keys, "_slice"] if self.most_slices else self.keys
        windowed_df = self.sliced.withColumns(
            {
                name: agg.over(expr(agg.value), partition_keys, self.order, agg.own_row)
                for name, agg in aggregates.items()
            }
        )
        if not self.most_slices:
            return replace(self, sliced=windowed_df)
        cross_slice_df = self._from_other_slices(aggregates)
        join_condition = expr(
            " AND ".join(f"{name} <=> _far_{name}" for name in partition_keys)
        )
        combined_columns = {
            name: agg.combine(name, f"_far_{name}") for name, agg in aggregates.items()
        }
        joined_df = windowed_df.join(
            cross_slice_df, join_condition, "left"
        ).withColumns(combined_columns)
        return replace(self, sliced=joined_df.drop(*cross_slice_df.columns))

    def _from_other_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Return one row per hot-key slice, aggregated over the key's preceding or following slices."""
        summaries = (
            self.sliced.where("_slice IS NOT NULL")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    agg.of_slice(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_slice_df = summaries.withColumns(
            {
                name: agg.over(expr(name), self.keys, ["_slice"], own_row=False)
                for name, agg in aggregates.items()
            }
        ).toDF(*(f"_far_{name}" for name in [*self.keys, "_slice", *aggregates]))
        return (
            broadcast(cross_slice_df)
            if self.most_slices <= _MOST_BROADCAST_SUMMARIES
            else cross_slice_df
        )


def _profile_skew(keyed_df: DataFrame, count: int) -> tuple[list[int], list[float]]:
    """Return the hashes of keys that exceed one slice's share of the rows, and the slice boundaries.

    Both lists, and the sample, are bounded by the number of tasks. They affect only partitioning,
    never the result.
    """
    if not count:
        return [], []
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(keyed_df.sparkSession)
    max_tracked = min(20 * num_slices, _MAX_TRACKED_KEYS)
    quantiles = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    sample_df = keyed_df.sample(
        fraction=min(1.0, _SAMPLES_PER_SLICE * num_slices / count), seed=0
    )
    sample_size, top_keys, boundaries = sample_df.selectExpr(
        "count(*)",
        f"approx_top_k(_key, {min(num_slices, max_tracked)}, {max_tracked})",
        f"percentile_approx(_place, array({quantiles}), {10 * num_slices}) AS cuts",
    ).first()
    return [
        key for key, frequency in top_keys if frequency * num_slices > sample_size
    ], sorted(set(boundaries or ()))


def value_runs(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, value: str, time: str
) -> DataFrame:
    """Return the first row of each run of consecutive equal values, using null-safe equality.

    Adds ``run_no`` (1-based), ``run_rows`` and ``run_end`` (the next run's start time, null for the last run).
    """
    run_boundaries = (
        Timeline.of(rows, keys, order)
        .look(
            _before=previous(f"struct({value})"),
            _more=following("true"),
            _row=running_sum("1"),
        )
        .with_columns(_starts=expr(f"NOT _before <=> struct({value})"))
        .where("_starts OR _more IS NULL")
        .look(
            _next=following(f"struct(_starts, _row, {time})"),
            run_no=running_sum("IF(_starts, 1, 0)"),
        )
    )
    return run_boundaries.rows.where("_starts").selectExpr(
        *rows.columns,
        "run_no",
        "coalesce(_next._row - _row + IF(_next._starts, 0, 1), 1) AS run_rows",
        f"IF(_next._starts, _next.{time}, NULL) AS run_end",
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    time: str,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    The time column must have the same name on both sides, and ``right`` must be unique by key and time.
    The sides are unioned and sorted rather than paired, so the work is linear however many rows share a key.
    """
    keys = as_list(keys)
    value_columns = ", ".join(
        name for name in right.columns if name not in {*keys, time}
    )
    tagged_right = right.dropna(subset=keys).selectExpr(
        *keys,
        time,
        f"struct({value_columns}) AS _fact",
        f"{1 if strictly_before else -1} AS _turn",
    )
    tagged_left = left.selectExpr("*", "0 AS _turn")
    timeline = Timeline.of(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        keys,
        [time, "_turn"],
    )
    joined_df = timeline.look(_answer=previous("_fact")).rows.where("_turn = 0")
    return joined_df.selectExpr(*left.columns, "_answer.*")
