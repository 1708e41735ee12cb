"""Versioned tables that are hash-partitioned by key, so that a load rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, count, expr, lit, pmod, xxhash64

from crewmap.session import estimate_input_bytes
from crewmap.storage.versions import DraftVersion, StoredTable

FEWEST_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000

_SMALL_INPUT_BYTES = 128 << 20


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table in a draft version. Unmodified buckets are shared with the previous version."""

    draft: DraftVersion
    name: str
    key: str

    def reached_by(self, df: DataFrame) -> list[int] | None:
        """Return the buckets that the keys in ``df`` hash to, or None if the table has no buckets yet."""
        if not (num_buckets := len(self._folders)):
            return None
        return sorted(df.select(collect_set(self._bucket(num_buckets))).first()[0])

    def write(
        self, df: DataFrame, buckets: Collection[int] | None, *aggregates: Column
    ) -> dict[str, Any]:
        """Overwrite the given buckets (all if None) with ``df`` and return the aggregates computed over it.

        A table that exceeds its buckets' capacity is rebucketed into at least four times as many.
        """
        metrics = self._replace(
            df, len(self._folders) or FEWEST_BUCKETS, buckets, *aggregates
        )
        if metrics.pop("rows") > ROWS_PER_BUCKET * len(metrics.pop("filled")):
            full_table = self.draft.stored(self.name)
            required_buckets = -(-full_table.count() // ROWS_PER_BUCKET)
            if required_buckets > len(self._folders):
                self._replace(full_table, 2 << required_buckets.bit_length(), None)
        return metrics

    @property
    def _folders(self) -> list[str]:
        return self.draft.tables[self.name].buckets if self.name in self.draft else []

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(num_buckets))

    def _replace(
        self,
        df: DataFrame,
        num_buckets: int,
        buckets: Collection[int] | None,
        *aggregates: Column,
    ) -> dict[str, Any]:
        draft, observation = self.draft, Observation()
        folder = draft.new_folder(self.name)
        replaced = set(range(num_buckets) if buckets is None else buckets)
        bucketed = _partition_by_bucket(
            df.withColumn("bucket", self._bucket(num_buckets))
        )
        size_metrics = count("*").alias("rows"), collect_set("bucket").alias("filled")
        bucketed = bucketed.observe(observation, *size_metrics, *aggregates)
        bucketed.write.partitionBy("bucket").parquet(draft.store.folder.path(folder))

        written = set(observation.get["filled"])
        if not written <= replaced:
            raise ValueError(
                f"Some rows of {self.name} belong to buckets that were not to be replaced."
            )
        folders = [
            (
                folder
                if bucket in written
                else "" if bucket in replaced else self._folders[bucket]
            )
            for bucket in range(num_buckets)
        ]
        draft.tables[self.name] = table = StoredTable(
            folder, df.schema.jsonValue(), draft.run, folders
        )
        draft.store.made.update(table.folders(written))
        return dict(observation.get)


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket, using a rebalance hint only for large inputs.

    Rebalancing splits a skewed bucket across tasks, but would write all files of a small table in one task.
    """
    if estimate_input_bytes(df) > _SMALL_INPUT_BYTES:
        return df.hint("rebalance", "bucket")
    return df.repartitionById(
        df.sparkSession.sparkContext.defaultParallelism, expr("INT(bucket)")
    )
