"""Append-only tables that are deduplicated by key across loads."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from crewmap.storage.files import Folder
from crewmap.storage.versions import (
    ConcurrentUpdateError,
    DraftVersion,
    Version,
    VersionStore,
)

# Maximum prefix lengths, out of an id's 16 hex digits, for the ``block`` and ``ids`` partition values.
_BLOCK_DIGITS, _FOLDER_DIGITS = 8, 14

_LOAD_METADATA_KEY = "hidden and final name of the load"


class Ledger(Folder):
    """A plain Parquet table, partitioned as ``block=*/ids=*/run=*``, whose ``key`` starts with a 64-bit id.

    Each load is partitioned by the common hex prefix of its ids. Two loads can only share an id if one
    prefix starts with the other. A load is therefore deduplicated against overlapping partitions only,
    regardless of their age, and writes a single directory however its ids are distributed.

    Optimistic concurrency control keeps concurrent runs from inserting duplicate keys. A load is staged,
    committed only if no other load has committed since it was deduplicated, and then atomically renamed
    into place. If a run fails between the commit and the rename, the next run completes the rename.
    Data visible to readers is never modified or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]) -> None:
        super().__init__(spark, root)
        self.spark, self.key = spark, list(key)
        self._turns = VersionStore(spark, self.path("_turns"))

    def add(self, df: DataFrame, min_id: int, max_id: int, run: str) -> None:
        """Insert rows with new keys. ``df`` must have unique keys and ids in ``[min_id, max_id]``.

        Retries on conflict. A conflict means another load committed, so every load eventually succeeds.
        """
        partition_path = _partition_path(_common_hex_prefix(min_id, max_id))
        while True:
            draft = DraftVersion(self._turns, run)
            staging_name = self.hidden_name()
            self._reveal_load(draft)
            if (new_df := self._lacking(df, min_id, max_id)) is None:
                return
            new_df.write.parquet(self.path(staging_name))
            draft.notes[_LOAD_METADATA_KEY] = (
                staging_name,
                f"{partition_path}/run={run}-{draft.number + 1}",
            )
            try:
                return self._reveal_load(draft.publish())
            except ConcurrentUpdateError:
                self.delete(staging_name)

    def folders_near(self, min_id: int, max_id: int) -> list[str]:
        """Return the paths of the partitions that may contain ids in ``[min_id, max_id]``."""
        prefix = _common_hex_prefix(min_id, max_id)
        shorter_prefix_paths = (
            _partition_path(prefix[:length]) for length in range(len(prefix))
        )
        return self.matches(
            "{" + ",".join([*shorter_prefix_paths, _partition_path(f"{prefix}*")]) + "}"
        )

    def _lacking(self, df: DataFrame, min_id: int, max_id: int) -> DataFrame | None:
        """Anti-join ``df`` against overlapping partitions. Return None if they already contain every key."""
        if not (partition_paths := self.folders_near(min_id, max_id)):
            return df
        reader = self.spark.read.schema(df.select(self.key).schema)
        existing_df = reader.parquet(*partition_paths, recursiveFileLookup=True)
        existing_df = existing_df.where(
            existing_df[self.key[0]].between(min_id, max_id)
        )
        new_df = df.join(
            existing_df,
            [df[name].eqNullSafe(existing_df[name]) for name in self.key],
            "anti",
        )
        return None if new_df.isEmpty() else new_df

    def _reveal_load(self, version: Version) -> None:
        """Rename the last committed load into place, tolerating an earlier or concurrent rename."""
        staging_name, final_name = version.notes.get(_LOAD_METADATA_KEY, (None, None))
        if staging_name and self.exists(staging_name):
            try:
                self.reveal(staging_name, final_name)
            except (FileExistsError, Py4JJavaError):
                if not self.exists(final_name):
                    raise


def _common_hex_prefix(min_id: int, max_id: int) -> str:
    return commonprefix([f"{bound + 2**63:016x}" for bound in (min_id, max_id)])[
        :_FOLDER_DIGITS
    ]


def _partition_path(prefix: str) -> str:
    return f"block=x{prefix[:_BLOCK_DIGITS]}/ids=x{prefix}"
