"""Versioned tables stored as immutable segments, so that appends never rewrite existing rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from crewmap.storage.versions import Version

_METADATA_KEY_PREFIX = "log of "

# Compaction thresholds: ``gather`` merges segments once this many are below this size in bytes.
_SMALL_PARTS, _SMALL_BYTES = 32, 32 << 20


class LogSegment(NamedTuple):
    """A data directory, the min and max of the range key used for pruning, and its size in bytes if known."""

    folder: str
    low: int
    high: int
    size: int = 0


class SegmentedLog:
    """A table whose segments are tracked in a version's metadata. Only a draft's log can be modified.

    If a ``schema`` is declared, the log can be read before the first append.
    """

    def __init__(self, version: Version, name: str, schema: str | None = None) -> None:
        self._version = version
        self._name = name
        self._declared = schema
        self._note = version.notes.setdefault(
            f"{_METADATA_KEY_PREFIX}{name}", {"schema": None, "parts": []}
        )

    @classmethod
    def all_of(cls, version: Version) -> Iterator[SegmentedLog]:
        """Iterate over all logs in a version."""
        return (
            cls(version, key.removeprefix(_METADATA_KEY_PREFIX))
            for key in version.notes
            if key.startswith(_METADATA_KEY_PREFIX)
        )

    def parts(self, low: float = -math.inf, high: float = math.inf) -> list[LogSegment]:
        """Return the segments that overlap the inclusive range ``[low, high]``."""
        segments = (LogSegment(*entry) for entry in self._note["parts"])
        return [
            segment
            for segment in segments
            if segment.low <= high and low <= segment.high
        ]

    def reached_by(self, df: DataFrame, range_col: str) -> list[LogSegment]:
        """Return the segments whose range contains any value of ``range_col`` in ``df``."""
        if not (segments := self.parts()):
            return []
        ranges_sql = ", ".join(
            f"struct({i} at, {s.low}L low, {s.high}L high)"
            for i, s in enumerate(segments)
        )
        indices_expr = f"explode(filter(array({ranges_sql}), part -> {range_col} BETWEEN part.low AND part.high).at)"
        (indices,) = (
            df.select(range_col)
            .distinct()
            .selectExpr(indices_expr)
            .select(collect_set("col"))
            .first()
        )
        return [segments[i] for i in sorted(indices)]

    def read(self, segments: Iterable[LogSegment] | None = None) -> DataFrame:
        """Read the given segments, or all segments by default."""
        stored_schema = self._note["schema"]
        if not stored_schema and not self._declared:
            raise FileNotFoundError(
                f"There are no {self._name} in {self._version.store.folder.root} yet."
            )
        folders = [
            segment.folder
            for segment in (self.parts() if segments is None else segments)
        ]
        return self._version.read_folders(
            folders, self._declared or StructType.fromJson(stored_schema)
        )

    def append(self, df: DataFrame, range_expr: str, **options: int) -> DataFrame:
        """Write ``df`` as one segment and return a DataFrame that reads it back.

        The segment's range is the min and max of the SQL expression ``range_expr``.
        ``options`` are passed to Spark's Parquet writer.
        """
        folder = self._version.new_folder(self._name)
        store_folder = self._version.store.folder
        observation = Observation()
        bounds = expr(f"min({range_expr}) AS low"), expr(f"max({range_expr}) AS high")
        df.observe(observation, *bounds).write.options(**options).parquet(
            store_folder.path(folder)
        )
        segment = LogSegment(folder, size=store_folder.size(folder), **observation.get)
        self.add([] if segment.low is None else [segment], df.schema)
        return self._version.read_folders([folder], df.schema)

    def add(self, segments: Iterable[LogSegment], schema: StructType) -> None:
        """Register segments that have already been written."""
        self._note.update(schema=schema.jsonValue(), parts=[*self.parts(), *segments])

    def drop(self, segments: Iterable[LogSegment]) -> None:
        """Unregister segments. Their files are kept for the versions that still reference them."""
        dropped = set(segments)
        self._note["parts"] = [
            segment for segment in self.parts() if segment not in dropped
        ]

    def discard(
        self,
        keys_df: DataFrame,
        range_col: str,
        affected_segments: list[LogSegment] | None = None,
    ) -> None:
        """Delete the rows matching ``keys_df``, rewriting only the segments whose range covers a key."""
        if affected_segments := affected_segments or self.reached_by(
            keys_df, range_col
        ):
            df = self.read(affected_segments)
            self.drop(affected_segments)
            self.append(
                df.join(keys_df, keys_df.columns, "anti").select(df.columns), range_col
            )

    def gather(self, range_expr: str) -> None:
        """Compact small segments if there are many, so their count scales with data size, not load count."""
        small_segments = [
            segment for segment in self.parts() if segment.size < _SMALL_BYTES
        ]
        if len(small_segments) >= _SMALL_PARTS:
            self.drop(small_segments)
            self.append(self.read(small_segments), range_expr)
