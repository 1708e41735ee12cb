"""Read and write the driver and vehicle tables within a single run.

Both tables have three metadata columns besides their business columns. ``action`` records what the run
that wrote the table did to the row, and is reset in the next run. The other two hold streaming state,
which every writer preserves: ``report_seq`` identifies the last telematics report that a stream applied
to the row, and ``stream_actions`` saves each stream's ``action`` while other runs write.

Both tables are bucketed by merge key. A load reads and rewrites only the buckets containing its keys,
so rows in one version can come from different runs, and each row is stored with its writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crewmap import schemas
from crewmap.operators.sieve import BloomFilter
from crewmap.session import run_concurrently
from crewmap.sources.inputs import Inputs
from crewmap.storage.buckets import BucketedTable
from crewmap.storage.outputs import empty_table
from crewmap.storage.versions import DraftVersion, Version, VersionStore

Frames = Sequence[DataFrame]

RUN_COLUMNS = ("report_seq", "stream_actions", "action")

# The tables and their merge keys.
_TABLES = {"drivers": "external_id", "vehicles": "asset_id"}
_MAX_ID_METADATA_KEYS = {
    "driver_id": "highest driver id",
    "vehicle_id": "highest vehicle id",
}
_STREAMS_METADATA_KEY = "highest ids when each stream began"


def init_run_columns(table: DataFrame) -> DataFrame:
    """Add default ``RUN_COLUMNS`` to a driver or vehicle table that no run has written yet."""
    defaults = "BIGINT(NULL)", "CAST(NULL AS MAP<STRING, STRING>)", "'kept'"
    return table.withColumns(dict(zip(RUN_COLUMNS, map(F.expr, defaults))))


def stored_id(id_column: str) -> str:
    """Return a SQL expression for a row's id, which is null if the current run inserted the row."""
    return f"IF(action = 'inserted', NULL, {id_column})"


def id_rank_sql(table: DataFrame, id_column: str, key: str) -> str:
    """Return a SQL sort key for rules that select the lowest id.

    New ids are assigned in arbitrary order, so rows inserted by the current run sort after
    all existing rows and are ordered by ``key``.
    """
    if "action" not in table.columns:
        return id_column
    is_inserted = "action = 'inserted'"
    return (
        f"struct({is_inserted}, {stored_id(id_column)}, IF({is_inserted}, {key}, NULL))"
    )


def get_max_ids(drivers: DataFrame, vehicles: DataFrame) -> tuple[int, int]:
    """Return the highest driver id and vehicle id in use, or 0 if there are none.

    Dangling driver references are included so that a new driver cannot inherit an orphaned vehicle.
    """
    ids = vehicles.select("driver_id", "vehicle_id").union(
        drivers.selectExpr("driver_id", "0")
    )
    return tuple(
        ids.selectExpr(
            "greatest(max(driver_id), 0)", "greatest(max(vehicle_id), 0)"
        ).first()
    )


class FleetStore(VersionStore):
    """Version store for the fleet tables. In each version, ``action`` reflects that version's own run."""

    def present(self, version: Version, name: str, stored: DataFrame) -> DataFrame:
        if name not in _TABLES:
            return stored
        version_run = version.run
        stream_max_ids = version.notes.get(_STREAMS_METADATA_KEY, {})
        writer_sql = (
            "writer"
            if version.tables[name].buckets
            else f"'{version.tables[name].run}'"
        )
        fallback_action, column_exprs = "'kept'", {}
        if version_run in stream_max_ids:
            id_column = f"{name.removesuffix('s')}_id"
            saved_action = f"coalesce(stream_actions['{version_run}'], 'kept')"
            fallback_action = f"IF({id_column} > {stream_max_ids[version_run][id_column]}, 'inserted', {saved_action})"
        if other_streams := ", ".join(
            f"'{stream}'" for stream in stream_max_ids if stream != version_run
        ):
            other_actions = f"map_filter(coalesce(stream_actions, map()), (stream, done) -> stream != {writer_sql})"
            merged_actions = f"map_concat({other_actions}, map({writer_sql}, action))"
            column_exprs["stream_actions"] = (
                f"IF({writer_sql} IN ({other_streams}), {merged_actions}, stream_actions)"
            )
        column_exprs["action"] = (
            f"IF({writer_sql} = '{version_run}', action, {fallback_action})"
        )
        return stored.withColumns(
            {column: F.expr(expr) for column, expr in column_exprs.items()}
        ).drop("writer")


class Fleet:
    """The driver and vehicle tables of a draft version.

    Until the state has its first version, ``drivers`` and ``vehicles`` are read from the seed
    location. They must exist there, since an accidentally empty fleet would delete the whole map.
    Without a seed the fleet starts empty, but previously assigned ids are never reused.
    """

    def __init__(self, draft: DraftVersion, seed: Inputs | None) -> None:
        self.draft = draft
        self._buckets: dict[str, list[int] | None] = dict.fromkeys(_TABLES)
        self._sieves: dict[str, BloomFilter] = {}
        if seed is None and "drivers" in draft:
            self.used_ids()
            for name in _TABLES:
                del draft.tables[name]
        self._starting = {
            name: (
                seed[name]
                if seed
                else empty_table(draft.store.spark, schemas.TABLE_SCHEMAS[name])
            )
            for name in _TABLES
            if name not in draft
        }

    @property
    def drivers(self) -> DataFrame:
        """The driver table, including this run's changes so far."""
        return self["drivers"]

    @property
    def vehicles(self) -> DataFrame:
        """The vehicle table, including this run's changes so far."""
        return self["vehicles"]

    def holding(
        self, people: Frames = (), assets: Frames = (), stored: Frames = ()
    ) -> Fleet:
        """Return a view of the fleet pruned to the given keys. Only their buckets are read or rewritten.

        The view covers drivers matching ``people`` on ``external_id``, vehicles matching ``assets`` on
        ``asset_id``, and the ``stored`` vehicles, even those with a null key. A table without changes is
        not pruned. Other rows in the selected buckets bypass the merge and are added back on write.
        """
        keys = {
            name: [df.select(key).where(f"{key} IS NOT NULL") for df in changes]
            for (name, key), changes in zip(_TABLES.items(), (people, assets))
        }
        keys["vehicles"] += [df.select("asset_id") for df in stored]

        def prune_table(name: str) -> None:
            affected_keys = reduce(DataFrame.union, keys[name])
            pruned._buckets[name], pruned._sieves[name] = run_concurrently(
                spark,
                partial(self._table(name).reached_by, affected_keys),
                BloomFilter.of(affected_keys).stored,
            )

        if not self._has_noted_ids():
            return self
        pruned, spark = copy(self), self.draft.store.spark
        pruned._buckets, pruned._sieves = dict.fromkeys(_TABLES), {}
        run_concurrently(
            spark, *(partial(prune_table, name) for name in _TABLES if keys[name])
        )
        return pruned

    def write_drivers(self, drivers: DataFrame) -> None:
        """Overwrite the drivers in the draft."""
        self._write("drivers", drivers)

    def write_vehicles(self, vehicles: DataFrame) -> None:
        """Overwrite the vehicles in the draft."""
        self._write("vehicles", vehicles)

    def complete(self) -> None:
        """Copy any unchanged seed table into the draft, so that every version has both tables."""
        missing = (name for name in _TABLES if name not in self.draft)
        run_concurrently(
            self.draft.store.spark,
            *(partial(self._write, name, self[name]) for name in missing),
        )

    def used_ids(self) -> tuple[int, int]:
        """Return the highest driver id and vehicle id across this and all earlier versions.

        Every write records these high-water marks in the metadata, so only seed tables need a scan.
        """
        max_ids = (
            (0, 0)
            if self._has_noted_ids()
            else get_max_ids(self.drivers, self.vehicles)
        )
        return tuple(
            map(self.draft.raise_note, _MAX_ID_METADATA_KEYS.values(), max_ids)
        )

    def begin_stream(self) -> None:
        """Register the draft's run as a stream.

        Its actions accumulate across micro-batches, even if other runs write in between.
        """
        stream_max_ids = self.draft.notes.setdefault(_STREAMS_METADATA_KEY, {})
        if self.draft.run not in stream_max_ids:
            stream_max_ids[self.draft.run] = dict(
                zip(_MAX_ID_METADATA_KEYS, self.used_ids())
            )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.draft:
            return init_run_columns(self._starting[name])
        df = self.draft.read(name, self._buckets[name])
        return self._sieves[name].caught(df) if name in self._sieves else df

    def _has_noted_ids(self) -> bool:
        draft = self.draft
        return draft.tables.keys() >= _TABLES.keys() and draft.notes.keys() >= set(
            _MAX_ID_METADATA_KEYS.values()
        )

    def _table(self, name: str) -> BucketedTable:
        return BucketedTable(self.draft, name, _TABLES[name])

    def _write(self, name: str, df: DataFrame) -> None:
        if self._buckets[name] == []:
            return
        if name in self._sieves:
            df = df.unionByName(
                self._sieves[name].rest(self.draft.read(name, self._buckets[name]))
            )
        max_id_aggs = (
            F.max(column).alias(column)
            for column in _MAX_ID_METADATA_KEYS
            if column in df.columns
        )
        output_df = df.withColumn("writer", lit(self.draft.run))
        for column, max_id in (
            self._table(name)
            .write(output_df, self._buckets[name], *max_id_aggs)
            .items()
        ):
            self.draft.raise_note(_MAX_ID_METADATA_KEYS[column], max_id)
