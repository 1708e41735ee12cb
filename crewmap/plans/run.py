"""Execution context for a job run: its locations, run time and rules."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from crewmap.fleet.quarantine import quarantine_rejects
from crewmap.fleet.state import Fleet, FleetStore
from crewmap.functions.times import as_utc, timestamp_literal
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.sources.inputs import Inputs
from crewmap.storage.outputs import OutputTables
from crewmap.storage.versions import DraftVersion, Version, VersionStore


class Run:
    """Context for one job run. The run time replaces the system clock everywhere, so reruns are safe.

    A run is identified by its job, run time and input files. A rerun leaves the state unchanged and
    only writes the derived outputs. Any other run is applied, regardless of its run time.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_location: str,
        state_location: str,
        output_location: str,
        time: datetime,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if str(output_location).rstrip("/") == str(input_location).rstrip("/"):
            raise ValueError("The output location must not be the input location.")
        self.spark = spark
        self.inputs = Inputs(spark, input_location, rules)
        self._locations = str(state_location).rstrip("/"), str(output_location)
        self.time = as_utc(time)
        self.rules = rules
        self._stores: dict[str, VersionStore] = {}

    @cached_property
    def state_location(self) -> str:
        """The root path for versioned tables and streaming checkpoints."""
        return self._resolve(self._locations[0])

    @cached_property
    def outputs(self) -> OutputTables:
        """The output tables."""
        return OutputTables(self.spark, self._resolve(self._locations[1]))

    @property
    def now(self) -> Column:
        """The run time as a timestamp literal column."""
        return timestamp_literal(self.time)

    def label(self, job_name: str, *datasets: str) -> str:
        """Build the label for this run's writes from the job name, run time and current dataset fingerprint."""
        base_label = f"{job_name}-{self.time:%Y%m%dT%H%M%S.%f}Z"
        return (
            f"{base_label}-{self.inputs.fingerprint(*datasets)}"
            if datasets
            else base_label
        )

    def store(self, name: str = "fleet") -> VersionStore:
        """Return the named store of versioned tables in the state location."""
        if name not in self._stores:
            store_cls = FleetStore if name == "fleet" else VersionStore
            self._stores[name] = store_cls(self.spark, f"{self.state_location}/{name}")
        return self._stores[name]

    def update(
        self,
        store_name: str,
        job_name: str,
        update_fn: Callable[[DraftVersion], None],
        *datasets: str,
    ) -> Version:
        """Apply ``update_fn`` and publish a new version of a store derived from the fleet and ``datasets``."""
        label = f"{self.label(job_name, *datasets)}-fleet{self.store().latest_number()}"
        return self.store(store_name).apply_once(label, update_fn)

    def update_fleet(
        self,
        job_name: str,
        update_fn: Callable[[Fleet], None],
        *datasets: str,
        from_nothing: bool = False,
    ) -> Version:
        """Apply ``update_fn``, which reads ``datasets``, and publish one new version of drivers and vehicles."""

        def update_draft(draft: DraftVersion) -> None:
            fleet = Fleet(draft, None if from_nothing else self.inputs)
            update_fn(fleet)
            fleet.complete()

        return self.store().apply_once(self.label(job_name, *datasets), update_draft)

    def fleet(self) -> Fleet:
        """Return the current drivers and vehicles for read-only use."""
        return Fleet(DraftVersion(self.store(), "reading"), self.inputs)

    def quarantine(self, partition: str, rejects: DataFrame) -> DataFrame:
        """Write rejects to the shared quarantine table, partitioned by feed, unless already present."""
        return quarantine_rejects(rejects, self.outputs.path("quarantine"), partition)

    def _resolve(self, location: str) -> str:
        return location
