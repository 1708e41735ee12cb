"""Every job and report, exposed as a function that takes ``(spark, folder)`` and returns the result.

Jobs execute in full, but write their state and output to the cluster's shared folder. A query therefore
acts as a dry run: it shows what a job would do without modifying the input or the live state.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from crewmap.fleet.state import RUN_COLUMNS
from crewmap.plans import Run
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import shared_folder
from crewmap.streaming.layer import Ticks


@dataclass(frozen=True)
class Setup:
    """A query's run time and rules, and an optional state location to read drivers and vehicles from.

    By default both tables are read from the input folder, and the time is fixed so results are reproducible.
    """

    time: datetime = datetime(2024, 10, 28, 12, tzinfo=UTC)
    rules: Rules = DEFAULT_RULES
    state_location: str | None = None

    @property
    def ticks(self) -> Ticks:
        """The streaming map refresh schedule: every twelve hours over the three days up to the run time."""
        return Ticks(
            first=self.time - timedelta(days=3),
            every=timedelta(hours=12),
            last=self.time,
        )


DEFAULT_QUERY_CONFIG = Setup()


class _ScratchRun(Run):
    """A run with state and output in the shared folder, resolved lazily because plain reports don't need it."""

    def _resolve(self, location: str) -> str:
        return f"{shared_folder(self.spark)}/{location}"


def create_scratch_run(
    spark: SparkSession, folder: str, setup: Setup = DEFAULT_QUERY_CONFIG
) -> Run:
    """Create a run that reads input from ``folder`` and writes state and output to new scratch folders."""
    state_location, output_location = (f"scratch-{uuid.uuid4().hex}" for _ in range(2))
    run = _ScratchRun(
        spark, folder, state_location, output_location, setup.time, setup.rules
    )
    if setup.state_location:
        live_fleet = Run(
            spark, folder, setup.state_location, output_location, setup.time
        ).fleet()
        run.inputs["drivers"] = live_fleet.drivers.drop(*RUN_COLUMNS)
        run.inputs["vehicles"] = live_fleet.vehicles.drop(*RUN_COLUMNS)
    return run
