"""Batch jobs. Each takes a ``Run`` with the input, state and output locations and the run timestamp."""

from crewmap.plans.run import Run

__all__ = ["Run"]
