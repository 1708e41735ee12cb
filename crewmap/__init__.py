"""Maintain a live map of field technicians and their vehicles with Apache Spark."""

from crewmap.rules import Rules
from crewmap.session import build_session

__all__ = ["Rules", "build_session"]
