"""CLI entry point for ``python -m crewmap``."""

from crewmap.cli import main

main()
