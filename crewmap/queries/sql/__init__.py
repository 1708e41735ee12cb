"""DuckDB SQL reference implementations of the queries under the default configuration.

The statements read the input tables as views. They favour readability over scalability, and the
tests compare the Spark results against them. ``{{name}}`` includes another file as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load a SQL file, recursively inlining the files it references."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()
