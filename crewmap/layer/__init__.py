"""Build map points from drivers and vehicles, and derive edits to the published layer."""
