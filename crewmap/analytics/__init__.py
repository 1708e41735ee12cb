"""Reports on shifts, movement, coverage, feed health and state table integrity."""
