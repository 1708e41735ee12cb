"""Storage for job state and outputs."""
