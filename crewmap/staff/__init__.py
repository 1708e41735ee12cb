"""Match employees to drivers and enrich the drivers with their qualifications."""
