"""Models that are trained on fleet data, persisted, and reloaded for inference."""
