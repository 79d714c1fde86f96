"""Models that predict values missing from the records. Each is saved, then reloaded for inference."""
