"""Structured Streaming versions of the keyed jobs, restartable from a checkpoint."""
