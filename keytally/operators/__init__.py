"""Keyed operators: aggregates, ranking with ties, deduplication and sketches."""
