"""Incremental versions of the keyed upserts, as Structured Streaming jobs."""
