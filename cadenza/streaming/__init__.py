"""Structured Streaming jobs: continuous landing ingest, current artists from
a stream of extract rows, and running aggregates over album rows."""
