"""Incremental jobs on Structured Streaming: trip ingest and running ticket counts."""
