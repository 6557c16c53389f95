"""Structured Streaming jobs: incremental ingest and state maintained per micro-batch."""
