"""Structured Streaming jobs: live reports, the streaming silver load and file ingest into bronze."""
