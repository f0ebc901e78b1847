"""Runnable jobs: each takes a session and the folder holding the event tables.

The folder holds `raw_events.parquet`, `web_events.parquet` and
`etl_checkpoint.parquet`. Jobs that write put their output below the session's
shared checkpoint folder, in a fresh folder per run.
"""
