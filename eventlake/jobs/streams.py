"""Streaming jobs over the tables in `tables_dir`, run until caught up.

A table is read as a stream of its Parquet files, one or many. Results, progress and quarantine go into a
fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlake.jobs.loads import workspace
from eventlake.plans.quarantine import read_quarantine
from eventlake.schema import SILVER_COLUMNS
from eventlake.session import new_run_dir, use_utc
from eventlake.sources.published import read_published
from eventlake.sources.tables import stream_location
from eventlake.streaming import live
from eventlake.streaming.silver_stream import BatchRejected, raw_stream, start_silver_stream

log = logging.getLogger(__name__)


def _live(spark: SparkSession, tables_dir: str, name: str, run):
    use_utc(spark)
    root = new_run_dir(spark, name)
    events = live.typed_stream(spark, *stream_location(spark, tables_dir, "web_events"))
    run(events, f"{root}/result", f"{root}/progress")
    return read_published(spark, f"{root}/result")


def live_hourly_series(spark, tables_dir):
    return _live(spark, tables_dir, "live-hourly", live.live_hourly_series).orderBy("time")


def live_hourly_series_by_type(spark, tables_dir):
    return _live(spark, tables_dir, "live-hourly-type", live.live_hourly_series_by_type).orderBy("time", "event_type")


def live_type_counts(spark, tables_dir):
    return _live(spark, tables_dir, "live-types", live.live_type_counts).orderBy(F.desc("count"), "event_type")


def live_type_share(spark, tables_dir):
    return _live(spark, tables_dir, "live-share", live.live_type_share).orderBy(F.desc("count"), "event_type")


def live_top_users(spark, tables_dir):
    return _live(spark, tables_dir, "live-top", live.live_top_users).orderBy(F.desc("total_events"), "user_id")


def silver_stream_load(spark, tables_dir):
    """Stream every raw row into the typed table, quarantining bad rows; returns rows added."""
    ws = workspace(spark, tables_dir, "silver-stream")
    raw = raw_stream(spark, *stream_location(spark, tables_dir, "raw_events"))
    start_silver_stream(raw, ws.typed, f"{ws.root}/progress", ws.quarantine_path)
    return ws.typed.appended().select(*SILVER_COLUMNS)


def silver_stream_quarantine(spark, tables_dir):
    """The quarantine a streaming load leaves: raw_id, received_at, payload, rules."""
    ws = workspace(spark, tables_dir, "silver-stream-q")
    raw = raw_stream(spark, *stream_location(spark, tables_dir, "raw_events"))
    start_silver_stream(raw, ws.typed, f"{ws.root}/progress", ws.quarantine_path)
    return read_quarantine(spark, ws.quarantine_path)


def silver_stream_load_strict(spark, tables_dir):
    """Stream raw rows into the typed table, failing a micro-batch whole on any bad row.

    Returns the rows added before a failing batch stopped the stream. The bad
    rows of that batch are in the quarantine, which the logged error names.
    """
    ws = workspace(spark, tables_dir, "silver-stream-strict")
    raw = raw_stream(spark, *stream_location(spark, tables_dir, "raw_events"))
    try:
        start_silver_stream(raw, ws.typed, f"{ws.root}/progress", ws.quarantine_path, strict=True)
    except StreamingQueryException as stop:
        if BatchRejected.__name__ not in str(stop):
            raise
        log.warning("strict streaming load stopped: %s", stop)
    return ws.typed.appended().select(*SILVER_COLUMNS)
