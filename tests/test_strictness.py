"""Exact and strict reading of odd values, tables of several files, and time ranges in UTC."""

import datetime as dt
import json
import os
import time
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.jobs import streams
from eventlake.operators import fields, reports
from eventlake.sources.synthetic import synthetic_events
from eventlake.sources.tables import write_silver

DATA = Path(os.environ["TEST_DATA_DIR"])


def raw(spark, *payloads):
    rows = [(i, dt.datetime(2026, 4, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "id long, received_at timestamp, payload string")


def test_a_final_newline_makes_values_invalid(spark):
    given = raw(spark, json.dumps({
        "event_id": "0123456789abcdef0123456789abcdef\n", "timestamp": "2026-04-01T00:00:00Z\n", "ip_address": "1.2.3.4\n"}))
    assert fields.canonical_uuids(given).first().event_id is None
    assert fields.event_times(given).first().event_time is None
    assert fields.ip_addresses(given).first().family == "invalid"


@pytest.mark.parametrize(("written", "amount"), [
    ("1.00499999999999999999", "1.00"), ("99999999.9949999999", "99999999.99"), ("1.005", "1.01"), ("-2.5e0", "-2.50"),
    ("123456789012345678901234567890", None)])
def test_amounts_are_rounded_once(spark, written, amount):
    found = fields.numeric_casts(raw(spark, f'{{"amount": {written}}}')).first().amount
    assert found == (amount and Decimal(amount))


def test_number_text_is_that_of_the_top_level_key(spark):
    given = raw(spark, '{"amount": 1.50, "meta": {"amount": 1.5}}', '{"meta": [{"amount": 1.500, "x": {"y": "}"}}], "page": "a{b", "amount": 1.50}',
                '{"amount": 1.5e0}')
    assert [r.amount for r in fields.payload_fields(given).orderBy("raw_id").collect()] == ["1.50", "1.50", "1.5e0"]


def test_streams_give_the_same_rows_for_one_file_and_for_a_folder(spark, tmp_path):
    one = str(DATA / "sf0.001")
    for name in ("raw_events", "web_events", "etl_checkpoint"):
        spark.read.parquet(f"{one}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.live_type_counts, streams.silver_stream_load, streams.silver_stream_quarantine):
        single, several = job(spark, one), job(spark, str(tmp_path))
        columns = [c for c in single.columns if c != "id"]
        assert single.count() > 0
        assert single.select(columns).exceptAll(several.select(columns)).count() == 0
        assert several.count() == single.count()


@pytest.mark.parametrize("zone", ["Asia/Seoul", "America/New_York"])
def test_latest_hour_is_utc_wherever_the_caller_is(spark, monkeypatch, zone):
    events = spark.sql("SELECT timestamp'2026-04-30 23:10:00Z' AS timestamp, 'login' AS event_type, '2026-04' AS event_month")
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        end = reports.latest_hour_end(events)
        assert end == dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
        there = dt.timezone(dt.timedelta(hours=9))
        start = dt.datetime(2026, 5, 1, 0, 0, tzinfo=there)
        assert reports.trailing_window(events, dt.datetime(2026, 5, 2, tzinfo=there), dt.timedelta(days=1)).count() == 1
        assert start < end
    finally:
        monkeypatch.undo()
        time.tzset()


def test_written_timestamps_have_statistics(spark, tmp_path):
    events = spark.sql("SELECT timestamp'2026-04-30 23:10:00Z' AS timestamp, '2026-04' AS event_month")
    write_silver(events, f"{tmp_path}/silver")
    footer = pq.ParquetFile(next((tmp_path / "silver").rglob("*.parquet"))).metadata
    assert footer.row_group(0).column(0).statistics.has_min_max


def test_no_synthetic_events_keep_their_columns(spark):
    assert synthetic_events(spark, 0).columns == synthetic_events(spark, 1).columns
    assert synthetic_events(spark, 0).agg(F.count("*")).first()[0] == 0
