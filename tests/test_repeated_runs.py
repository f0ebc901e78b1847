"""Jobs that share a lasting folder carry on from each other."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlake.jobs.loads import bronze_append, incremental_load_skip_ids, workspace
from eventlake.plans.chunks import upper_bound

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_second_load_adds_only_new_arrivals(spark, tmp_path):
    home = str(tmp_path / "home")
    first = {r.raw_id for r in incremental_load_skip_ids(spark, TABLES, home).select("raw_id").collect()}
    again = [r.raw_id for r in incremental_load_skip_ids(spark, TABLES, home).select("raw_id").collect()]
    assert first and sorted(again) == sorted(first)

    arrived = {r.id for r in bronze_append(spark, TABLES, n=50, home=home).collect()}
    later = [r.raw_id for r in incremental_load_skip_ids(spark, TABLES, home).select("raw_id").collect()]
    assert len(arrived) == 50 and sorted(later) == sorted(first | arrived)


def test_two_appends_never_share_an_id(spark, tmp_path):
    home = str(tmp_path / "home")
    bronze_append(spark, TABLES, n=30, home=home)
    both = bronze_append(spark, TABLES, n=20, home=home)
    assert both.count() == both.select("id").distinct().count() == 50


def test_every_finished_chunk_leaves_its_position(spark, tmp_path):
    home = str(tmp_path / "home")
    start = workspace(spark, TABLES, "chunks", home).positions.position()
    rows = incremental_load_skip_ids(spark, TABLES, home)
    top = rows.agg(F.max("raw_id")).first()[0]
    recorded = {r.last_raw_id for r in spark.read.parquet(f"{home}/position").collect()}
    newest = workspace(spark, TABLES, "chunks", home).positions.position()
    chunks = {(r.raw_id - start - 1) // 100 for r in rows.select("raw_id").collect()}
    assert newest >= top and {upper_bound(k, start, newest, 100) for k in chunks} <= recorded
