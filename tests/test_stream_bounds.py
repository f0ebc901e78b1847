"""Micro-batches bounded by bytes, ids stamped by many tasks, and row numbers over ranges."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.jobs.loads import workspace
from eventlake.operators.order_stats import with_row_number
from eventlake.operators.silver import bad_rows, silver_events, typed_and_checked
from eventlake.plans.quarantine import read_quarantine
from eventlake.session import shared_dir
from eventlake.sources.tables import read_raw
from eventlake.streaming import silver_stream
from eventlake.streaming.ingest import start_file_ingest
from eventlake.streaming.silver_stream import raw_stream, start_silver_stream

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def landed(ws, parts=6):
    """All raw rows in files by id; rows that break a rule are all in the last file to land."""
    bad = typed_and_checked(ws.raw).where(F.size("violations") > 0).select(F.col("raw_id").alias("id"))
    clean = ws.raw.join(bad, "id", "left_anti")
    for part in range(parts):
        clean.where(F.col("id") % parts == part).coalesce(1).write.mode("append").parquet(f"{ws.root}/landing")
    ws.raw.join(bad, "id", "left_semi").coalesce(1).write.mode("append").parquet(f"{ws.root}/landing")
    return f"{ws.root}/landing", clean


@pytest.mark.parametrize("strict", [False, True])
def test_a_first_start_makes_several_batches_and_keeps_the_clean_ones(spark, tmp_path, strict):
    ws = workspace(spark, TABLES, "bounded", str(tmp_path / "home"))
    landing, clean = landed(ws)
    stages = [f for f in os.listdir(shared_dir(spark).removeprefix("file:")) if "stream-batch" in f]
    stream = raw_stream(spark, landing, max_bytes_per_trigger=1)  # every file is larger, so each is a batch
    progress = f"{ws.root}/progress"
    if strict:
        with pytest.raises(StreamingQueryException, match="BatchRejected"):
            start_silver_stream(stream, ws.typed, progress, ws.quarantine_path, strict=True)
    else:
        start_silver_stream(stream, ws.typed, progress, ws.quarantine_path)
    assert len([f for f in os.listdir(f"{progress}/commits") if f.isdigit()]) == (6 if strict else 7)
    held = ws.typed.base.select("raw_id")
    expected = silver_events(clean).join(held, "raw_id", "left_anti").select("raw_id")
    assert sorted(ws.typed.appended().select("raw_id").collect()) == sorted(expected.collect())
    assert [f for f in os.listdir(shared_dir(spark).removeprefix("file:")) if "stream-batch" in f] == stages


def test_valid_and_bad_rows_of_a_batch_are_read_apart(spark, tmp_path, monkeypatch):
    ws = workspace(spark.newSession(), TABLES, "apart", str(tmp_path / "home"))
    # Made up for the test: payloads that are missing, empty or broken, and rows that arrive twice.
    odd = ws.spark.createDataFrame([(10**6, None, None), (10**6 + 1, None, ""), (10**6 + 2, None, "{broken")], ws.raw.schema)
    raw = ws.raw.unionByName(odd).unionByName(odd).unionByName(ws.raw.where("id % 7 = 0"))
    plans = []

    def noted(step):
        def run(*args):
            plans.extend(arg._jdf.queryExecution().executedPlan().toString() for arg in args if isinstance(arg, DataFrame))
            return step(*args)
        return run

    for step in (silver_stream.insert_absent, silver_stream.append_quarantine):
        monkeypatch.setattr(silver_stream, step.__name__, noted(step))
    silver_stream.load_batch(raw, ws.typed, ws.quarantine_path)
    # Folders of the other kind aren't opened.
    assert [re.search(r"PartitionFilters: \[isnotnull\(bad#\d+\), (NOT )?bad#", plan)[1] for plan in plans] == [None, "NOT "]

    def rows(frame):
        return sorted(map(tuple, frame.select(sorted(frame.columns)).collect()), key=str)

    assert rows(ws.typed.appended()) == rows(silver_events(ws.raw).join(ws.typed.base.select("raw_id"), "raw_id", "left_anti"))
    assert rows(read_quarantine(ws.spark, ws.quarantine_path)) == rows(bad_rows(ws.raw.unionByName(odd)))


@pytest.mark.parametrize("ids", [[5, None, -3, 9, 9], [None], []])
def test_the_id_range_of_a_batch_is_known_once_it_is_written(spark, tmp_path, ids):
    ws = workspace(spark.newSession(), TABLES, "range", str(tmp_path / "home"))
    raw = ws.spark.createDataFrame([(i, None, "{}") for i in ids], ws.raw.schema)
    staged, lowest, highest = silver_stream._staged(typed_and_checked(raw), str(tmp_path / "stage"))
    assert (lowest, highest) == ((-3, 9) if 5 in ids else (None, None))
    assert staged.count() == len(ids)
    silver_stream.load_batch(raw.where("id IS NULL"), ws.typed, ws.quarantine_path)  # without ids there is nothing to load
    assert ws.typed.appended().count() == 0 == read_quarantine(ws.spark, ws.quarantine_path).count()


def test_ids_are_dense_over_batches_of_many_files(spark, tmp_path):
    ws = workspace(spark, TABLES, "ingest", str(tmp_path / "home"))
    landing, raw = f"{ws.root}/landing", f"{ws.root}/raw"
    ws.raw.repartition(9).select("received_at", "payload").write.parquet(landing)
    start_file_ingest(spark, landing, raw, f"{ws.root}/progress", max_files_per_trigger=4)
    found = read_raw(spark, raw)
    n = ws.raw.count()
    assert sorted(r.id for r in found.select("id").collect()) == list(range(1, n + 1))
    assert found.select("received_at", "payload").exceptAll(ws.raw.select("received_at", "payload")).count() == 0


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_row_numbers_follow_the_order(spark, width):
    values = [-7, -3, -1, 0, 2, 3, 4, 90, 2**40]
    rows = spark.createDataFrame([(v, "kept") for v in reversed(values)], "v long, other string")
    found = with_row_number(rows, "v", "place", width).orderBy("v").collect()
    assert [tuple(r) for r in found] == [(v, "kept", i) for i, v in enumerate(values, 1)]
