"""Stored summaries, merged month files and published results, with failures in between."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventlake.jobs.loads import bronze_append, consecutive_scheduled_runs, erase_users, incremental_load_skip_ids, refresh_dashboard_summary, workspace
from eventlake.operators import reports
from eventlake.plans import stored as stored_aggregates
from eventlake.plans import summaries
from eventlake.plans.compaction import compact, month_files
from eventlake.plans.load import insert_absent
from eventlake.plans.loaded_ids import LoadedIds
from eventlake.plans.summaries import DashboardSummary, count_events
from eventlake.sources.published import KEPT, Publisher, read_published
from eventlake.sources.tables import read_silver, read_typed, replace_months, replaced_folders, silver_files, with_month, write_silver
from eventlake.streaming import live

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


class MadeUpFailure(RuntimeError):
    pass


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def failing(*args, **kwargs):
    raise MadeUpFailure


def stored(spark, path, loads=3):
    typed = with_month(read_typed(spark, TABLES + "/web_events.parquet"))
    for load in range(loads):
        write_silver(typed.where(F.col("id") % loads == load), path)
    return typed


def test_summary_equals_counting_the_table_after_each_load(spark, tmp_path, monkeypatch):
    home = str(tmp_path / "home")
    found = rows(refresh_dashboard_summary(spark, TABLES, home))
    ws = workspace(spark, TABLES, "summary", home)
    assert found == rows(count_events(ws.typed.read())) and ws.typed.appended().count()
    summary = DashboardSummary(spark, f"{home}/dashboard_summary")
    assert summary.refresh(ws.typed.parts()) == 0 and rows(summary.read()) == found

    bronze_append(spark, TABLES, n=40, home=home)
    incremental_load_skip_ids(spark, TABLES, home)
    ws = workspace(spark, TABLES, "summary", home)
    with monkeypatch.context() as broken:  # stops after the counts are written, before they are recorded
        broken.setattr(DashboardSummary, "_record", failing)
        with pytest.raises(MadeUpFailure):
            summary.refresh(ws.typed.parts())
    assert rows(summary.read()) == found
    assert summary.refresh(ws.typed.parts()) == 1
    assert rows(summary.read()) == rows(count_events(ws.typed.read())) != found
    for panel, report in ((summaries.hourly_series, reports.hourly_series), (summaries.event_type_share, reports.event_type_distribution),
                          (summaries.top_users, reports.top_users)):
        assert panel(summary.read()).collect() == report(ws.typed.read()).collect()


def test_summary_merges_its_parts_and_counts_afresh_after_months_are_replaced(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_aggregates, "MERGE_EVERY", 2)
    path, summary = str(tmp_path / "silver"), DashboardSummary(spark, str(tmp_path / "summary"))
    assert summary.refresh([]) == 0 and summary.read().count() == 0
    typed = with_month(read_typed(spark, TABLES + "/web_events.parquet"))
    for load in range(5):
        write_silver(typed.where(F.col("id") % 5 == load), path)
        assert summary.refresh([(read_silver(spark, path), silver_files(spark, path))])
        assert rows(summary.read()) == rows(count_events(read_silver(spark, path)))
    assert len(summary._state()[1]) == 1
    compact(spark, path)
    assert summary.refresh([(read_silver(spark, path), silver_files(spark, path))])
    assert rows(summary.read()) == rows(count_events(typed))


def test_merging_files_changes_no_row_and_is_done_once(spark, tmp_path):
    path = str(tmp_path / "silver")
    typed = stored(spark, path)
    before = {r.event_month: r.files for r in month_files(spark, path).collect()}
    expected = rows(typed.groupBy("event_month").count())
    merged = compact(spark, path).collect()
    assert [(r.event_month, r.rows) for r in merged] == expected
    assert all(r.files_before == before[r.event_month] and r.files_after == 1 for r in merged) and max(before.values()) == 3
    assert rows(read_silver(spark, path)) == rows(typed)
    folders = replaced_folders(spark, path)
    assert folders and compact(spark, path).where("files_before != files_after").count() == 0 and replaced_folders(spark, path) == folders
    write_silver(typed.limit(5), path)  # later loads add to the merged months
    assert read_silver(spark, path).count() == typed.count() + 5


def test_large_months_are_cut_by_time(spark, tmp_path):
    path = str(tmp_path / "silver")
    typed = stored(spark, path, 9)
    size = month_files(spark, path).agg(F.max("bytes")).first()[0]
    assert compact(spark, path, size // 3).agg(F.max("files_after")).first()[0] > 1
    spans = (read_silver(spark, path).groupBy("event_month", "_metadata.file_path").agg(F.min("timestamp").alias("a"), F.max("timestamp").alias("b"))
             .orderBy("event_month", "a").collect())
    assert all(x.b <= y.a for x, y in zip(spans, spans[1:]) if x.event_month == y.event_month)
    assert rows(read_silver(spark, path)) == rows(typed)


def test_a_month_of_busy_hours_is_cut_into_equal_files(spark, tmp_path):
    path = str(tmp_path / "silver")
    busy = F.timestamp_micros(F.lit(1_778_000_000_000_000) + F.col("id") * 1000)
    typed = with_month(read_typed(spark, TABLES + "/web_events.parquet").withColumn("timestamp", busy))
    for load in range(6):
        write_silver(typed.where(F.col("id") % 6 == load), path)
    size = month_files(spark, path).first()["bytes"]
    assert compact(spark, path, size // 3).first()["files_after"] == 4
    files = [r["count"] for r in read_silver(spark, path).groupBy("_metadata.file_path").count().collect()]
    assert max(files) <= 1.2 * sum(files) / 4
    assert rows(read_silver(spark, path)) == rows(typed)


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "silver")
    typed = stored(spark, path)
    bad = typed.withColumn("page", F.raise_error(F.lit("made-up failure")).cast("string"))
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception, match="made-up failure"):
            write_silver(bad, path, mode)
        assert rows(read_silver(spark, path)) == rows(typed)
    some = typed.where("event_month = '2026-05'")
    replace_months(some.limit(1), path, ["2026-05"])
    assert read_silver(spark, path).count() == typed.count() - some.count() + 1
    write_silver(some, path, "overwrite")
    assert rows(read_silver(spark, path)) == rows(some)


def test_readers_find_whole_results_while_new_ones_are_written(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path / "result"))
    with pytest.raises(FileNotFoundError):
        read_published(spark, publisher.path)
    for i in range(KEPT + 2):
        publisher.publish(spark.range(i + 1))
        reader = read_published(spark, publisher.path)
        with pytest.raises(Exception, match="made-up failure"):
            publisher.publish(spark.range(9).select(F.raise_error(F.lit("made-up failure"))))
        assert reader.count() == read_published(spark, publisher.path).count() == i + 1
    assert len(publisher.made) == KEPT


def test_runs_carry_on_from_each_other(spark, tmp_path):
    home = str(tmp_path / "home")
    start = workspace(spark, TABLES, "runs", home)
    top, position, held = start.raw.agg(F.max("id")).first()[0], start.positions.position(), start.typed.read().count()
    first, second, third = consecutive_scheduled_runs(spark, TABLES, home=home).collect()
    assert (first.first_new_id, first.last_new_id, second.first_new_id, second.last_new_id) == (top + 1, top + 500, top + 501, top + 1000)
    assert (first.from_id, first.to_id, second.from_id, second.to_id) == (position, top + 500, top + 500, top + 1000)
    assert first.typed_rows == held + first.rows_added and first.rows_added >= 500 == second.rows_added
    assert tuple(third) == (3, None, None, top + 1000, top + 1000, 0, second.typed_rows)


def test_loaded_ids_stand_for_the_typed_table(spark, tmp_path):
    home = str(tmp_path / "home")
    ws = workspace(spark, TABLES, "ids", home)
    assert isinstance(ws.typed.index, LoadedIds) and workspace(spark, TABLES, "ids").typed.index is None
    incremental_load_skip_ids(spark, TABLES, home)
    assert ws.typed.index.refresh(ws.typed.parts()) == 1  # the load's own write; what was there before is covered
    loaded = ws.typed.read()
    assert ws.typed.index.read().agg(F.sum(F.bitmap_count("ids"))).first()[0] == loaded.count()

    new = loaded.limit(50).unionByName(loaded.limit(1).withColumn("raw_id", F.lit(10**12)))
    new = new.unionByName(loaded.limit(1).withColumn("raw_id", F.lit(-5).cast("long")))
    for lo, hi in ((None, None), (-10, 10**12)):
        absent = insert_absent(new.unionByName(new), ws.typed, lo, hi)
        assert sorted(r.raw_id for r in absent.collect()) == [-5, 10**12]
    given = spark.range(5).withColumnRenamed("id", "raw_id")
    assert "web_events" not in ws.typed.index.absent(given)._jdf.queryExecution().executedPlan().toString()

    ws.positions.record(0)  # a replay of everything adds what lies below the old position, then nothing
    incremental_load_skip_ids(spark, TABLES, home)
    once = rows(ws.typed.read())
    ws.positions.record(0)
    incremental_load_skip_ids(spark, TABLES, home)
    assert rows(ws.typed.read()) == once and len({r[1] for r in once}) == len(once)


def test_top_users_stay_exact_from_changed_users_alone(spark, tmp_path):
    events = with_month(read_typed(spark, TABLES + "/web_events.parquet")).select("user_id", "timestamp", "event_type")
    landing = str(tmp_path / "landing")
    for run in range(3):
        events.where(F.col("timestamp").cast("long") % 3 == run).repartition(3).write.mode("append").parquet(landing)
        stream = live.typed_stream(spark, landing, max_files_per_trigger=1)
        live.live_top_users(stream, str(tmp_path / "top"), str(tmp_path / "progress"), k=4)
        top = reports.top_users(spark.read.parquet(landing), 4)
        assert read_published(spark, str(tmp_path / "top")).orderBy(F.desc("total_events"), "user_id").collect() == top.collect()
    # Fresh progress at the same place counts from the beginning.
    live.live_top_users(live.typed_stream(spark, landing), str(tmp_path / "top"), str(tmp_path / "other"), k=4)
    assert rows(read_published(spark, str(tmp_path / "top"))) == rows(top)


def test_erased_users_never_come_back(spark, tmp_path):
    home = str(tmp_path / "home")
    ws = workspace(spark, TABLES, "erase", home)
    raw, typed = ws.raw.collect(), ws.typed.read().collect()
    users = [r.user_id for r in reports.top_users(ws.typed.read()).collect()]

    def names(payload):
        try:
            held = json.loads(payload)
        except ValueError:
            held = None
        return {held.get("user_id")} if isinstance(held, dict) else {u for u in users if f'"{u}"' in payload}

    events = {r.id for r in raw if names(r.payload) & set(users)} | {r.raw_id for r in typed if r.user_id in users}
    expected = [("raw_events", r.id) for r in raw if r.id in events] + [("web_events", r.id) for r in typed if r.raw_id in events]
    position = ws.positions.position()
    assert rows(erase_users(spark, TABLES, home=home)) == sorted(expected, key=str)

    ws = workspace(spark, TABLES, "erase", home)
    assert ws.positions.position() == position
    assert rows(ws.raw) == sorted((tuple(r) for r in raw if r.id not in events), key=str)
    assert rows(ws.typed.read()) == sorted((tuple(r) for r in typed if r.raw_id not in events), key=str)
    assert erase_users(spark, TABLES, users, home).count() == 0
    everyone = [r[0] for r in workspace(spark, TABLES, "erase", home).typed.read().select("user_id").distinct().collect()]
    erase_users(spark, TABLES, everyone, home)
    arrived = bronze_append(spark, TABLES, n=3, home=home).agg(F.max("id")).first()[0]
    assert arrived == max(r.id for r in raw) + 3
    incremental_load_skip_ids(spark, TABLES, home)
    assert not {r[0] for r in workspace(spark, TABLES, "erase", home).typed.read().select("raw_id").collect()} & events
