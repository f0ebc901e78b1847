"""Incremental loads, positions, replays and crash recovery on small built tables.

The raw rows are made up for the test: ids 1..30, two of them (17 and 25)
deliberately broken; ids 1..10 were loaded before, position 10.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from eventlake.jobs import loads
from eventlake.operators.silver import silver_events
from eventlake.plans.chunks import chunk_plan
from eventlake.plans.load import LoadBlocked, TypedTable, incremental_load, invalid_raw_ids, insert_absent, run_summary
from eventlake.plans.position import PositionStore
from eventlake.schema import RAW_SCHEMA, SILVER_COLUMNS, TYPED_COLUMNS
from eventlake.session import new_run_dir
from eventlake.sources.tables import CHECKPOINT_SCHEMA, write_silver

BAD = {17, 25}
T0 = dt.datetime(2026, 6, 1)


def payload(i: int) -> str:
    if i == 17:
        return "{broken"
    ts = "2026-02-31T00:00:00Z" if i == 25 else (T0 + dt.timedelta(hours=i)).isoformat() + "Z"
    return json.dumps({"event_id": str(uuid.UUID(int=i)), "event_type": "login", "user_id": f"user_{i % 3}",
                       "session_id": str(uuid.UUID(int=1000 + i)), "timestamp": ts, "ip_address": "10.0.0.1",
                       "user_agent": "a", "page": "/login", "referrer": "/", "duration_ms": 300,
                       "error_code": None, "product_id": None, "amount": None})


@pytest.fixture
def setup(spark):
    raw = spark.createDataFrame([(i, T0, payload(i)) for i in range(1, 31)], RAW_SCHEMA)
    base = silver_events(raw.where("id <= 10")).select(*TYPED_COLUMNS)
    root = new_run_dir(spark, "test-load")
    seed = spark.createDataFrame([(1, 10, T0)], "id int, last_raw_id bigint, updated_at timestamp")
    table = TypedTable(spark, f"{root}/silver", base)
    positions = PositionStore(spark, f"{root}/position", seed)
    return raw, table, positions


def added_ids(table):
    return sorted(r.raw_id for r in table.appended().select("raw_id").collect())


def test_strict_load_stops_at_first_bad_chunk(setup):
    raw, table, positions = setup
    with pytest.raises(LoadBlocked) as stop:
        incremental_load(raw, table, positions, step=5)
    assert stop.value.bad_ids == [17]
    assert added_ids(table) == [11, 12, 13, 14, 15]
    assert positions.position() == 15


def test_skip_ids_reaches_newest(setup):
    raw, table, positions = setup
    incremental_load(raw, table, positions, step=5, skip_ids=invalid_raw_ids(raw))
    assert added_ids(table) == [i for i in range(11, 31) if i not in BAD]
    assert positions.position() == 30


def test_crash_between_write_and_record_is_absorbed(setup):
    raw, table, positions = setup

    def crash(unit, position):
        if unit == 1:
            raise RuntimeError("made-up crash")

    with pytest.raises(RuntimeError):
        incremental_load(raw, table, positions, step=5, skip_ids=invalid_raw_ids(raw), chunks_per_commit=1,
                         on_unit_written=crash)
    assert positions.position() == 15
    incremental_load(raw, table, positions, step=5, skip_ids=invalid_raw_ids(raw), chunks_per_commit=1)
    assert added_ids(table) == [i for i in range(11, 31) if i not in BAD]


def test_rewind_replays_without_doubling(setup):
    raw, table, positions = setup
    incremental_load(raw, table, positions, step=5, skip_ids=invalid_raw_ids(raw))
    positions.record(0)
    incremental_load(raw, table, positions, step=5, skip_ids=invalid_raw_ids(raw))
    assert added_ids(table) == [i for i in range(11, 31) if i not in BAD]
    assert table.read().count() == 28


def test_insert_absent_keeps_existing_rows(spark, setup):
    raw, table, positions = setup
    new = silver_events(raw).withColumn("user_agent", F.lit("changed"))
    out = insert_absent(new.unionByName(new), table)
    got = sorted(r.raw_id for r in out.collect())
    assert got == [i for i in range(11, 31) if i not in BAD]


@pytest.mark.parametrize("repeated", [False, True])
def test_merge_shuffles_new_rows_by_id_only_when_an_id_repeats(spark, setup, tmp_path, monkeypatch, repeated):
    raw, table, _ = setup
    odd = spark.createDataFrame([(31, T0, None), (32, None, ""), (None, T0, payload(33))], RAW_SCHEMA)
    raw = raw.unionByName(odd)
    if repeated:
        raw = raw.unionByName(raw.where("id IN (9, 12, 17, 20)"))
    held = table.base.unionByName(silver_events(raw.where("id = 20")).select(*TYPED_COLUMNS).withColumn("page", F.lit("/as-held")))
    for name, rows in (("raw_events", raw), ("web_events", held), ("etl_checkpoint", spark.createDataFrame([(1, 10, T0)], CHECKPOINT_SCHEMA))):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    plans = []

    def noted(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_silver(rows, path)

    monkeypatch.setattr(loads, "write_silver", noted)
    added = loads.insert_if_absent(spark, str(tmp_path))
    assert sorted(r.raw_id for r in added.collect()) == [i for i in range(11, 31) if i not in BAD | {20}]
    assert ("hashpartitioning(raw_id" in plans[0]) == repeated


def test_chunk_plan_and_summary(setup):
    raw, table, positions = setup
    plan = [(r.chunk, r.from_id, r.to_id, r.rows, r.bad_rows) for r in chunk_plan(raw, 10, 30, step=5).collect()]
    assert plan == [(0, 10, 15, 5, 0), (1, 15, 20, 5, 1), (2, 20, 25, 5, 1), (3, 25, 30, 5, 0)]
    s = run_summary(raw, table, 5, 30, step=5).first()
    assert (s.id_span, s.chunks, s.rows_read, s.rows_skipped, s.rows_present, s.rows_added) == (25, 5, 25, 2, 5, 18)


def test_position_store_versions(setup):
    _, _, positions = setup
    assert positions.position() == 10
    positions.record(3)
    positions.record(7)
    assert positions.position() == 7


def test_month_partitions_written(spark, setup):
    raw, table, _ = setup
    write_silver(silver_events(raw), table.path)
    months = {r.event_month for r in table.appended().select("event_month").distinct().collect()}
    assert months == {"2026-06"}
    assert table.appended().select(*SILVER_COLUMNS).count() == 28


def test_rebuild_replaces_table_and_restarts_live(spark, setup):
    from eventlake.operators import reports
    from eventlake.plans.load import rebuild
    from eventlake.sources.published import read_published
    from eventlake.sources.tables import read_silver
    from eventlake.streaming.live import restart_all
    raw, table, positions = setup
    assert rebuild(raw, table.path, positions) == 30 and positions.position() == 30
    rebuilt = read_silver(spark, table.path)
    assert sorted(r.raw_id for r in rebuilt.collect()) == [i for i in range(1, 31) if i not in BAD]
    results = restart_all(spark, table.path, table.path + "-live")
    live = read_published(spark, results["type_share"]).collect()
    assert sorted(map(tuple, live)) == sorted(map(tuple, reports.event_type_share(rebuilt).collect()))


def test_chunks_and_median_exact_for_large_ids(spark):
    from eventlake.operators.order_stats import kth_smallest, lower_median
    big = 2 ** 60
    ids = [big + i for i in (1, 2, 3, 101, 250)]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    assert lower_median(df, "id") == big + 3
    assert [kth_smallest(df, "id", k) for k in range(1, 6)] == ids
    from eventlake.plans.chunks import chunk_of
    got = [r.c for r in df.select(chunk_of(F.col("id"), big, 100).alias("c")).orderBy("id").collect()]
    assert got == [0, 0, 0, 1, 2]


def test_nothing_to_load_when_caught_up_or_empty(spark, setup):
    raw, table, positions = setup
    positions.record(30)
    report = incremental_load(raw, table, positions, step=5)
    assert report.position == 30 and added_ids(table) == []
    empty = raw.limit(0)
    report = incremental_load(empty, table, positions, step=5)
    assert report.to_id is None and added_ids(table) == []


def test_rerun_of_a_blocked_load_adds_nothing(setup):
    raw, table, positions = setup
    for _ in range(2):
        with pytest.raises(LoadBlocked) as stop:
            incremental_load(raw, table, positions, step=5)
        assert stop.value.bad_ids == [17]
    assert added_ids(table) == [11, 12, 13, 14, 15] and positions.position() == 15


def test_id_gaps_and_late_events(spark, setup):
    raw, table, positions = setup
    late = json.loads(payload(40))
    late["timestamp"] = "2025-01-15T08:00:00+02:00"
    gappy = raw.unionByName(spark.createDataFrame([(40, T0, json.dumps(late)), (95, T0, payload(95))], RAW_SCHEMA))
    incremental_load(gappy, table, positions, step=5, skip_ids=invalid_raw_ids(gappy))
    assert added_ids(table) == [i for i in range(11, 31) if i not in BAD] + [40, 95]
    assert positions.position() == 95
    row = table.appended().where("raw_id = 40").first()
    assert row.event_month == "2025-01" and row.timestamp == dt.datetime(2025, 1, 15, 6, 0)


@pytest.mark.parametrize("step,cpc", [(1, 1), (7, 2), (100, None)])
def test_loaded_rows_do_not_depend_on_batching(spark, setup, step, cpc):
    raw, table, positions = setup
    incremental_load(raw, table, positions, step=step, chunks_per_commit=cpc, skip_ids=invalid_raw_ids(raw))
    got = table.appended().select(*SILVER_COLUMNS).orderBy("raw_id").collect()
    want = silver_events(raw.where("id > 10")).select(*SILVER_COLUMNS).orderBy("raw_id").collect()
    assert got == want


def test_synthetic_events_do_not_depend_on_partitioning(spark):
    from eventlake.sources.synthetic import synthetic_events
    a = synthetic_events(spark, 2000, seed=5, num_partitions=1)
    b = synthetic_events(spark, 2000, seed=5, num_partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_position_history_spans_blocks(spark, monkeypatch):
    import eventlake.plans.position as pos
    monkeypatch.setattr(pos, "BLOCK", 2)
    store = PositionStore(spark, new_run_dir(spark, "test-blocks") + "/position")
    for v in (10, 20, 5, 40, 30):
        store.record(v)
    assert store.read()[2] == 5 and store.position() == 30
    assert spark.read.parquet(store.path).count() == 5


def test_rebuild_changes_names_differing_columns(spark, setup):
    from eventlake.operators.audit import rebuild_changes
    raw, table, _ = setup
    base = table.base
    changed = (base.withColumn("user_agent", F.when(F.col("raw_id") == 3, F.lit("old agent")).otherwise(F.col("user_agent")))
               .withColumn("event_type", F.when(F.col("raw_id") == 5, F.lit("LOGIN")).otherwise(F.col("event_type"))))
    extra = base.where("raw_id = 5").withColumn("page", F.lit("/old"))
    got = {r.raw_id: r.changed_columns for r in rebuild_changes(changed.unionByName(extra), raw).collect()}
    assert got == {3: ["user_agent"], 5: ["event_type", "page"]}
