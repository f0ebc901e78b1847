"""Laws that tie the jobs to each other over whole tables: sums, splits and equalities."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.jobs import loads as L
from eventlake.jobs import reports as R
from eventlake.jobs import streams as S
from tests.conftest import tables

SCALES = ["odd", "sf0.01"]
UTC = dt.timezone.utc


def _set(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_run_summary_matches_the_load(spark, scale):
    d = tables(scale)
    s = L.load_run_summary(spark, d).first()
    assert s.rows_read == s.rows_skipped + s.rows_present + s.rows_added
    assert s.id_span >= s.rows_read
    assert L.incremental_load_skip_ids(spark, d).count() == s.rows_added
    chunks = L.backfill_chunks(spark, d)
    agg = chunks.agg(F.count("*").alias("n"), F.sum("rows").alias("rows"), F.sum("bad_rows").alias("bad")).first()
    assert (agg.n, agg.rows or 0, agg.bad or 0) == (s.chunks, s.rows_read, s.rows_skipped)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_holds_exactly_the_rows_with_violations(spark, scale):
    d = tables(scale)
    v = R.schema_violations(spark, d)
    q = L.quarantine_bad_rows(spark, d)
    assert _set(q, "raw_id") == _set(v.select("raw_id").distinct(), "raw_id")
    rules = {r.raw_id: r.rules for r in q.collect()}
    for r in v.groupBy("raw_id").agg(F.array_sort(F.collect_set("rule")).alias("rules")).collect():
        assert rules[r.raw_id] == r.rules


@pytest.mark.parametrize("scale", SCALES)
def test_violation_counts_sum(spark, scale):
    d = tables(scale)
    total = R.violation_counts(spark, d).agg(F.sum("bad_rows")).first()[0] or 0
    assert total == R.schema_violations(spark, d).distinct().count()


@pytest.mark.parametrize("scale", SCALES)
def test_valid_rows_are_exactly_those_without_violations(spark, scale):
    d = tables(scale)
    silver = R.silver_events(spark, d)
    raw_n = spark.read.parquet(f"{d}/raw_events.parquet").count()
    bad_n = R.schema_violations(spark, d).select("raw_id").distinct().count()
    assert silver.count() == raw_n - bad_n
    assert L.rebuild_silver(spark, d).count() == silver.count()


@pytest.mark.parametrize("scale", SCALES)
def test_replay_and_stream_add_the_same_rows(spark, scale):
    d = tables(scale)
    replay = _set(L.rewind_and_replay(spark, d), "raw_id")
    assert replay == _set(S.silver_stream_load(spark, d), "raw_id")
    assert len(replay) == len(set(replay))


@pytest.mark.parametrize("scale", SCALES)
def test_breakdowns_sum_to_their_totals(spark, scale):
    d = tables(scale)
    by_month = R.type_counts_by_month(spark, d).groupBy("event_month").agg(F.sum("count").alias("rows"))
    assert _set(by_month, "event_month", "rows") == _set(L.monthly_partitions(spark, d), "event_month", "rows")
    by_hour = R.hourly_series_by_type(spark, d).groupBy("time").agg(F.sum("count").alias("count"))
    assert _set(by_hour, "time", "count") == _set(R.hourly_series(spark, d), "time", "count")
    by_user = R.user_type_counts(spark, d).groupBy("user_id").agg(F.sum("count").alias("total_events"))
    assert _set(by_user, "user_id", "total_events") == _set(R.user_event_counts(spark, d), "user_id", "total_events")


@pytest.mark.parametrize("scale", SCALES)
def test_adjacent_ranges_add_up(spark, scale):
    d = tables(scale)
    a, b, c = (dt.datetime(2026, 6, day, tzinfo=UTC) for day in (1, 4, 8))

    def counts(lo, hi):
        return {r.event_type: r["count"] for r in R.range_type_counts(spark, d, lo, hi).collect()}

    whole, left, right = counts(a, c), counts(a, b), counts(b, c)
    assert whole == {k: left.get(k, 0) + right.get(k, 0) for k in set(left) | set(right)}
    assert counts(c, a) == {}


@pytest.mark.parametrize("scale", SCALES)
def test_live_equals_batch(spark, scale):
    d = tables(scale)
    assert _set(S.live_hourly_series(spark, d), "time", "count") == _set(R.hourly_series(spark, d), "time", "count")
    assert _set(S.live_type_share(spark, d), "event_type", "count", "percentage") == \
        _set(R.event_type_share(spark, d), "event_type", "count", "percentage")
    assert [tuple(r) for r in S.live_top_users(spark, d).collect()] == [tuple(r) for r in R.top_users(spark, d).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_sketches_within_stated_bounds(spark, scale):
    d = tables(scale)
    n = spark.read.parquet(f"{d}/web_events.parquet").count()
    exact = {r.user_id: r.total_events for r in R.user_event_counts(spark, d).collect()}
    top = R.approx_top_users(spark, d).collect()
    assert len(top) == min(10, len(exact))
    for r in top:
        assert abs(r.est_events - exact[r.user_id]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert {u for u, c in exact.items() if c > tenth + 0.002 * n} <= {r.user_id for r in top}
    users = {r.time: r.users for r in R.distinct_users_by_hour(spark, d).collect()}
    est = {r.time: r.est_users for r in R.approx_distinct_users_by_hour(spark, d).collect()}
    assert est.keys() == users.keys()
    for t, u in users.items():
        assert est[t] == u if u < 100 else abs(est[t] - u) <= 0.05 * u


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_statuses(spark, scale):
    d = tables(scale)
    rec = L.load_reconciliation(spark, d)
    statuses = {r.status for r in rec.select("status").distinct().collect()}
    assert statuses <= {"missing", "invalid", "ahead", "orphan", "repeated"}
    rep = _set(rec.where("status = 'repeated'"), "raw_id")
    typed = spark.read.parquet(f"{d}/web_events.parquet")
    assert rep == _set(typed.groupBy("raw_id").count().where("count > 1"), "raw_id")


def test_payload_round_trip_whole_table(spark):
    d = tables("sf0.01")
    rendered = R.silver_to_payload(spark, d)
    typed = spark.read.parquet(f"{d}/web_events.parquet")
    assert rendered.count() == typed.count()
    from eventlake.operators.silver import silver_events
    back = silver_events(rendered.select("id", F.lit(None).cast("timestamp").alias("received_at"), "payload"))
    cols = ["event_id", "event_type", "user_id", "session_id", "timestamp", "ip_address", "user_agent", "page",
            "referrer", "duration_ms", "error_code", "product_id", "amount"]
    assert back.count() == typed.count()
    assert typed.select("id", *cols).exceptAll(back.select("id", *cols)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_stream_quarantine_and_live_by_type(spark, scale):
    d = tables(scale)
    assert _set(S.silver_stream_quarantine(spark, d), "raw_id", "payload", "rules") == \
        _set(L.quarantine_bad_rows(spark, d), "raw_id", "payload", "rules")
    assert _set(S.live_hourly_series_by_type(spark, d), "time", "event_type", "count") == \
        _set(R.hourly_series_by_type(spark, d), "time", "event_type", "count")


@pytest.mark.parametrize("scale", SCALES)
def test_jdbc_round_trip_is_exact(spark, scale):
    from eventlake.schema import TYPED_SCHEMA
    d = tables(scale)
    back = R.jdbc_roundtrip(spark, d)
    typed = spark.read.schema(TYPED_SCHEMA).parquet(f"{d}/web_events.parquet")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in typed.schema]
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_bronze_append_continues_ids_and_round_trips(spark):
    from eventlake.operators.silver import silver_events
    from eventlake.sources.synthetic import synthetic_events
    d = tables("sf0.01")
    top = spark.read.parquet(f"{d}/raw_events.parquet").agg(F.max("id")).first()[0]
    appended = L.bronze_append(spark, d)
    assert sorted(r.id for r in appended.select("id").collect()) == list(range(top + 1, top + 1001))
    parsed = silver_events(appended)
    assert parsed.count() == 1000
    cols = ["event_id", "event_type", "user_id", "session_id", "timestamp", "ip_address", "user_agent", "page",
            "referrer", "duration_ms", "error_code", "product_id", "amount"]
    gen = synthetic_events(spark, 1000, seed=7).select((F.col("row_index") + top + 1).alias("raw_id"), *cols)
    assert gen.exceptAll(parsed.select("raw_id", *cols)).count() == 0


def test_generated_events_fit_their_shapes(spark):
    from eventlake.operators.audit import event_shape_check
    from eventlake.sources.synthetic import synthetic_events
    gen = synthetic_events(spark, 5000, seed=1).withColumn("id", F.col("row_index")).withColumn("raw_id", F.col("row_index"))
    assert event_shape_check(gen).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_scheduled_run_counts_old_loaded_and_new_rows(spark, scale):
    d = tables(scale)
    share = L.scheduled_run_report(spark, d)
    total = share.agg(F.sum("count")).first()[0]
    typed = spark.read.parquet(f"{d}/web_events.parquet").count()
    assert total == typed + L.incremental_load_skip_ids(spark, d).count() + 500


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_equals_brute_force(spark, scale):
    d = tables(scale)
    p = L.current_load_position(spark, d).first().last_raw_id
    raw_ids = {r.id for r in spark.read.parquet(f"{d}/raw_events.parquet").select("id").collect()}
    typed_rows = [r.raw_id for r in spark.read.parquet(f"{d}/web_events.parquet").select("raw_id").collect()]
    held = {}
    for i in typed_rows:
        held[i] = held.get(i, 0) + 1
    invalid = {r.raw_id for r in R.schema_violations(spark, d).select("raw_id").distinct().collect()}
    want = set()
    for i in raw_ids:
        if i <= p and i not in held:
            want.add((i, "invalid" if i in invalid else "missing", 0))
    for i, n in held.items():
        if i > p:
            want.add((i, "ahead", n))
        if i not in raw_ids:
            want.add((i, "orphan", n))
        if n > 1:
            want.add((i, "repeated", n))
    got = {(r.raw_id, r.status, r.silver_rows) for r in L.load_reconciliation(spark, d).collect()}
    assert got == want
