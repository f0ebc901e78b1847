"""Sketch estimates against exact counts, live results against batch, payload round trips.

The events are made up for the test, with one user holding a third of all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlake.operators import reports
from eventlake.operators.approx import approx_distinct_users_by_hour, approx_top_users
from eventlake.operators.audit import typed_to_payload
from eventlake.operators.silver import silver_events
from eventlake.schema import RAW_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA
from eventlake.sources.bronze import stamp_ids
from eventlake.sources.synthetic import synthetic_events
from eventlake.sources.published import read_published
from eventlake.streaming import live
from tests.conftest import tables

T0 = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string")))
        .alias("user_id"),
        (F.lit(T0) + F.make_interval(hours=(F.col("id") % 50).cast("int"))).alias("timestamp"),
    )
    return df.repartition(16)


def test_approx_top_users_within_bound(skewed):
    n = skewed.count()
    exact = {r.user_id: r.total_events for r in reports.user_event_counts(skewed).collect()}
    top = approx_top_users(skewed, counters=200).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert top[0].user_id == "hot"
    for r in top:
        assert abs(r.est_events - exact[r.user_id]) <= 0.001 * n * 10
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {u for u, c in exact.items() if c > tenth + 0.002 * n * 10}
    assert must <= {r.user_id for r in top}


def test_approx_distinct_users_close_to_exact(skewed):
    exact = {r.time: r.users for r in reports.distinct_users_by_hour(skewed).collect()}
    est = {r.time: r.est_users for r in approx_distinct_users_by_hour(skewed).collect()}
    assert est.keys() == exact.keys()
    for t, e in exact.items():
        if e < 100:
            assert est[t] == e
        else:
            assert abs(est[t] - e) <= 0.05 * e


def test_top_k_per_group_exact_under_skew(spark, skewed):
    from eventlake.operators.topk import top_k_per_group
    counts = skewed.groupBy(F.lit("g").alias("g"), "user_id").agg(F.count("*").alias("c"))
    got = [r.user_id for r in top_k_per_group(counts, ["g"], [F.desc("c"), F.asc("user_id")], "user_id", 5, salts=7)
           .orderBy("rank").collect()]
    want = [r.user_id for r in counts.orderBy(F.desc("c"), "user_id").limit(5).collect()]
    assert got == want


def test_live_results_equal_batch(spark):
    src = tables("sf0.001")
    work = tempfile.mkdtemp(prefix="eventlake-live-")
    try:
        events = live.typed_stream(spark, src, glob="web_events.parquet", max_files_per_trigger=1)
        live.live_type_share(events, f"{work}/share", f"{work}/ck1")
        typed = spark.read.schema(TYPED_SCHEMA).parquet(os.path.join(src, "web_events.parquet"))
        got = sorted(tuple(r) for r in read_published(spark, f"{work}/share").collect())
        want = sorted(tuple(r) for r in reports.event_type_share(typed).collect())
        assert got == want
        events = live.typed_stream(spark, src, glob="web_events.parquet")
        live.live_top_users(events, f"{work}/top", f"{work}/ck2")
        got = [tuple(r) for r in read_published(spark, f"{work}/top").orderBy(F.desc("total_events"), "user_id").collect()]
        assert got == [tuple(r) for r in reports.top_users(typed).collect()]
    finally:
        shutil.rmtree(work)


def test_typed_rows_round_trip_through_payloads(spark):
    typed = spark.read.schema(TYPED_SCHEMA).parquet(os.path.join(tables("sf0.001"), "web_events.parquet"))
    rendered = typed_to_payload(typed)
    raw = rendered.select("id", F.lit(T0).alias("received_at"), "payload")
    back = silver_events(raw.select(*RAW_SCHEMA.fieldNames()))
    cols = [c for c in TYPED_COLUMNS if c not in ("id", "raw_id")]
    assert back.count() == typed.count()
    assert typed.select("id", *cols).exceptAll(back.select("id", *cols)).count() == 0


def test_stamp_ids_dense_and_unique(spark):
    df = spark.range(1000).repartition(7).select(F.col("id").alias("x"))
    ids = [r.id for r in stamp_ids(df, 41).select("id").collect()]
    assert sorted(ids) == list(range(42, 1042))


def test_synthetic_events_are_seeded(spark):
    a = synthetic_events(spark, 500, seed=3)
    b = synthetic_events(spark, 500, seed=3)
    assert a.count() == 500 and a.exceptAll(b).count() == 0


def test_adhoc_sql_binds_named_parameters(spark):
    from eventlake.jobs import reports as R
    d = tables("sf0.001")
    got = R.adhoc_sql(spark, d, "SELECT COUNT(*) AS n FROM events WHERE event_type = :t", {"t": "login"}).first().n
    want = spark.read.parquet(f"{d}/web_events.parquet").where("event_type = 'login'").count()
    assert got == want
