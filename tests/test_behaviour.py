"""Visits, purchase sources and page figures on built rows with one busy user, ties, nulls and exact borders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from eventlake.operators.behaviour import page_views_and_errors, purchase_sources, referring_site, user_visits

START = dt.datetime(2026, 4, 30, 22, 0, tzinfo=dt.timezone.utc)
HALF_HOUR = dt.timedelta(minutes=30)
ROW = "id long, user_id string, timestamp timestamp, event_type string, page string, referrer string, duration_ms int, amount decimal(10,2)"


def events(spark, seed=3, n=900):
    """A third of all rows belong to one user; many events share a time or lie exactly a pause apart."""
    made = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(minutes=made.choice([0, 10, 15, 30, 45]) + 30 * made.randrange(400), microseconds=made.choice([0, 0, 0, 1]))
        rows.append((i, made.choice(["busy", "busy", *"abcd"]), at, made.choice(["page_view", "purchase", "error"]),
                     made.choice([None, "/a", "/a?x=1", "/b"]), made.choice([None, "/cart", "https://One.example/x", "http://two.example?q"]),
                     made.choice([None, 1, 255, 256, 257, 5000]), made.choice([None, Decimal("1.25"), Decimal("-2.00")])))
    made.shuffle(rows)
    return rows, spark.createDataFrame(rows, ROW)


def by_user(rows):
    held = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        held[row[1]].append(row)
    return held


def utc(row):
    return tuple(v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


def test_visits_equal_walking_through_each_users_events(spark):
    rows, frame = events(spark)
    expected = []
    for user, held in by_user(rows).items():
        visit = []
        for row in [*held, None]:
            if visit and (row is None or row[2] - visit[-1][2] > HALF_HOUR):
                expected.append((user, visit[0][2], visit[-1][2], len(visit), visit[0][4], sum(r[3] == "purchase" for r in visit)))
                visit = []
            visit.append(row)
    found = user_visits(frame.repartition(5))
    assert found.columns == ["user_id", "visit_start", "visit_end", "events", "landing_page", "purchases"]
    assert sorted(map(utc, found.collect()), key=str) == sorted(expected, key=str)


def test_purchases_go_to_the_latest_referral_within_the_time(spark):
    rows, frame = events(spark)
    within = dt.timedelta(hours=3)
    expected = defaultdict(lambda: [0, Decimal(0)])
    for held in by_user(rows).values():
        for row in held:
            if row[3] != "purchase":
                continue
            earlier = [r for r in held if r[5] and "://" in r[5] and row[2] - within <= r[2] <= row[2]]
            site = {"h": "two.example", "s": "one.example"}["s" if "One" in earlier[-1][5] else "h"] if earlier else None
            expected[site][0] += 1
            expected[site][1] += row[7] or 0
    assert {r.site: [r.purchases, r.revenue] for r in purchase_sources(frame, within).collect()} == expected


def test_percentiles_equal_sorting_each_pages_times(spark):
    rows, frame = events(spark)
    expected = {}
    for page in ("/a", "/b"):
        held = [r for r in rows if r[4] and r[4].split("?")[0] == page]
        times = sorted(r[6] for r in held if r[3] == "page_view" and r[6] is not None)
        expected[page] = (sum(r[3] == "page_view" for r in held), sum(r[3] == "error" for r in held),
                          *[times[-(-len(times) * p // 100) - 1] for p in (50, 95)])
    assert {r[0]: tuple(r)[1:] for r in page_views_and_errors(frame).collect()} == expected


def test_empty_tables_and_odd_referrers(spark):
    _, frame = events(spark, n=3)
    for report in (user_visits, purchase_sources, page_views_and_errors):
        assert report(frame.limit(0)).count() == 0
    odd = ["a://B.c", "://", "/x?u=http://y", "x", "", "http://é.Com#z", "a\nb://c", None]
    sites = spark.createDataFrame([(o,) for o in odd], "r string").select(referring_site(F.col("r")))
    assert [r[0] for r in sites.collect()] == ["b.c", "", None, None, None, "é.com", "c", None]
