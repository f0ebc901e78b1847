"""Payload parsing and the schema rules, on small raw rows built here.

Every payload below is made up for the test; several are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from eventlake.functions.times import INSTANT_PATTERN
from eventlake.operators import fields, silver
from eventlake.schema import RAW_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, 12, 0, 0)
U1 = "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11"
U1_CANON = U1.lower()
S1 = "{b1eebc999c0b4ef8bb6d6bb9bd380a12}"
S1_CANON = "b1eebc99-9c0b-4ef8-bb6d-6bb9bd380a12"


def event(**over):
    base = {"event_id": U1, "event_type": "page_view", "user_id": "user_1", "session_id": S1,
            "timestamp": "2026-06-01T11:59:00Z", "ip_address": "10.0.0.1", "user_agent": "agent",
            "page": "/home", "referrer": None, "duration_ms": 120, "error_code": None,
            "product_id": None, "amount": None}
    base.update(over)
    return json.dumps(base)


ROWS = [
    (1, event()),
    (2, "not json"),
    (3, "[1, 2]"),
    (4, event(user_id=None)),
    (5, event(event_id="zzzz")),
    (6, event(timestamp="2026-02-30T10:00:00Z")),
    (7, event(ip_address="300.1.1.1")),
    (8, event(ip_address="2001:DB8::1/64")),
    (9, event(duration_ms="  42 ")),
    (10, event(duration_ms=1.5)),
    (11, event(error_code=40000)),
    (12, event(amount="1.005")),
    (13, event(amount=-1.005)),
    (14, event(amount="1e9")),
    (15, event(event_type="x" * 50 + "   ")),
    (16, event(event_type="x" * 51)),
    (17, event(timestamp="2026-05-01T08:59:59+09:00")),
    (18, event(timestamp="2026-06-01 10:00:00.1234567")),
    (19, event() + " trailing"),
    (20, '{"event_id": "x", "event_id": "' + U1 + '", "event_type": "login", "user_id": "u", '
         '"session_id": "' + S1 + '", "timestamp": "2026-06-01T00:00:00Z", "extra": {"a": 1}}'),
    (21, ""),
    (22, event(event_type=" LOGIN ", user_id="USER_1 ")),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(i, T0, p) for i, p in ROWS], RAW_SCHEMA)


def test_violations_name_row_column_and_rule(raw):
    got = {(r.raw_id, r.column_name, r.rule) for r in silver.schema_violations(raw).collect()}
    assert got == {
        (2, None, "malformed"), (3, None, "malformed"), (19, None, "malformed"), (21, None, "malformed"),
        (4, "user_id", "required"),
        (5, "event_id", "uuid"),
        (6, "timestamp", "timestamp"),
        (7, "ip_address", "inet"),
        (10, "duration_ms", "integer"),
        (11, "error_code", "smallint"),
        (14, "amount", "numeric"),
        (16, "event_type", "length"),
    }


def test_silver_rows_are_typed_and_canonical(raw):
    rows = {r.raw_id: r for r in silver.silver_events(raw).collect()}
    assert sorted(rows) == [1, 8, 9, 12, 13, 15, 17, 18, 20, 22]
    r1 = rows[1]
    assert (r1.event_id, r1.session_id) == (U1_CANON, S1_CANON)
    assert r1.timestamp == dt.datetime(2026, 6, 1, 11, 59) and r1.event_month == "2026-06"
    assert r1.duration_ms == 120 and r1.id == 1
    assert rows[8].ip_address == "2001:DB8::1/64"
    assert rows[9].duration_ms == 42
    assert rows[12].amount == Decimal("1.01") and rows[13].amount == Decimal("-1.01")
    assert rows[15].event_type == "x" * 50
    assert rows[17].timestamp == dt.datetime(2026, 4, 30, 23, 59, 59) and rows[17].event_month == "2026-04"
    assert rows[18].timestamp == dt.datetime(2026, 6, 1, 10, 0, 0, 123456)
    assert rows[20].event_id == U1_CANON and rows[20].event_type == "login"
    assert (rows[22].event_type, rows[22].user_id) == (" LOGIN ", "USER_1 ")


def test_violation_counts_count_rows_per_rule(raw):
    got = {(r.rule, r.column_name): r.bad_rows for r in silver.violation_counts(raw).collect()}
    assert got[("malformed", None)] == 4
    assert got[("uuid", "event_id")] == 1
    assert sum(got.values()) == 12


def test_payload_fields_keep_text_as_sent(raw):
    rows = {r.raw_id: r for r in fields.payload_fields(raw).collect()}
    assert 2 not in rows and 3 not in rows and 19 not in rows and 21 not in rows
    assert rows[1].duration_ms == "120" and rows[1].referrer is None
    assert rows[9].duration_ms == "  42 "
    assert rows[20].event_id == U1


def test_canonical_uuids(raw):
    rows = {r.raw_id: r for r in fields.canonical_uuids(raw).collect()}
    assert (rows[1].event_id, rows[1].session_id) == (U1_CANON, S1_CANON)
    assert rows[5].event_id is None


def test_event_times_and_lag(raw):
    rows = {r.raw_id: r for r in fields.event_times(raw).collect()}
    assert rows[1].event_time == dt.datetime(2026, 6, 1, 11, 59) and rows[1].lag_seconds == 60
    assert rows[6].event_time is None and rows[6].lag_seconds is None
    assert rows[18].lag_seconds == 7199


def test_ip_families(raw):
    rows = {r.raw_id: r for r in fields.ip_addresses(raw).collect()}
    assert (rows[1].family, rows[1].valid) == ("ipv4", True)
    assert (rows[7].family, rows[7].valid) == ("invalid", False)
    assert rows[8].family == "ipv6"
    assert rows[20].family is None and rows[20].valid is None


def test_numeric_casts(raw):
    rows = {r.raw_id: r for r in fields.numeric_casts(raw).collect()}
    assert rows[9].duration_ms == 42 and rows[9].cast_failures == 0
    assert rows[10].duration_ms is None and rows[10].cast_failures == 1
    assert rows[11].error_code is None and rows[11].cast_failures == 1
    assert rows[14].amount is None and rows[14].cast_failures == 1


@pytest.mark.parametrize("text,family", [
    ("0.0.0.0", "ipv4"), ("255.255.255.255/32", "ipv4"), ("1.2.3", "invalid"), ("01.2.3.4", "invalid"),
    ("::", "ipv6"), ("::ffff:1.2.3.4", "ipv6"), ("fe80::1%eth0", "invalid"), ("1:2:3:4:5:6:7:8", "ipv6"),
    ("1:2:3:4:5:6:7:8:9", "invalid"), ("1::2::3", "invalid"), ("::1/129", "invalid"), ("", "invalid"),
])
def test_ip_grammar(spark, text, family):
    from pyspark.sql import functions as F

    from eventlake.functions.inet import ip_family
    got = spark.createDataFrame([(text,)], "t string").select(ip_family(F.col("t"))).first()[0]
    assert got == family


@pytest.mark.parametrize("count,total,places,want", [
    (1, 32, 2, 3.13), (23, 160, 2, 14.38), (201, 20000, 2, 1.01), (1, 16, 1, 6.3), (1, 3, 1, 33.3),
    (1, 8, 2, 12.5), (10 ** 12, 3 * 10 ** 12, 2, 33.33), (0, 5, 2, 0.0),
])
def test_share_percent_rounds_half_up_exactly(spark, count, total, places, want):
    from pyspark.sql import functions as F

    from eventlake.functions.percent import share_percent
    df = spark.createDataFrame([(count, total)], "c long, n long")
    assert df.select(share_percent(F.col("c"), F.col("n"), places)).first()[0] == want


# Made-up payloads: one JSON object exactly, or something else that a lenient reader would take.
OBJECT_CASES = [
    ('{"event_id": "a"} {"event_id": "b"}', False),
    ('{"event_id": "a"}}', False),
    ('{"event_id": "a"} x }', False),
    ('{"a": 1} "}"', False),
    ('{"a": "\\\\"} }', False),
    ('{"a": 1, "a": 2}', True),
    ('{"a": 1}  ', True),
    ('{"a": "x}{\\"]"}', True),
    ('{"a": {"b": [1, {"c": 2}]}}', True),
    ('{}', True),
    ('\n {"a": [] }\n', True),
    ('{"ua": "' + "x\\\"y" * 10_000 + '"}', True),
]


@pytest.mark.parametrize("text,want", OBJECT_CASES)
def test_exactly_one_object(spark, text, want):
    from pyspark.sql import functions as F

    from eventlake.functions.payload import is_object, payload_struct
    df = spark.createDataFrame([(text,)], "payload string")
    assert df.select(is_object(F.col("payload"), payload_struct(F.col("payload")))).first()[0] is want


def test_payload_numbers_keep_their_written_form(spark):
    # made-up payload: numbers in forms a double would print differently, a nested key and a repeat
    text = ('{"amount": 1.50, "duration_ms": 1e2, "error_code": 12345678901234567890123, "page": "1.50", '
            '"referrer": {"amount": 7.0}, "user_agent": 123456789.12, "product_id": 2.5E-7, "amount": 1.500}')
    raw = spark.createDataFrame([(1, T0, text)], RAW_SCHEMA)
    r = fields.payload_fields(raw).first()
    assert (r.amount, r.duration_ms, r.error_code, r.page) == ("1.500", "1e2", "12345678901234567890123", "1.50")
    assert (r.referrer, r.user_agent, r.product_id) == ('{"amount":7.0}', "123456789.12", "2.5E-7")


def test_typed_values_are_worked_out_once_for_a_row(spark):
    rows = spark.createDataFrame([(1, None, "{}")], "id long, received_at timestamp, payload string")
    plan = silver.typed_and_checked(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(INSTANT_PATTERN) == 1
