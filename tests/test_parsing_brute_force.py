"""Parsing of every raw payload against the Python standard library's parsers.

The odd and sf0.01 raw tables are small, so their payloads are collected and
each rule is recomputed per row with json, ipaddress, decimal and re.
"""

from __future__ import annotations

import ipaddress
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from eventlake.operators import fields
from eventlake.sources.tables import read_raw
from tests.conftest import tables


def _reject(_):
    raise ValueError("not strict JSON")


def strict_object(text):
    try:
        value = json.loads(text, parse_constant=_reject)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return None  # numbers and nested values are compared elsewhere


def family(text):
    if text is None:
        return None
    if "%" in text or text.strip() != text:
        return "invalid"
    try:
        iface = ipaddress.ip_interface(text)
    except ValueError:
        return "invalid"
    return "ipv4" if iface.version == 4 else "ipv6"


HEX = "[0-9A-Fa-f]"
UUID_FORMS = re.compile(rf"(\{{)?({HEX}{{8}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{4}}-{HEX}{{12}}|{HEX}{{32}})(?(1)\}})")


def canonical(text):
    if not isinstance(text, str) or not UUID_FORMS.fullmatch(text):
        return None
    d = re.sub("[{}-]", "", text).lower()
    return f"{d[:8]}-{d[8:12]}-{d[12:16]}-{d[16:20]}-{d[20:]}"


def whole(text, bits):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    n = int(text)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def amount(text):
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    if not d.is_finite():
        return None
    cents = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents if abs(cents) < 10 ** 8 else None


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(spark, request):
    raw = read_raw(spark, tables(request.param) + "/raw_events.parquet")
    return raw, {r.id: r.payload for r in raw.collect()}


def test_objects_and_text_fields(odd):
    raw, payloads = odd
    got = {r.raw_id: r for r in fields.payload_fields(raw).collect()}
    want = {i: strict_object(p) for i, p in payloads.items() if p is not None}
    assert set(got) == {i for i, obj in want.items() if obj is not None}
    for i, row in got.items():
        obj = want[i]
        for k in ("event_id", "event_type", "user_id", "session_id", "timestamp", "page", "referrer", "user_agent"):
            v = obj.get(k)
            if isinstance(v, (str, bool)) or v is None:
                assert row[k] == as_text(v), (i, k)


def test_ip_families(odd):
    raw, _ = odd
    for r in fields.ip_addresses(raw).collect():
        assert r.family == family(r.ip_address), (r.raw_id, r.ip_address)


def test_uuids(odd):
    raw, payloads = odd
    for r in fields.canonical_uuids(raw).collect():
        obj = strict_object(payloads[r.raw_id])
        assert r.event_id == canonical(obj.get("event_id")), (r.raw_id, obj.get("event_id"))
        assert r.session_id == canonical(obj.get("session_id")), (r.raw_id, obj.get("session_id"))


def test_numeric_casts(odd):
    raw, payloads = odd
    for r in fields.numeric_casts(raw).collect():
        obj = strict_object(payloads[r.raw_id])

        def text(k):
            v = obj.get(k)
            return None if v is None else (v if isinstance(v, str) else json.dumps(v))

        d, e, a = text("duration_ms"), text("error_code"), text("amount")
        if not isinstance(obj.get("duration_ms"), float):
            assert r.duration_ms == whole(d, 32), (r.raw_id, d)
        if not isinstance(obj.get("error_code"), float):
            assert r.error_code == whole(e, 16), (r.raw_id, e)
        assert r.amount == amount(a), (r.raw_id, a)


INSTANT = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?")


def instant(text):
    import datetime as dt
    m = INSTANT.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def test_event_times(odd):
    raw, payloads = odd
    for r in fields.event_times(raw).collect():
        obj = strict_object(payloads[r.raw_id])
        assert r.event_time == instant(obj.get("timestamp")), (r.raw_id, obj.get("timestamp"))
        if r.event_time is not None:
            lag = (r.received_at - r.event_time).total_seconds()
            assert r.lag_seconds == int(lag), (r.raw_id, lag)
