"""Per-key views of raw payloads: text, UUIDs, instants, addresses and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.inet import ip_family
from eventlake.functions.numbers import to_amount, to_whole
from eventlake.functions.payload import top_level
from eventlake.functions.times import parse_instant
from eventlake.functions.uuids import canonical_uuid
from eventlake.operators.silver import payload_text
from eventlake.schema import PAYLOAD_KEYS


def _objects(raw: DataFrame) -> DataFrame:
    return payload_text(raw).where("is_object")


# A JSON number token (RFC 8259 grammar).
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _as_written(payload: Column, key: str, text: Column) -> Column:
    """A key's number text as the payload writes it.

    The JSON reader turns fractional and exponent numbers into doubles and
    prints them back (1.50 becomes 1.5, 1e2 becomes 100.0). For such values
    the key's last number token of that value is taken from the payload
    itself; a key pattern cannot occur inside a JSON string, whose quotes are
    escaped, and nested objects are left out. Other values are kept as read.
    """
    tokens = F.regexp_extract_all(top_level(payload), F.lit(f'"{key}"\\s*:\\s*({_NUMBER})\\s*(?:,|\\z)'), F.lit(1))
    value = text.try_cast("double")
    last = F.try_element_at(F.filter(tokens, lambda t: t.try_cast("double") == value), F.lit(-1))
    looks_float = text.rlike("^-?[0-9.]+([eE][+-]?[0-9]+)?$") & text.rlike("[.eE]")
    return F.when(looks_float, F.coalesce(last, text)).otherwise(text)


def payload_fields(raw: DataFrame) -> DataFrame:
    """The thirteen keys as text, for payloads that are one JSON object.

    Strings come unquoted with escapes resolved, numbers and true/false as
    written, nested values as JSON text.
    """
    return _objects(raw).select(
        "raw_id", *[_as_written(F.col("payload"), k, F.col(k)).alias(k) for k in PAYLOAD_KEYS])


def canonical_uuids(raw: DataFrame) -> DataFrame:
    t = _objects(raw)
    return t.select("raw_id", canonical_uuid(F.col("event_id")).alias("event_id"),
                    canonical_uuid(F.col("session_id")).alias("session_id"))


def event_times(raw: DataFrame) -> DataFrame:
    """Event time as an instant and the arrival lag in whole seconds, truncated toward zero."""
    t = _objects(raw).select("raw_id", "received_at", parse_instant(F.col("timestamp")).alias("event_time"))
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    # LONG remainder keeps the sign of the dividend, so this truncates toward zero.
    lag_s = F.round((lag_us - lag_us % 1_000_000) / 1_000_000).cast("long")
    return t.select("raw_id", "received_at", "event_time", lag_s.alias("lag_seconds"))


def ip_addresses(raw: DataFrame) -> DataFrame:
    fam = ip_family(F.col("ip_address"))
    return _objects(raw).select(
        "raw_id", "ip_address", fam.alias("family"),
        F.when(fam.isNull(), F.lit(None).cast("boolean")).otherwise(fam != "invalid").alias("valid"),
    )


def numeric_casts(raw: DataFrame) -> DataFrame:
    t = _objects(raw)
    d = to_whole(F.col("duration_ms"), "int")
    e = to_whole(F.col("error_code"), "smallint")
    a = to_amount(F.col("amount"))

    def failed(src: str, typed):
        return (F.col(src).isNotNull() & typed.isNull()).cast("int")

    return t.select(
        "raw_id", d.alias("duration_ms"), e.alias("error_code"), a.alias("amount"),
        (failed("duration_ms", d) + failed("error_code", e) + failed("amount", a)).alias("cast_failures"),
    )
