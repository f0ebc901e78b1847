"""Bronze payloads to typed silver rows, and the schema rules they must meet.

One `from_json` pass reads all thirteen keys as text; every check and cast is a
built-in column expression, so the whole parse stays in one codegen stage.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.inet import ip_family
from eventlake.functions.numbers import to_amount, to_whole
from eventlake.functions.payload import exact_amount, is_object, payload_struct
from eventlake.functions.text import fit_length, over_length
from eventlake.functions.times import parse_instant
from eventlake.functions.uuids import canonical_uuid
from eventlake.schema import LENGTH_LIMITS, PAYLOAD_KEYS, REQUIRED_KEYS, SILVER_COLUMNS

MALFORMED = "malformed"


def payload_text(raw: DataFrame) -> DataFrame:
    """raw_id, received_at, payload, is_object and the thirteen keys as text.

    The parsed struct comes out of a one-element explode: the optimizer keeps a
    generator's output as a column, so every key and every rule reads the one
    parse. A plain projection would be inlined into each field extraction and
    into the validity filter, parsing each payload dozens of times.
    """
    one = raw.select("id", "received_at", "payload",
                     F.explode(F.array(payload_struct(F.col("payload")))).alias("_parsed"))
    parsed = F.col("_parsed")
    return one.select(
        F.col("id").alias("raw_id"),
        "received_at",
        "payload",
        is_object(F.col("payload"), parsed).alias("is_object"),
        *[(exact_amount(F.col("payload"), parsed[k]) if k == "amount" else parsed[k]).alias(k) for k in PAYLOAD_KEYS],
    )


def _rule(cond: Column, column: str | None, rule: str) -> Column:
    return F.when(cond, F.struct(F.lit(column).cast("string").alias("column_name"), F.lit(rule).alias("rule")))


def typed_and_checked(raw: DataFrame) -> DataFrame:
    """Every raw row with its typed values and the list of broken rules.

    Columns: raw_id, received_at, payload, the silver columns (id = raw_id) and
    `violations`, an array of (column_name, rule) that is empty for valid rows.
    """
    c = F.col
    # Rules and columns read the same typed values. Exploded like the parsed
    # payload, each value is worked out once for a row.
    t = payload_text(raw).select("*", F.explode(F.array(F.struct(
        canonical_uuid(c("event_id")).alias("event_id"),
        canonical_uuid(c("session_id")).alias("session_id"),
        parse_instant(c("timestamp")).alias("timestamp"),
        to_whole(c("duration_ms"), "int").alias("duration_ms"),
        to_whole(c("error_code"), "smallint").alias("error_code"),
        to_amount(c("amount")).alias("amount"),
    ))).alias("_typed"))
    event_id, session_id, ts, duration, error_code, amount = (
        c("_typed")[k] for k in ("event_id", "session_id", "timestamp", "duration_ms", "error_code", "amount"))
    family = ip_family(c("ip_address"))

    broken = [(c(k).isNull(), k, "required") for k in REQUIRED_KEYS]
    broken += [
        (c("event_id").isNotNull() & event_id.isNull(), "event_id", "uuid"),
        (c("session_id").isNotNull() & session_id.isNull(), "session_id", "uuid"),
        (c("timestamp").isNotNull() & ts.isNull(), "timestamp", "timestamp"),
        (family == "invalid", "ip_address", "inet"),
        (c("duration_ms").isNotNull() & duration.isNull(), "duration_ms", "integer"),
        (c("error_code").isNotNull() & error_code.isNull(), "error_code", "smallint"),
        (c("amount").isNotNull() & amount.isNull(), "amount", "numeric"),
    ]
    broken += [(over_length(c(k), n), k, "length") for k, n in LENGTH_LIMITS.items()]
    # Most rows break no rule, and need no list put together.
    listed = (F.when(reduce(or_, [cond for cond, _, _ in broken]), F.array_compact(F.array(*[_rule(*b) for b in broken])))
              .otherwise(F.array().cast("array<struct<column_name:string,rule:string>>")))
    violations = F.when(c("is_object"), listed).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(MALFORMED).alias("rule"))))

    return t.select(
        "raw_id", "received_at", "payload",
        c("raw_id").alias("id"),
        event_id.alias("event_id"),
        fit_length(c("event_type"), LENGTH_LIMITS["event_type"]).alias("event_type"),
        fit_length(c("user_id"), LENGTH_LIMITS["user_id"]).alias("user_id"),
        session_id.alias("session_id"),
        ts.alias("timestamp"),
        c("ip_address"),
        c("user_agent"),
        fit_length(c("page"), LENGTH_LIMITS["page"]).alias("page"),
        fit_length(c("referrer"), LENGTH_LIMITS["referrer"]).alias("referrer"),
        duration.alias("duration_ms"),
        error_code.alias("error_code"),
        fit_length(c("product_id"), LENGTH_LIMITS["product_id"]).alias("product_id"),
        amount.alias("amount"),
        F.date_format(ts, "yyyy-MM").alias("event_month"),
        violations.alias("violations"),
    )


def valid_rows(checked: DataFrame) -> DataFrame:
    """Silver rows of the checked rows that break no rule."""
    return checked.where(F.size("violations") == 0).select(*SILVER_COLUMNS)


def silver_events(raw: DataFrame) -> DataFrame:
    """One typed, canonical row per valid raw row, with its event month."""
    return valid_rows(typed_and_checked(raw))


def schema_violations(raw: DataFrame) -> DataFrame:
    """raw_id, column_name, rule for every rule each raw payload breaks."""
    return (
        typed_and_checked(raw)
        .select("raw_id", F.explode("violations").alias("v"))
        .select("raw_id", "v.column_name", "v.rule")
    )


def violation_counts(raw: DataFrame) -> DataFrame:
    """Bad raw rows per (rule, column_name) pair."""
    v = typed_and_checked(raw).select(F.explode(F.array_distinct("violations")).alias("v")).select("v.column_name", "v.rule")
    return v.groupBy("rule", "column_name").agg(F.count("*").alias("bad_rows"))


def bad_rows(raw: DataFrame) -> DataFrame:
    """raw_id, received_at, payload and the sorted distinct rule names of each invalid row."""
    return (
        typed_and_checked(raw)
        .where(F.size("violations") > 0)
        .select("raw_id", "received_at", "payload", F.array_sort(F.array_distinct(F.col("violations.rule"))).alias("rules"))
    )
