"""Audits: repeated payloads and event ids, event shapes, arrival lag, rebuild changes, load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.render import to_payload
from eventlake.operators.silver import silver_events, typed_and_checked
from eventlake.schema import PAYLOAD_KEYS

HOUR_US = 3_600_000_000


def repeated_payloads(raw: DataFrame) -> DataFrame:
    """Payload texts held by two or more raw rows: first_id, last_id, copies.

    One scan groups the rows by length and SHA-256 digest of the payload, which
    stand for the exact text, so payloads themselves are never shuffled.
    """
    return (raw.where(F.col("payload").isNotNull())
            .groupBy(F.sha2("payload", 256).alias("digest"), F.length("payload").alias("n"))
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("copies"))
            .where("copies > 1")
            .select("first_id", "last_id", "copies")
            .orderBy(F.desc("copies"), "first_id"))


def repeated_event_ids(typed: DataFrame) -> DataFrame:
    """Event ids on two or more typed rows, with how many times and raw id bounds."""
    return (typed.groupBy("event_id")
            .agg(F.count("*").alias("rows"), F.countDistinct("timestamp").alias("distinct_timestamps"),
                 F.min("raw_id").alias("first_raw_id"), F.max("raw_id").alias("last_raw_id"))
            .where("rows > 1")
            .orderBy(F.desc("rows"), "event_id"))


def _between(c, lo, hi):
    return c.isNotNull() & (c >= lo) & (c <= hi)


def event_shape_check(typed: DataFrame) -> DataFrame:
    """Typed rows whose optional columns don't fit their event type's shape.

    Shapes of the five generated types (bounds inclusive, text compared exactly):
    page_view  page set, duration_ms 100..10000, no error_code/product_id/amount
    purchase   page '/checkout', referrer '/cart', product_id set, amount 5.00..500.00,
               no duration_ms/error_code
    error      page set, error_code set, no referrer/duration_ms/product_id/amount
    login      page '/login', referrer set, duration_ms 200..3000, no error_code/product_id/amount
    logout     page '/logout', no referrer/duration_ms/error_code/product_id/amount
    """
    c = F.col
    t = c("event_type")

    def null(*cols):
        return [(col, c(col).isNotNull()) for col in cols]

    shapes = {
        "page_view": [("page", c("page").isNull()),
                      ("duration_ms", ~_between(c("duration_ms"), 100, 10000))]
                     + null("error_code", "product_id", "amount"),
        "purchase": [("page", c("page").isNull() | (c("page") != "/checkout")),
                     ("referrer", c("referrer").isNull() | (c("referrer") != "/cart")),
                     ("product_id", c("product_id").isNull()),
                     ("amount", ~_between(c("amount"), F.lit(5).cast("decimal(10,2)"), F.lit(500).cast("decimal(10,2)")))]
                    + null("duration_ms", "error_code"),
        "error": [("page", c("page").isNull()), ("error_code", c("error_code").isNull())]
                 + null("referrer", "duration_ms", "product_id", "amount"),
        "login": [("page", c("page").isNull() | (c("page") != "/login")),
                  ("referrer", c("referrer").isNull()),
                  ("duration_ms", ~_between(c("duration_ms"), 200, 3000))]
                 + null("error_code", "product_id", "amount"),
        "logout": [("page", c("page").isNull() | (c("page") != "/logout"))]
                  + null("referrer", "duration_ms", "error_code", "product_id", "amount"),
    }
    off = [F.when((t == typ) & bad, F.lit(col)) for typ, checks in shapes.items() for col, bad in checks]
    return (typed.where(t.isin(list(shapes)))
            .select("id", "raw_id", "event_type", F.explode(F.array_distinct(F.array_compact(F.array(*off)))).alias("column_name")))


def _matched_lag(typed: DataFrame, raw: DataFrame) -> DataFrame:
    arrivals = raw.select(F.col("id").alias("raw_id"), "received_at")
    return (typed.select("raw_id", "timestamp").join(arrivals, "raw_id", "inner")
            .withColumn("lag_us", F.unix_micros("received_at") - F.unix_micros("timestamp")))


def arrival_lag_by_month(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per event month: matched rows, late (lag over an hour), ahead (negative lag), largest lag in seconds."""
    m = _matched_lag(typed, raw)
    return (m.groupBy(F.date_format("timestamp", "yyyy-MM").alias("event_month"))
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(F.col("lag_us") > HOUR_US, 1)).alias("late_rows"),
                 F.count(F.when(F.col("lag_us") < 0, 1)).alias("ahead_rows"),
                 (F.max("lag_us") / F.lit(1e6)).alias("max_lag_seconds"))
            .orderBy("event_month"))


def late_event_placement(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """Matched typed rows per (event month, arrival month), with late and ahead counts."""
    m = _matched_lag(typed, raw)
    return (m.groupBy(F.date_format("timestamp", "yyyy-MM").alias("event_month"),
                      F.date_format("received_at", "yyyy-MM").alias("arrival_month"))
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(F.col("lag_us") > HOUR_US, 1)).alias("late_rows"),
                 F.count(F.when(F.col("lag_us") < 0, 1)).alias("ahead_rows"))
            .orderBy("event_month", "arrival_month"))


def rebuild_changes(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """raw_id and the payload columns whose stored value today's parse would change.

    Each pair of rows gives a bit mask of differing columns; OR over the old rows
    of one raw id, then the set bits are named in column order.
    """
    new = silver_events(raw).select("raw_id", *[F.col(k).alias(f"new_{k}") for k in PAYLOAD_KEYS])
    old = typed.select("raw_id", *PAYLOAD_KEYS)
    bits = [F.when(~F.col(k).eqNullSafe(F.col(f"new_{k}")), F.lit(1 << i)).otherwise(F.lit(0))
            for i, k in enumerate(PAYLOAD_KEYS)]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    per_id = (old.join(new, "raw_id", "inner").select("raw_id", mask.alias("mask"))
              .groupBy("raw_id").agg(F.bit_or("mask").alias("mask")).where("mask != 0"))
    names = F.array_compact(F.array(*[
        F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(k)) for i, k in enumerate(PAYLOAD_KEYS)
    ]))
    return per_id.select("raw_id", names.alias("changed_columns"))


def typed_to_payload(typed: DataFrame) -> DataFrame:
    """id and a JSON payload of all thirteen keys that parses back to the row's values."""
    return typed.select("id", to_payload().alias("payload"))


def load_reconciliation(raw: DataFrame, typed: DataFrame, position: int) -> DataFrame:
    """Raw ids against typed rows after a stop, one row per (raw_id, status).

    missing   raw id at most the position, valid, without a typed row
    invalid   raw id at most the position, breaking a rule, without a typed row
    ahead     typed raw_id above the position
    orphan    typed raw_id that bronze lacks
    repeated  raw_id on more than one typed row
    """
    held = typed.groupBy("raw_id").agg(F.count("*").alias("silver_rows"))
    absent = raw.where(F.col("id") <= position).join(held, raw["id"] == held["raw_id"], "left_anti")
    checked = typed_and_checked(absent).select(
        "raw_id",
        F.when(F.size("violations") == 0, F.lit("missing")).otherwise(F.lit("invalid")).alias("status"),
        F.lit(0).cast("long").alias("silver_rows"),
    )
    ahead = held.where(F.col("raw_id") > position).select("raw_id", F.lit("ahead").alias("status"), "silver_rows")
    orphan = (held.join(raw.select(F.col("id").alias("raw_id")), "raw_id", "left_anti")
              .select("raw_id", F.lit("orphan").alias("status"), "silver_rows"))
    repeated = held.where("silver_rows > 1").select("raw_id", F.lit("repeated").alias("status"), "silver_rows")
    return checked.unionByName(ahead).unionByName(orphan).unionByName(repeated)
