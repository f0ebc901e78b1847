"""Seeded synthetic web events, generated on the executors.

Each value is drawn from a row hash: h(field, row) is the first eight hex digits
of md5('<seed>:<field>:<row>') read as an integer, so a row's values depend only
on the seed and its index, never on partitioning. Shapes per event type follow
the generator the events describe: page views carry a duration, purchases a
product and amount, errors a status code, logins a referrer and duration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schema import EVENT_TYPES

# Page paths, products and error codes the generator draws from.
PAGES = ["/home", "/products", "/cart", "/checkout", "/profile", "/about"]
PRODUCTS = ["product_001", "product_002", "product_003", "product_004", "product_005"]
ERROR_CODES = [400, 401, 403, 404, 500, 502, 503]
USER_AGENTS = [
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_2) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.2 Safari/605.1.15",
    "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_2 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Mobile/15E148",
    "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36",
]


def _h(seed: int, name: str) -> Column:
    key = F.concat(F.lit(f"{seed}:{name}:"), F.col("row_index").cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _pick(values: list, h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (h % len(values) + 1).cast("int"))


def _between(lo: int, hi: int, h: Column) -> Column:
    return F.lit(lo) + h % (hi - lo + 1)


def _uuid4(seed: int, name: str) -> Column:
    d = F.md5(F.concat(F.lit(f"{seed}:{name}:"), F.col("row_index").cast("string")))
    variant = _pick(["8", "9", "a", "b"], F.conv(F.substring(d, 17, 1), 16, 10).cast("long"))
    return F.concat_ws("-", F.substring(d, 1, 8), F.substring(d, 9, 4),
                       F.concat(F.lit("4"), F.substring(d, 14, 3)),
                       F.concat(variant, F.substring(d, 18, 3)), F.substring(d, 21, 12))


def synthetic_events(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    start: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
    step: dt.timedelta = dt.timedelta(seconds=1),
    users: int = 50,
    event_types: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """n events with row_index 0..n-1: uniform type and user, two UUIDs, time, IPv4, agent, shape fields."""
    types = list(event_types or EVENT_TYPES)
    unknown = sorted(set(types) - set(EVENT_TYPES))
    if unknown:
        raise ValueError(f"no event shape for types {unknown}")
    base = spark.range(0, max(n, 0), numPartitions=num_partitions).select(F.col("id").alias("row_index"))
    t = _pick(types, _h(seed, "type"))
    step_us = int(step / dt.timedelta(microseconds=1))
    start_us = int((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    ts = F.timestamp_micros(F.lit(start_us) + F.col("row_index") * F.lit(step_us))
    ip = F.concat_ws(".", *[(_h(seed, f"ip{i}") % 256).cast("string") for i in range(4)])
    page_any = _pick(PAGES, _h(seed, "page"))
    ref_any = _pick(PAGES, _h(seed, "referrer"))
    ref_or_null = F.when(_h(seed, "referrer_null") % 2 == 0, ref_any)
    c = F.col("event_type")
    return base.select(
        "row_index",
        _uuid4(seed, "event_id").alias("event_id"),
        t.alias("event_type"),
        F.concat(F.lit("user_"), (_h(seed, "user") % users + 1).cast("string")).alias("user_id"),
        _uuid4(seed, "session_id").alias("session_id"),
        ts.alias("timestamp"),
        ip.alias("ip_address"),
        _pick(USER_AGENTS, _h(seed, "agent")).alias("user_agent"),
    ).select(
        "*",
        F.when(c == "purchase", F.lit("/checkout")).when(c == "login", F.lit("/login"))
         .when(c == "logout", F.lit("/logout")).otherwise(page_any).alias("page"),
        F.when(c == "page_view", ref_or_null).when(c == "purchase", F.lit("/cart"))
         .when(c == "login", ref_any).alias("referrer"),
        F.when(c == "page_view", _between(100, 10000, _h(seed, "duration")))
         .when(c == "login", _between(200, 3000, _h(seed, "duration"))).cast("int").alias("duration_ms"),
        F.when(c == "error", _pick(ERROR_CODES, _h(seed, "code"))).cast("smallint").alias("error_code"),
        F.when(c == "purchase", _pick(PRODUCTS, _h(seed, "product"))).alias("product_id"),
        F.when(c == "purchase", (_between(500, 50000, _h(seed, "amount")) / 100).cast("decimal(10,2)")).alias("amount"),
    )
