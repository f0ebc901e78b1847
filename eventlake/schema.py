"""Table layouts and the typed event schema rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen keys of an event payload, in the order the typed table stores them.
PAYLOAD_KEYS = [
    "event_id", "event_type", "user_id", "session_id", "timestamp", "ip_address",
    "user_agent", "page", "referrer", "duration_ms", "error_code", "product_id", "amount",
]

# Keys that must hold a value.
REQUIRED_KEYS = ["event_id", "event_type", "user_id", "session_id", "timestamp"]

# Character limits of the text columns (VARCHAR(n) in the typed schema).
LENGTH_LIMITS = {"event_type": 50, "user_id": 50, "product_id": 50, "page": 255, "referrer": 255}

# Largest absolute amount that fits DECIMAL(10,2) is below 10^8.
AMOUNT_BOUND = 10 ** 8

# The five event types the generator draws and the shapes check knows.
EVENT_TYPES = ["page_view", "purchase", "error", "login", "logout"]

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TYPED_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("raw_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("error_code", T.ShortType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
]
TYPED_SCHEMA = T.StructType(TYPED_FIELDS)
SILVER_SCHEMA = T.StructType(TYPED_FIELDS + [T.StructField("event_month", T.StringType())])
TYPED_COLUMNS = [f.name for f in TYPED_FIELDS]
SILVER_COLUMNS = TYPED_COLUMNS + ["event_month"]

POSITION_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("last_raw_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
])
