"""Typed event rows back to JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import PAYLOAD_KEYS

# ISO-8601 with six fraction digits and a +00:00 offset (the session runs in UTC).
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def to_payload(*cols: str) -> Column:
    """JSON object of the thirteen payload keys, nulls kept as JSON null.

    `amount` is DECIMAL(10,2), so it prints with its two places.
    """
    keys = list(cols) or PAYLOAD_KEYS
    return F.to_json(
        F.struct(*[F.col(k) for k in keys]),
        {"ignoreNullFields": "false", "timestampFormat": PAYLOAD_TIME_FORMAT},
    )
