"""ISO-8601 event time text to an instant in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, T or space, time, optional fraction of up to nine digits, optional Z or +-hh:mm.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_instant(text: Column) -> Column:
    """The instant the text names, or null.

    The shape is checked first, since Spark's cast also takes a bare year or a
    bare time. Text without an offset is UTC whatever the session time zone.
    Nonexistent dates and times give null; digits below a microsecond are cut.
    """
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")  # given the shape
    with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(INSTANT_PATTERN), with_zone.try_cast("timestamp"))
