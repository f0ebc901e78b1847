"""Reports over the typed event table.

Every report is a grouped count: Spark aggregates partially inside each task
before the shuffle, so a user or type holding a large share of all rows is
folded to one row per task before it moves. Keys are grouped exactly as stored.
Ordering follows count descending, then key ascending by code point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.percent import share_percent
from eventlake.operators.topk import top_k_per_group



def hour_start() -> Column:
    """Start of the UTC calendar hour of the event time."""
    return F.date_trunc("hour", F.col("timestamp"))


def event_month() -> Column:
    """'yyyy-MM' of the event time in UTC."""
    return F.date_format(F.col("timestamp"), "yyyy-MM")


def event_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("count")).orderBy(F.desc("count"), "event_type")


def user_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count("*").alias("total_events"))


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most active users; never more than k rows, ties cut by user_id."""
    return user_event_counts(events).orderBy(F.desc("total_events"), "user_id").limit(k)


def hour_of_day_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.hour("timestamp").cast("int").alias("hour"))
            .agg(F.count("*").alias("count")).orderBy("hour"))


def hourly_series(events: DataFrame) -> DataFrame:
    return events.groupBy(hour_start().alias("time")).agg(F.count("*").alias("count")).orderBy("time")


def with_share(counts: DataFrame, places: int, partition: list[str] | None = None) -> DataFrame:
    """Add `percentage`, each count's share of its partition's total.

    The window runs over aggregated rows (one per key), never over event rows.
    """
    w = Window.partitionBy(*(partition or []))
    return counts.withColumn("percentage", share_percent(F.col("count"), F.sum("count").over(w), places))


def event_type_share(events: DataFrame, places: int = 2) -> DataFrame:
    counts = events.groupBy("event_type").agg(F.count("*").alias("count"))
    return with_share(counts, places).orderBy(F.desc("count"), "event_type")


def event_type_distribution(events: DataFrame) -> DataFrame:
    return event_type_share(events, places=1)


def trailing_window(events: DataFrame, as_of: dt.datetime, width: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Rows with timestamp in [as_of - width, as_of).

    The matching month bounds are added too, so a month-partitioned table only
    reads the partitions that can hold the range.
    """
    start = as_of - width
    out = events.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(as_of)))
    if "event_month" in events.columns:
        first, last = (t.astimezone(dt.timezone.utc).strftime("%Y-%m") for t in (start, as_of))
        out = out.where(F.col("event_month").between(first, last))
    return out


def latest_hour_end(events: DataFrame) -> dt.datetime | None:
    """Start of the UTC hour after the latest event time (one scalar aggregate)."""
    # As a number: a collected timestamp would be in the local time of this process.
    seconds = events.agg(F.unix_seconds(F.max(hour_start()))).first()[0]
    return None if seconds is None else dt.datetime.fromtimestamp(seconds + 3600, dt.timezone.utc)


def range_type_counts(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events per type with timestamp in [start, end)."""
    if end <= start:
        return event_type_counts(events.limit(0))
    return event_type_counts(trailing_window(events, end, end - start))


def type_counts_by_month(events: DataFrame) -> DataFrame:
    month = F.col("event_month") if "event_month" in events.columns else event_month()
    return (events.groupBy(month.alias("event_month"), "event_type").agg(F.count("*").alias("count"))
            .orderBy("event_month", F.desc("count"), "event_type"))


def hourly_series_by_type(events: DataFrame) -> DataFrame:
    return (events.groupBy(hour_start().alias("time"), "event_type").agg(F.count("*").alias("count"))
            .orderBy("time", "event_type"))


def event_type_share_by_month(events: DataFrame) -> DataFrame:
    counts = events.groupBy(event_month().alias("event_month"), "event_type").agg(F.count("*").alias("count"))
    return with_share(counts, 2, ["event_month"]).orderBy("event_month", F.desc("count"), "event_type")


def hourly_type_share(events: DataFrame) -> DataFrame:
    counts = events.groupBy(hour_start().alias("time"), "event_type").agg(F.count("*").alias("count"))
    return with_share(counts, 2, ["time"]).orderBy("time", F.desc("count"), "event_type")


def hour_of_day_by_type(events: DataFrame) -> DataFrame:
    return (events.groupBy("event_type", F.hour("timestamp").cast("int").alias("hour"))
            .agg(F.count("*").alias("count")).orderBy("event_type", "hour"))


def user_type_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy("user_id", "event_type").agg(F.count("*").alias("count"))
            .orderBy("user_id", "event_type"))


def top_users_by_type(events: DataFrame, k: int = 10) -> DataFrame:
    counts = events.groupBy("event_type", "user_id").agg(F.count("*").alias("total_events"))
    ranked = top_k_per_group(counts, ["event_type"], [F.desc("total_events"), F.asc("user_id")], "user_id", k)
    return ranked.select("event_type", F.col("rank").cast("int").alias("rank"), "user_id", "total_events") \
        .orderBy("event_type", "rank")


def top_users_by_month(events: DataFrame, k: int = 10) -> DataFrame:
    counts = events.groupBy(event_month().alias("event_month"), "user_id").agg(F.count("*").alias("total_events"))
    ranked = top_k_per_group(counts, ["event_month"], [F.desc("total_events"), F.asc("user_id")], "user_id", k)
    return ranked.select("event_month", F.col("rank").cast("int").alias("rank"), "user_id", "total_events") \
        .orderBy("event_month", "rank")


def distinct_users_by_hour(events: DataFrame) -> DataFrame:
    """Exact distinct users per hour.

    Deduplicating (hour, user) first is itself a partial aggregate, so a busy
    hour is spread over many tasks before the per-hour count.
    """
    pairs = events.select(hour_start().alias("time"), "user_id").distinct()
    return pairs.groupBy("time").agg(F.count("user_id").alias("users")).orderBy("time")


def monthly_rows(typed: DataFrame) -> DataFrame:
    """Rows per event month of a month-partitioned table (only the partition column is read)."""
    return typed.groupBy("event_month").agg(F.count("*").alias("rows")).orderBy("event_month")
