"""Stored event counts behind the dashboard: per hour and event type, and per month and user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.reports import hour_start, with_share
from eventlake.plans.stored import StoredAggregate


def count_events(events: DataFrame) -> DataFrame:
    """Events per hour and type ('type') and per month and user ('user')."""
    kinds = (("type", hour_start(), "event_type"), ("user", F.date_trunc("month", "timestamp"), "user_id"))
    by_type, by_user = (events.groupBy(F.lit(summary).alias("summary"), at.alias("time"), F.col(name).alias("name"))
                        .agg(F.count("*").alias("events")) for summary, at, name in kinds)
    return by_type.unionByName(by_user)


class DashboardSummary(StoredAggregate):
    """summary, time, name, events, from which every panel of the dashboard can be read."""

    schema = "summary string, time timestamp, name string, events bigint"
    reads = ["timestamp", "event_type", "user_id"]

    def measure(self, rows: DataFrame) -> DataFrame:
        return count_events(rows)

    def merge(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy("summary", "time", "name").agg(F.sum("events").alias("events"))


# The dashboard's panels, from the stored counts.

def hourly_series(summary: DataFrame) -> DataFrame:
    return summary.where("summary = 'type'").groupBy("time").agg(F.sum("events").alias("count")).orderBy("time")


def event_type_share(summary: DataFrame, places: int = 1) -> DataFrame:
    """Count and percent share of each event type."""
    counts = summary.where("summary = 'type'").groupBy(F.col("name").alias("event_type")).agg(F.sum("events").alias("count"))
    return with_share(counts, places).orderBy(F.desc("count"), "event_type")


def top_users(summary: DataFrame, k: int = 10) -> DataFrame:
    counts = summary.where("summary = 'user'").groupBy(F.col("name").alias("user_id")).agg(F.sum("events").alias("total_events"))
    return counts.orderBy(F.desc("total_events"), "user_id").limit(k)
