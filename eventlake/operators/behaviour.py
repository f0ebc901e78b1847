"""What users and pages do: visits, returning users, sources of purchases, page figures.

A user or page may hold a large share of all events, so events are first folded
to one row for each short span of time or each value, partially in every task.
Only those rows are ordered by user or page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.percent import share_percent
from eventlake.operators.reports import event_month

MICROS = 1_000_000


def _slot(value: Column, width: int) -> Column:
    """Start of the slot of `width` that holds `value`, for negative values too."""
    return value - F.pmod(value, F.lit(width))


def user_visits(events: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's events in visits, which end where more than `pause` passes before the next event.

    Events in one slot of the clock as long as the pause always belong together.
    So every task folds its events to slots, and visits are chains of slots: a
    user has at most 48 of them a day, however many events.
    """
    micros = round(pause.total_seconds() * MICROS)
    slots = (events.groupBy("user_id", _slot(F.unix_micros("timestamp"), micros).alias("slot"))
             .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("events"),
                  F.min(F.struct("timestamp", "id", "page")).alias("first"),
                  F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases")))
    by_user = Window.partitionBy("user_id").orderBy("slot")
    quiet = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_user))
    visits = slots.withColumn("begins", (quiet > micros).cast("int")).withColumn("visit", F.sum("begins").over(by_user))
    return (visits.groupBy("user_id", F.coalesce("visit", F.lit(0)).alias("visit"))
            .agg(F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("events").alias("events"),
                 F.min("first")["page"].alias("landing_page"), F.sum("purchases").alias("purchases"))
            .drop("visit"))


def user_retention(events: DataFrame) -> DataFrame:
    """Of the users whose first event is in one month, how many have events in each month from then on."""
    months = events.select("user_id", event_month().alias("active_month")).distinct()
    started = months.withColumn("start_month", F.min("active_month").over(Window.partitionBy("user_id")))
    users = started.groupBy("start_month", "active_month").agg(F.count("*").alias("users"))
    # All who started in a month are active in it, so that row holds their number.
    total = F.max(F.when(F.col("start_month") == F.col("active_month"), F.col("users"))).over(Window.partitionBy("start_month"))
    return users.withColumn("percentage", share_percent(F.col("users"), total, 2)).orderBy("start_month", "active_month")


def referring_site(referrer: Column) -> Column:
    """Host of an outside referrer in lower case; null for paths and missing ones."""
    return F.when(referrer.contains("://") & ~referrer.startswith("/"), F.lower(F.regexp_extract(referrer, r"(?s)^.*?://([^/?#]*)", 1)))


def purchase_sources(events: DataFrame, within: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Purchases and revenue by the outside site that last brought the buyer, at most `within` before the purchase.

    The latest referral is looked up within each hour of a user, and each hour
    also gets the latest one of the hours before it.
    """
    hour = 3600 * MICROS
    at = F.unix_micros("timestamp")
    found = events.select("user_id", at.alias("at"), _slot(at, hour).alias("slot"), "id", referring_site(F.col("referrer")).alias("site"),
                          (F.col("event_type") == "purchase").alias("bought"), "amount").where("bought OR site IS NOT NULL")
    found = found.withColumn("referral", F.when(F.col("site").isNotNull(), F.struct("at", "id", "site")))
    before = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.groupBy("user_id", "slot").agg(F.max("referral").alias("latest"), F.max("bought").alias("bought"))
               .withColumn("carried", F.max("latest").over(before)).where("bought").select("user_id", "slot", "carried"))
    so_far = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bought = found.withColumn("here", F.max("referral").over(so_far)).where("bought").join(carried, ["user_id", "slot"], "left")
    latest = F.coalesce("here", "carried")
    near = F.col("at") - latest["at"] <= round(within.total_seconds() * MICROS)
    return (bought.groupBy(F.when(near, latest["site"]).alias("site"))
            .agg(F.count("*").alias("purchases"), F.sum(F.coalesce("amount", F.lit(0).cast("decimal(10,2)"))).alias("revenue")))


def page_views_and_errors(events: DataFrame, percentiles: dict[str, int] | None = None) -> DataFrame:
    """Views, errors and exact percentiles of view times for each page, its query string left out.

    Views are counted by page and duration. Running totals of those counts, first
    over blocks of durations and then within each block, find the percentiles,
    so no task orders all views or all durations of a page.
    """
    percentiles = percentiles or {"median_ms": 50, "p95_ms": 95}
    counts = (events.where(F.col("event_type").isin("page_view", "error") & F.col("page").isNotNull())
              .groupBy(F.substring_index("page", "?", 1).alias("page"), "event_type",
                       F.when(F.col("event_type") == "page_view", F.col("duration_ms")).alias("duration_ms"))
              .agg(F.count("*").alias("n")))
    pages = counts.groupBy("page").agg(*[F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("n"))), F.lit(0)).alias(name)
                                         for kind, name in (("page_view", "views"), ("error", "errors"))])
    timed = counts.where("duration_ms IS NOT NULL").withColumn("block", _slot(F.col("duration_ms").cast("long"), 256))
    by_page = Window.partitionBy("page")
    blocks = (timed.groupBy("page", "block").agg(F.sum("n").alias("held"))
              .withColumn("total", F.sum("held").over(by_page))
              .withColumn("before", F.sum("held").over(by_page.orderBy("block")) - F.col("held")))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("page", "block").orderBy("duration_ms"))
    ranked = timed.join(blocks, ["page", "block"]).withColumn("reached", reached)
    found = ranked.groupBy("page").agg(*[F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("duration_ms"))).alias(name)
                                         for name, p in percentiles.items()])
    return pages.join(found, "page", "left")
