"""Approximate reports for very large inputs: heavy users and distinct users per hour.

Top users: every task keeps a DataSketches frequent-items sketch of at most
`counters` users, and the sketches merge after the shuffle, which carries one
small sketch per task however many users there are. An estimate is off by at
most 3.5 N / `counters`, so by less than 0.04% of N with 10,000 counters.

Distinct users per hour: a DataSketches HLL sketch per hour (partial per task,
merged after the shuffle). Below a few hundred values the sketch keeps exact
coupons, so small hours come out exact; larger ones have a relative standard
error of about 0.8% at lgK = 14.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_COUNTERS = 10_000


def approx_top_users(events: DataFrame, k: int = 10, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Up to k users by estimated count (descending, then user_id) with rank 1..k."""
    # All users that the sketch still counts, `counters` at most, so that user_id decides among equal estimates.
    counted = events.where(F.col("user_id").isNotNull()).agg(F.expr(f"approx_top_k(user_id, {counters}, {counters})").alias("users"))
    top = (counted.select(F.inline("users")).select(F.col("item").alias("user_id"), F.col("count").alias("est_events"))
           .orderBy(F.desc("est_events"), "user_id").limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.desc("est_events"), "user_id")).cast("int").alias("rank"),
                      "user_id", "est_events")


def approx_distinct_users_by_hour(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct user_id values per UTC hour of event time."""
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("time"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("est_users"))
            .orderBy("time"))
