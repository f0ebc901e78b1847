"""Live reports kept current as typed events stream in.

Counts are stateful streaming aggregates with no watermark, so a month-old
event arriving last still raises its old hour: state is one row per hour,
type or user. Each micro-batch publishes a new result from the complete
aggregate, and readers keep finding the last whole one meanwhile; shares and the top users cut are applied there, on the
aggregated rows, because a global window cannot run inside a streaming plan.
Progress lives in the checkpoint folder, so a restart resumes without
counting a file twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import reports
from eventlake.schema import TYPED_SCHEMA
from eventlake.sources.published import Publisher, read_published
from eventlake.sources.tables import silver_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def typed_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed events landing as Parquet files in `source_dir`, read as a stream."""
    r = spark.readStream.schema(TYPED_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _run(agg: DataFrame, finish: Callable[[DataFrame], DataFrame], result_path: str, checkpoint: str,
         available_now: bool = True, processing_time: str = "30 seconds", wait: bool = True, changes_only: bool = False):
    """Start the query; with `available_now` it stops once caught up, and `wait` blocks until then.

    With `changes_only`, `finish` gets the groups that a batch has changed,
    together with the rows of the last result.
    """
    publisher = Publisher(agg.sparkSession, result_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if changes_only and batch_id > 0:  # the first batch of new progress starts from nothing
            batch = batch.unionByName(read_published(batch.sparkSession, result_path))
        publisher.publish(finish(batch))

    w = agg.writeStream.outputMode("update" if changes_only else "complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now and wait:
        q.awaitTermination()
    return q


def hourly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.date_trunc("hour", "timestamp").alias("time")).agg(F.count("*").alias("count"))


def type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("count"))


def user_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count("*").alias("total_events"))


def live_hourly_series(events: DataFrame, result_path: str, checkpoint: str, **kw):
    return _run(hourly_counts(events), lambda b: b, result_path, checkpoint, **kw)


def hourly_type_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.date_trunc("hour", "timestamp").alias("time"), "event_type")
            .agg(F.count("*").alias("count")))


def live_hourly_series_by_type(events: DataFrame, result_path: str, checkpoint: str, **kw):
    return _run(hourly_type_counts(events), lambda b: b, result_path, checkpoint, **kw)


def live_type_counts(events: DataFrame, result_path: str, checkpoint: str, **kw):
    return _run(type_counts(events), lambda b: b, result_path, checkpoint, **kw)


def live_type_share(events: DataFrame, result_path: str, checkpoint: str, places: int = 2, **kw):
    return _run(type_counts(events), lambda b: reports.with_share(b, places), result_path, checkpoint, **kw)


def live_top_users(events: DataFrame, result_path: str, checkpoint: str, k: int = 10, **kw):
    """The k most active users. Each batch brings only the users whose counts it raised.

    Counts never fall, so whoever is new among the top was raised by this batch,
    and the last result with the raised users holds all of the next one. Counts
    of all users stay in the state store, on the executors' disks.
    """
    def top(raised: DataFrame) -> DataFrame:
        return raised.groupBy("user_id").agg(F.max("total_events").alias("total_events")).orderBy(F.desc("total_events"), "user_id").limit(k)

    spark = events.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings it starts with
    try:
        return _run(user_counts(events), top, result_path, checkpoint, changes_only=True, **kw)
    finally:
        spark.conf.set(STATE_STORE, before)


LIVE_REPORTS = {
    "hourly_series": live_hourly_series,
    "hourly_series_by_type": live_hourly_series_by_type,
    "type_counts": live_type_counts,
    "type_share": live_type_share,
    "top_users": live_top_users,
}


def restart_all(spark: SparkSession, table_path: str, root: str, **kw) -> dict[str, str]:
    """Start every live report afresh over the month-partitioned table at `table_path`.

    A rebuilt table replaces rows the old live state already counted, so each
    report gets new progress and result folders below `root` instead of
    resuming. The reports run side by side. Returns where each publishes its results.
    """
    results, started = {}, []
    for name, run in LIVE_REPORTS.items():
        events = silver_stream(spark, table_path)
        results[name] = f"{root}/{name}/result"
        started.append(run(events, results[name], f"{root}/{name}/progress", wait=False, **kw))
    if kw.get("available_now", True):
        for q in started:
            q.awaitTermination()
    return results
