"""Appending to the raw (bronze) table: JSON payloads with stamped ids and arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.render import to_payload
from eventlake.schema import PAYLOAD_KEYS


def stamp_ids(df: DataFrame, start: int, order_col: str | None = None) -> DataFrame:
    """Add `id` = start + 1, start + 2, ... without gaps, without a single-task sort.

    With `order_col` (dense from 0, such as a generator's row index) the id
    follows it directly. Otherwise each row's position inside its partition
    and the cumulative row counts of earlier partitions give the id; the
    per-partition counts are one small row per partition, broadcast to the
    join. The input must be deterministic (a file scan or a checkpoint).
    """
    if order_col is not None:
        return df.withColumn("id", F.lit(start) + F.col(order_col) + 1)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n")).collect()
    offsets, run = [], start
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(r["_pid"]), run))
        run += int(r["_n"])
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, start)], "_pid int, _off long")
    return (tagged.join(F.broadcast(off), "_pid")
            .withColumn("id", F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))


def events_to_raw(events: DataFrame, start: int, order_col: str | None = "row_index") -> DataFrame:
    """Raw rows for typed events: stamped id, arrival time now, payload of all thirteen keys."""
    return stamp_ids(events, start, order_col).select(
        "id", F.current_timestamp().alias("received_at"), to_payload(*PAYLOAD_KEYS).alias("payload"))


def append_raw(rows: DataFrame, path: str) -> None:
    """Append raw rows; ids are never rewritten, payloads never validated."""
    rows.select("id", "received_at", "payload").write.mode("append").parquet(path)
