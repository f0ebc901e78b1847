"""Which raw ids the typed table holds, as bitmaps of 32,768 ids each.

A load asks the bitmaps which of its rows are new. They take a bit for each id,
so a replay of old rows needn't read the typed table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.plans.stored import StoredAggregate


class LoadedIds(StoredAggregate):
    """block, ids: for each block of raw ids, the bitmap of those that are loaded."""

    schema = "block bigint, ids binary"
    reads = ["raw_id"]

    def measure(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.bitmap_bucket_number("raw_id").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("raw_id")).alias("ids"))

    def merge(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy("block").agg(F.bitmap_or_agg("ids").alias("ids"))

    def absent(self, rows: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """Those of `rows` whose raw_id isn't loaded. With lo < raw_id <= hi given, only their blocks are read."""
        held = self.read()
        block = F.bitmap_bucket_number("raw_id")
        if lo is not None:
            held = held.where(F.col("block") >= F.bitmap_bucket_number(F.lit(lo).cast("long")))
        if hi is not None:
            held = held.where(F.col("block") <= F.bitmap_bucket_number(F.lit(hi).cast("long")))
        place = F.bitmap_bit_position("raw_id")
        byte = F.conv(F.hex(F.substr("ids", (F.call_function("div", place, F.lit(8)) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
        loaded = F.call_function("getbit", byte, (place % 8).cast("int")) == 1
        return rows.withColumn("block", block).join(held, "block", "left").where(~F.coalesce(loaded, F.lit(False))).drop("block", "ids")
