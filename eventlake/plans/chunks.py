"""Fixed id-step chunks above the load position.

Chunk k covers raw ids in (p + step*k, min(p + step*(k+1), m)]. Chunk numbers
are computed per row, so planning is one grouped count, not a loop over ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.silver import typed_and_checked


def chunk_of(id_col: Column, p: int, step: int) -> Column:
    """Chunk number of an id above p, in integral division (exact for any LONG)."""
    return F.call_function("div", (id_col - F.lit(p) - F.lit(1)).cast("long"), F.lit(step).cast("long"))


def upper_bound(chunk: int, p: int, m: int, step: int) -> int:
    return min(p + step * (chunk + 1), m)


def id_window(raw: DataFrame, p: int, m: int) -> DataFrame:
    """Raw rows with p < id <= m (the filter reaches the Parquet scan)."""
    return raw.where((F.col("id") > F.lit(p)) & (F.col("id") <= F.lit(m)))


def chunk_plan(raw: DataFrame, p: int, m: int | None, step: int = 100) -> DataFrame:
    """One row per chunk holding raw rows: bounds, rows, id range and rows breaking a rule."""
    spark = raw.sparkSession
    if m is None or p >= m:
        return spark.createDataFrame(
            [], "chunk bigint, from_id bigint, to_id bigint, rows bigint, min_id bigint, max_id bigint, bad_rows bigint")
    checked = typed_and_checked(id_window(raw, p, m)).select(
        F.col("raw_id").alias("id"), (F.size("violations") > 0).alias("bad"))
    ch = chunk_of(F.col("id"), p, step)
    return (checked.groupBy(ch.alias("chunk"))
            .agg(F.count("*").alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
                 F.count(F.when(F.col("bad"), 1)).alias("bad_rows"))
            .select("chunk",
                    (F.lit(p) + F.lit(step) * F.col("chunk")).alias("from_id"),
                    F.least(F.lit(p) + F.lit(step) * (F.col("chunk") + 1), F.lit(m)).alias("to_id"),
                    "rows", "min_id", "max_id", "bad_rows")
            .orderBy("chunk"))
