"""Exact order statistics and row numbers of a LONG column without sorting it in one task.

Each round counts rows per value bucket over the current range (a grouped
count, computed partially in every task), keeps the bucket holding the k-th
value and narrows the range by the bucket count. Integer ranges shrink by a
factor of `buckets` per round, so even a 2^63 range takes a handful of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 4096) -> int | None:
    """The k-th smallest value (1-based) of an integer column; None if fewer than k rows."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if bounds["n"] is None or bounds["n"] < k or k < 1:
        return None
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    before = 0  # rows with value < lo
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)  # ceil
        # Integral division: exact for any LONG, where a DOUBLE quotient is not.
        b = F.call_function("div", F.col(col) - F.lit(lo), F.lit(width).cast("long"))
        counts = (df.where((F.col(col) >= lo) & (F.col(col) <= hi))
                  .groupBy(b.alias("b")).agg(F.count("*").alias("c")).orderBy("b").collect())
        for r in counts:
            if before + r["c"] >= k:
                lo, hi = lo + int(r["b"]) * width, min(hi, lo + (int(r["b"]) + 1) * width - 1)
                break
            before += r["c"]
        if width == 1:
            break
    return lo


def lower_median(df: DataFrame, col: str) -> int | None:
    """The middle value, the lower of the two middle ones for an even count."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    return kth_smallest(df, col, (n + 1) // 2)


def with_row_number(df: DataFrame, col: str, into: str, width: int = 2**20) -> DataFrame:
    """Number rows from 1 by ascending `col`, whose values are unique integers.

    Rows are numbered within ranges of `width` values, each on its own, and moved
    on by the number of rows in the ranges before, one small row for each range.
    """
    ranged = df.withColumn("_range", F.call_function("div", F.col(col) - F.pmod(F.col(col), F.lit(width)), F.lit(width)))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col))
    return ranged.join(starts, "_range").withColumn(into, F.col("_before") + place).drop("_range", "_before")
