"""Merge the small files that many loads leave in each month of the typed table.

A month is rewritten when it has more files than its size calls for. Its rows
are cut by time into parts of about equally many rows, one for each file to be,
and sorted by time inside them, so time-range reads open few files and skip row
groups. A task reads the stored files of its part without a shuffle, so it reads
about as many bytes as it writes. The new files replace the month's old ones at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_silver, replace_months

FILE_BYTES = 128 * 2**20


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """event_month, rows, files and bytes of each month with rows. Only file footers are read."""
    files = read_silver(spark, path).groupBy("event_month", "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
    return files.groupBy("event_month").agg(F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def parts_by_time(rows: DataFrame, wanted: dict[str, int]) -> list[DataFrame]:
    """The rows of each month in `wanted`, cut by time into as many parts as it names, each read by one task.

    Stored files are sorted by time, so a task reads little more than its own part of them.
    """
    time = F.unix_micros("timestamp")
    cuts = {n: [i / n for i in range(1, n)] for n in set(wanted.values()) if n > 1}
    ends = {}
    if cuts:
        large = rows.where(F.col("event_month").isin([month for month, n in wanted.items() if n > 1]))
        measured = large.groupBy("event_month").agg(*[F.percentile_approx(time, at).alias(str(n)) for n, at in cuts.items()])
        ends = {r["event_month"]: sorted(set(r[str(wanted[r["event_month"]])])) for r in measured.collect()}
    parts = []
    for month in wanted:
        of_month = rows.where(F.col("event_month") == month)
        for after, upto in pairwise([None, *ends.get(month, []), None]):
            part = of_month if after is None else of_month.where(F.col("timestamp") > F.timestamp_micros(F.lit(after)))
            parts.append((part if upto is None else part.where(F.col("timestamp") <= F.timestamp_micros(F.lit(upto)))).coalesce(1))
    return parts


@contextmanager
def parts_kept_apart(spark: SparkSession) -> Iterator[None]:
    """Keep one task for each part of a union. By default Spark puts parts of one partition each into a single task."""
    name = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def compact(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge files and return one row for each month: event_month, rows, files_before, files_after.

    Months that already have no more files than needed are left as they are, so
    a second run changes nothing. No load may run at the same time.
    """
    before = {r["event_month"]: r for r in month_files(spark, path).collect()}
    wanted = {month: math.ceil(r["bytes"] / file_bytes) for month, r in before.items() if r["files"] > math.ceil(r["bytes"] / file_bytes)}
    if wanted:
        with parts_kept_apart(spark):
            parts = parts_by_time(read_silver(spark, path), wanted)
            replace_months(reduce(DataFrame.unionByName, parts), path, list(wanted))
    files_before = F.create_map(*[F.lit(v) for month, r in before.items() for v in (month, r["files"])]) if before else F.lit(None)
    after = month_files(spark, path)
    return after.select("event_month", "rows", (files_before[F.col("event_month")] if before else files_before).cast("long").alias("files_before"),
                        F.col("files").alias("files_after")).orderBy("event_month")
