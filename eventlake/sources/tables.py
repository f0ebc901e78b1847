"""Table locations and typed reads.

A table folder holds Parquet files: `raw_events`, `web_events` (the typed
table), `etl_checkpoint`. Reads always carry an explicit schema, so nothing is
inferred and a column set change fails loudly instead of drifting.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schema import RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("last_raw_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Silver rows as stored: a folder for each month, in it one for each version of the month.
VERSIONED_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("month_version", T.LongType())])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Bronze table: id, received_at, payload (batch folders, if any, are not columns)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select("id", "received_at", "payload")


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """A typed event table written by an earlier load (no month column)."""
    return spark.read.schema(TYPED_SCHEMA).parquet(path).select(*TYPED_COLUMNS)


def _newest_versions(spark: SparkSession, path: str) -> dict[str, int]:
    """The version to read of each month that has been replaced; the log holds a row per replaced month and version."""
    log = f"{path}/_replaced"
    if not path_exists(spark, log):
        return {}
    rows = spark.read.schema("event_month string, month_version bigint").parquet(log)
    return {r[0]: r[1] for r in rows.groupBy("event_month").agg(F.max("month_version")).collect()}


def _version_of_month(versions: dict[str, int]) -> Column:
    if not versions:
        return F.lit(0).cast("long")
    known = F.create_map(*[F.lit(v) for pair in versions.items() for v in pair])
    return F.coalesce(known[F.col("event_month")], F.lit(0)).cast("long")


def _newest_rows(rows: DataFrame, versions: dict[str, int]) -> DataFrame:
    # A filter on folder names alone, so files of replaced versions aren't opened.
    return rows.where(F.col("month_version") == _version_of_month(versions)) if versions else rows


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned silver table; `event_month` comes from the folder names.

    Months may have been replaced since they were written; only the newest
    version of each is read.
    """
    rows = spark.read.schema(VERSIONED_SCHEMA).parquet(path)
    return _newest_rows(rows, _newest_versions(spark, path)).select(*SILVER_COLUMNS)


def silver_files(spark: SparkSession, path: str) -> list[str]:
    """The files that `read_silver` reads."""
    versions = _newest_versions(spark, path)
    folders = re.compile(r"/event_month=([^/]*)/month_version=([0-9]+)/[^/]*$")
    files = [(f, folders.search(f)) for f in spark.read.schema(VERSIONED_SCHEMA).parquet(path).inputFiles()]
    return [file for file, found in files if int(found[2]) == versions.get(found[1], 0)]


def silver_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The silver table as a stream of its files. Start it afresh once months have been replaced."""
    reader = spark.readStream.schema(VERSIONED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _newest_rows(reader.parquet(path), _newest_versions(spark, path)).select(*SILVER_COLUMNS)


def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """The one-row load position table (id = 1)."""
    return spark.read.schema(CHECKPOINT_SCHEMA).parquet(path)


def with_month(typed: DataFrame) -> DataFrame:
    """Add `event_month`, 'yyyy-MM' of the event time in UTC."""
    return typed.withColumn("event_month", F.date_format("timestamp", "yyyy-MM"))


def write_silver(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write silver rows partitioned by event month; mode "overwrite" replaces the whole table.

    Rows are rebalanced by month: with adaptive execution, a month holding a
    large share of the rows is split into tasks of the advisory partition size
    and small months are coalesced, so no task writes a whole hot month and
    no month gets a swarm of tiny files. Inside each task rows are sorted by
    time, so the min/max statistics on `timestamp` let time-range reads skip
    row groups.
    """
    rows = df.hint("rebalance", "event_month")
    if mode == "overwrite":
        replace_months(rows, path)
    else:
        _write_months(rows, path, _version_of_month(_newest_versions(df.sparkSession, path)))


def _write_months(rows: DataFrame, path: str, version: Column) -> None:
    # Spark's default type for timestamps has no statistics in Parquet.
    rows.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    (rows.withColumn("month_version", version)
         .sortWithinPartitions("event_month", "timestamp")
         .write.mode("append")
         .partitionBy("event_month", "month_version")
         .parquet(path))


def replace_months(rows: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Put `rows` in place of all rows of the given months, by default of all months.

    The new files are written beside the old ones, as they are partitioned, and
    one small file then makes them the version to read. So readers find the old
    or the new rows, never both or a part, and after a failure the old ones.
    Old files stay for queries that still read them; see `replaced_folders`.
    """
    spark = rows.sparkSession
    version = time.time_ns() // 1000
    _write_months(rows, path, F.lit(version).cast("long"))
    if months is None:
        months = [name.removeprefix("event_month=") for name in child_folders(spark, path) if name.startswith("event_month=")]
    if months:
        (spark.createDataFrame([(m, version) for m in months], "event_month string, month_version bigint").coalesce(1)
         .write.mode("append").parquet(f"{path}/_replaced"))


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of month versions that are read no more. Their owner can delete them once older queries have ended."""
    return [f"{path}/event_month={month}/{name}" for month, newest in sorted(_newest_versions(spark, path).items())
            if path_exists(spark, f"{path}/event_month={month}") for name in child_folders(spark, f"{path}/event_month={month}")
            if name.startswith("month_version=") and int(name.removeprefix("month_version=")) < newest]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name filter for reading a table as a stream.

    A table stored as a folder of part files is streamed from that folder. One
    stored as a single file is found in its parent folder by its name, since a
    stream can't start from a file.
    """
    path = table_path(tables_dir, name)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory():
        return path, None
    return tables_dir, f"{name}.parquet"


def register_views(spark: SparkSession, tables_dir: str) -> None:
    """Name the tables for SQL: `events` (the typed table) and `raw_events`."""
    read_typed(spark, table_path(tables_dir, "web_events")).createOrReplaceTempView("events")
    read_raw(spark, table_path(tables_dir, "raw_events")).createOrReplaceTempView("raw_events")
