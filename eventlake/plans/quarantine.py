"""The quarantine: copies of raw rows that break the schema, with the rules they break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.schema import QUARANTINE_SCHEMA
from eventlake.sources.tables import path_exists


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def append_quarantine(spark: SparkSession, bad: DataFrame, path: str,
                      lo: int | None = None, hi: int | None = None) -> None:
    """Append bad rows (raw_id, received_at, payload, rules) not quarantined before.

    A raw row met again on a rerun or a replayed stream batch is kept once.
    With `lo` < raw_id <= `hi` given for the batch, only that slice of the
    quarantine is read for the check.
    """
    held = read_quarantine(spark, path).select("raw_id")
    if lo is not None:
        held = held.where(held["raw_id"] > lo)
    if hi is not None:
        held = held.where(held["raw_id"] <= hi)
    (bad.dropDuplicates(["raw_id"]).join(held, "raw_id", "left_anti")
        .select(*[f.name for f in QUARANTINE_SCHEMA.fields])
        .write.mode("append").parquet(path))
