"""The load position: the highest raw id the load has finished.

Kept as an append-only Parquet table (version, last_raw_id, updated_at); the
row with the highest version is current. Appending a row is the commit step of
a load unit, so a crash leaves either the old or the new position, never half.
A position table carried over from an earlier system (one row with id = 1) can
seed the store until the first new position is recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schema import POSITION_SCHEMA
from eventlake.sources.tables import path_exists


BLOCK = 100  # versions per history folder


class PositionStore:
    """Read, advance or rewind the load position kept at `path`. One writer per store.

    History rows go to folders `block=<version div 100>`; a read lists the
    folders and opens only the newest one, so reads stay small however long
    the load has run.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.seed = seed

    def _newest_block(self) -> str | None:
        if not path_exists(self.spark, self.path):
            return None
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        blocks = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()]
        numbers = [int(b.split("=", 1)[1]) for b in blocks if b.startswith("block=")]
        return f"{self.path}/block={max(numbers)}" if numbers else None

    def read(self) -> tuple[int, dt.datetime | None, int]:
        """(last_raw_id, updated_at, version); (0, None, 0) before the first load."""
        block = self._newest_block()
        if block is not None:
            row = self.spark.read.schema(POSITION_SCHEMA).parquet(block).agg(
                F.max("version").alias("v"),
                F.max_by("last_raw_id", "version").alias("p"),
                F.max_by("updated_at", "version").alias("t"),
            ).first()
            if row is not None and row["v"] is not None:
                return int(row["p"]), row["t"], int(row["v"])
        if self.seed is not None:
            row = self.seed.where(F.col("id") == 1).select("last_raw_id", "updated_at").first()
            if row is not None and row["last_raw_id"] is not None:
                return int(row["last_raw_id"]), row["updated_at"], 0
        return 0, None, 0

    def position(self) -> int:
        return self.read()[0]

    def record(self, last_raw_id: int) -> int:
        """Append a new current position; returns its version."""
        _, _, version = self.read()
        v = version + 1
        now = dt.datetime.now(dt.timezone.utc)
        (self.spark.createDataFrame([(v, int(last_raw_id), now)], POSITION_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/block={v // BLOCK}"))
        return v

    def record_steps(self, steps: DataFrame, last: int) -> int:
        """Append the positions of several finished steps in one write; returns the last version.

        `steps` has columns step, from 0 to `last`, and last_raw_id. The position
        of step `last` becomes current. All rows go into one file, so a crash
        leaves either all of them or none.
        """
        _, _, version = self.read()
        v = version + 1 + last
        (steps.select((F.col("step") + F.lit(version + 1)).cast("long").alias("version"),
                      F.col("last_raw_id").cast("long").alias("last_raw_id"), F.current_timestamp().alias("updated_at"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/block={v // BLOCK}"))
        return v

    def as_frame(self) -> DataFrame:
        """One row: last_raw_id, updated_at."""
        p, t, _ = self.read()
        return self.spark.createDataFrame([(p, t)], "last_raw_id bigint, updated_at timestamp")
