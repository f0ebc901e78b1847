"""Stored aggregates of the typed table, kept up to date by reading only new files.

An aggregate is stored in parts. The first part covers the whole table. Every
refresh adds a part for the rows of files that no earlier part has covered, and
readers merge the parts.

All files of one write share an id in their names, so a part is recorded
together with the ids of the writes it covers, in one small file. If a refresh
stops before that file is written, its part is never read and the next refresh
reads the same rows again. When files that were covered are gone, because
months were replaced, the whole table is read afresh.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import child_folders, path_exists

REFRESH = "refresh bigint, parts array<bigint>, writes array<string>"
MERGE_EVERY = 20  # refreshes after which all parts become one
_WRITE = "^part-[0-9]+-([0-9a-f-]{36}).*$"  # how Spark names the files of a write; other names stand for themselves


class StoredAggregate:
    """An aggregate stored at `path`. One refresh at a time, and none while a load runs."""

    schema: str
    reads: list[str]  # columns of the typed table

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def measure(self, rows: DataFrame) -> DataFrame:
        """The aggregate of some rows."""
        raise NotImplementedError

    def merge(self, parts: DataFrame) -> DataFrame:
        """One aggregate from those of several parts."""
        raise NotImplementedError

    def _state(self) -> tuple[int, list[int], set[str]]:
        """Number of the last refresh, the parts to read, and the writes they cover."""
        log = f"{self.path}/refreshes"
        blocks = child_folders(self.spark, log) if path_exists(self.spark, log) else []
        for block in sorted((int(b.removeprefix("block=")) for b in blocks), reverse=True):
            rows = self.spark.read.schema(REFRESH).parquet(f"{log}/block={block}").orderBy("refresh").collect()
            if rows:  # a refresh that failed may have left an empty block
                # The first refresh of a block merges all parts, so a block tells everything.
                last = rows[-1]
                return last["refresh"], last["parts"], {w for r in rows if r["parts"][-1] in last["parts"] for w in r["writes"]}
        return -1, [], set()

    def read(self) -> DataFrame:
        parts = self._state()[1]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/{p}" for p in parts]))

    def refresh(self, tables: list[tuple[DataFrame, list[str]]]) -> int:
        """Take in what the files of the tables hold beyond the stored parts; returns how many writes that were.

        Each table comes with the names of its files.
        """
        refresh, parts, covered = self._state()
        held = {re.sub(_WRITE, r"\1", file.rpartition("/")[2]) for _, files in tables for file in files}
        if covered - held:
            parts, covered = [], set()
        new = sorted(held - covered)
        if not new and (parts or refresh < 0):
            return 0
        refresh += 1
        write = F.regexp_replace("_metadata.file_name", _WRITE, "$1")
        added = None
        for table, _ in tables:
            rows = table.where(write.isin(new)).select(*self.reads)
            added = rows if added is None else added.unionByName(rows)
        measured = self.spark.createDataFrame([], self.schema) if added is None else self.measure(added)
        if refresh % MERGE_EVERY == 0 and parts:
            measured = self.merge(measured.unionByName(self.read()))
            parts, new = [], sorted(held)
        part = time.time_ns() // 1000
        measured.write.parquet(f"{self.path}/parts/{part}")
        self._record(refresh, [*parts, part], new)
        return len(new)

    def _record(self, refresh: int, parts: list[int], writes: list[str]) -> None:
        (self.spark.createDataFrame([(refresh, parts, writes)], REFRESH).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/refreshes/block={refresh // MERGE_EVERY}"))
