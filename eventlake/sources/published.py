"""Results that are replaced as a whole while others read them.

Each result has a folder of its own, and an empty marker file, whose creation
is atomic, tells readers that it is finished. Readers take the newest finished
result, so they find a whole one at any time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.tables import delete_own, path_exists

MARKERS = "_finished"  # a name that reads of the folder pass over
KEPT = 10  # results of a run that stay readable for queries that started on them


def _files(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


class Publisher:
    """Publishes results to `path` one after the other. Of its own results it keeps the newest ten and deletes older ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.made: list[str] = []

    def publish(self, result: DataFrame) -> None:
        folder = f"{self.path}/{time.time_ns() // 1000:020d}"
        result.write.parquet(folder)
        marker, fs = _files(self.spark, f"{self.path}/{MARKERS}/{folder.rpartition('/')[2]}")
        fs.create(marker, False).close()
        self.made.append(folder)
        while len(self.made) > KEPT:
            delete_own(self.spark, self.made.pop(0))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished result at `path`."""
    if not path_exists(spark, f"{path}/{MARKERS}"):
        raise FileNotFoundError(f"nothing has been published at {path} yet")
    markers, fs = _files(spark, f"{path}/{MARKERS}")
    return spark.read.parquet(f"{path}/{max(status.getPath().getName() for status in fs.listStatus(markers))}")
