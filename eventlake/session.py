"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and print instants in UTC.

    Hours, calendar buckets and months of the reports are UTC by definition,
    so every job sets this before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named in the session.

    Tables a job writes for itself (stream progress, staging, quarantine) go
    below it, never into a machine-local temporary folder. A session that
    names none gets a folder below its SQL warehouse.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        # Without a named checkpoint folder, use one below the warehouse, which
        # a cluster keeps on shared storage as well.
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_eventlake_checkpoints"
    sc.setCheckpointDir(d)
    return (sc.getCheckpointDir() or d).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/eventlake-{name}-{uuid.uuid4().hex[:12]}"
