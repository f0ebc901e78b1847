"""The streaming silver load: raw rows in, typed rows and a quarantine out.

A micro-batch takes files up to a number of bytes, so a first start over a
large table makes many batches. Each is parsed once, into a table on shared
storage that holds valid and bad rows apart and is deleted with the batch's
end. Bad rows go to the quarantine with their rules, valid rows whose raw_id
the typed table lacks are appended by event month. A replayed batch (after a crash between the write and the
commit of the stream's offsets) meets the anti join and adds nothing. No late
event is dropped: there is no watermark, rows are placed by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.silver import typed_and_checked, valid_rows
from eventlake.plans.load import TypedTable, insert_absent
from eventlake.plans.quarantine import append_quarantine
from eventlake.schema import RAW_SCHEMA
from eventlake.session import new_run_dir
from eventlake.sources.tables import delete_own, write_silver

BATCH_BYTES = 32 * 2**30
TASK_BYTES = "16MB"  # of raw files; parsing takes long for their size, so Spark's default would leave cores idle

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


class BatchRejected(RuntimeError):
    """A strict micro-batch held rows that break the schema."""


def raw_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
               max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Raw rows of the files in `source_dir`; a file larger than a batch may be is a batch of its own."""
    r = spark.readStream.schema(RAW_SCHEMA)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = r.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return r.parquet(source_dir)


def _staged(checked: DataFrame, path: str) -> tuple[DataFrame, int | None, int | None]:
    """The checked rows, written to `path` with `bad` rows in a folder apart, and their lowest and highest id.

    So each row is read by the one step that needs it. Only bad rows keep their
    payload, for the quarantine.
    """
    spark = checked.sparkSession
    rows = checked.withColumn("bad", F.size("violations") > 0).withColumn("payload", F.when(F.col("bad"), F.col("payload")))
    ids = Observation()  # filled in as the rows are written
    writers = spark.conf.get(OPEN_WRITERS)
    spark.conf.set(OPEN_WRITERS, 2)  # both folders are written at once; otherwise each task would sort its rows first
    try:
        (rows.observe(ids, F.min("raw_id").alias("lowest"), F.max("raw_id").alias("highest"))
             .write.partitionBy("bad").parquet(path))
    finally:
        spark.conf.set(OPEN_WRITERS, writers)
    staged = spark.read.schema(rows.schema).parquet(path)
    if not staged.inputFiles():  # without rows, Spark may leave the observation out and never fill it in
        return staged, None, None
    return staged, ids.get["lowest"], ids.get["highest"]


def load_batch(batch: DataFrame, table: TypedTable, quarantine_path: str | None, strict: bool = False) -> None:
    """Validate one batch of raw rows and append it; see the module notes."""
    spark = batch.sparkSession  # the stream's own, so this setting holds for no other query
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    stage = new_run_dir(spark, "stream-batch")
    try:
        checked, lo, hi = _staged(typed_and_checked(batch), stage)
        if lo is None:
            return
        lo -= 1  # the batch's ids lie in (lo, hi]; only that slice of each table is read
        bad = checked.where("bad")
        if quarantine_path is not None:
            rules = F.array_sort(F.array_distinct(F.col("violations.rule")))
            append_quarantine(spark, bad.select("raw_id", "received_at", "payload", rules.alias("rules")),
                              quarantine_path, lo, hi)
        if strict and (n := bad.count()):
            raise BatchRejected(f"{n} raw rows with ids from {lo + 1} to {hi} break the schema; "
                                f"see {quarantine_path or 'their schema violations'}")
        write_silver(insert_absent(valid_rows(checked.where("NOT bad")), table, lo, hi), table.path)
    finally:
        delete_own(spark, stage)


def start_silver_stream(raw: DataFrame, table: TypedTable, checkpoint: str, quarantine_path: str | None = None,
                        strict: bool = False, available_now: bool = True, processing_time: str = "1 minute"):
    """Start the load; with `available_now` it processes what has landed, then stops."""
    w = (raw.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, _id: load_batch(b, table, quarantine_path, strict)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q
