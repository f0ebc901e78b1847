"""File ingest into bronze: landed Parquet files of (received_at, payload) become raw rows.

Each micro-batch gets ids continuing after the highest id of earlier batches,
without gaps; payloads pass through untouched, even empty or broken ones. The
stream's checkpoint remembers which files were read, so a restart reads no
file twice, and a batch replayed after a crash rewrites its own folder. One
writer per raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.schema import RAW_SCHEMA
from eventlake.sources.bronze import stamp_ids
from eventlake.sources.tables import path_exists

LANDED_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


LEDGER_SCHEMA = "batch_id long, last_id long"


def _ledger(raw_path: str) -> str:
    # A folder starting with '_' is skipped by reads of the raw table.
    return f"{raw_path}/_id_ledger"


def _high_water_before(spark: SparkSession, raw_path: str, batch_id: int) -> int:
    """Highest id written by batches before `batch_id`, from the ledger of one row per batch.

    Usually that is the row of the batch just before, so the read stays the same
    however many batches there were. Without that row the whole ledger is read,
    and a table without ledger rows is scanned once instead.
    """
    before = f"{_ledger(raw_path)}/batch={batch_id - 1}"
    if path_exists(spark, before) and (row := spark.read.schema(LEDGER_SCHEMA).parquet(before).first()):
        return int(row["last_id"])
    if path_exists(spark, _ledger(raw_path)):
        m = (spark.read.schema(LEDGER_SCHEMA).parquet(_ledger(raw_path))
             .where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("last_id")).first()[0])
        if m is not None:
            return int(m)
    if batch_id == 0 or not path_exists(spark, raw_path):
        return 0
    earlier = spark.read.schema(RAW_SCHEMA).parquet(raw_path).where(F.col("batch_id") < F.lit(batch_id))
    return int(earlier.agg(F.max("id")).first()[0] or 0)


def ingest_batch(batch: DataFrame, batch_id: int, raw_path: str) -> None:
    """Write one micro-batch into its own `batch_id=<n>` folder of the raw table.

    Ids continue after the highest id of earlier batches; a replayed batch
    overwrites its own folder with the same rows and ids, so replays are exact.
    The batch's last id goes to the ledger after its rows are written.
    """
    spark = batch.sparkSession
    start = _high_water_before(spark, raw_path, batch_id)
    folder = f"{raw_path}/batch_id={batch_id}"
    # The batch is a fixed list of files, so reading it again deals the same rows to the same tasks.
    stamp_ids(batch, start).select("id", "received_at", "payload").write.mode("overwrite").parquet(folder)
    last = spark.read.schema(RAW_SCHEMA).parquet(folder).agg(F.max("id")).first()[0] or start
    (spark.createDataFrame([(batch_id, last)], LEDGER_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{_ledger(raw_path)}/batch={batch_id}"))


def start_file_ingest(spark: SparkSession, landing_dir: str, raw_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    r = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    w = (r.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda b, batch_id: ingest_batch(b, batch_id, raw_path)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q
