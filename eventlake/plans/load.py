"""Exactly-once loads from the raw table into the month-partitioned typed table.

Order of a load unit: validate, drop raw ids the typed table already holds,
append, then record the position. Parquet has no transaction spanning the data
and the position, so a crash after the append and before the record replays
the unit on restart, and the anti join on raw_id absorbs the replay: no row is
lost or doubled. One writer per table.

Chunks of `step` ids fix where a strict load stops (the first chunk holding a
row that breaks a rule). Commit units group whole chunks so each unit is one
Spark write of a useful size; the position only ever lands on chunk bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.silver import typed_and_checked, valid_rows
from eventlake.plans.chunks import chunk_of, id_window, upper_bound
from eventlake.plans.loaded_ids import LoadedIds
from eventlake.plans.position import PositionStore
from eventlake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from eventlake.session import new_run_dir
from eventlake.sources.tables import path_exists, read_silver, silver_files, with_month, write_silver

DEFAULT_STEP = 100
DEFAULT_ROWS_PER_COMMIT = 20_000_000


@dataclass
class TypedTable:
    """The typed event table: a month-partitioned folder we append to, plus
    optionally rows an earlier system loaded elsewhere (read-only, same columns
    without the month). With an `index` of the raw ids held, loads look there
    instead of reading the table."""

    spark: SparkSession
    path: str
    base: DataFrame | None = None
    index: LoadedIds | None = None

    def appended(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return read_silver(self.spark, self.path)
        return self.spark.createDataFrame([], SILVER_SCHEMA)

    def parts(self) -> list[tuple[DataFrame, list[str]]]:
        """The stored tables that `read` puts together, each with its files."""
        found = [] if self.base is None else [(self.base, self.base.inputFiles())]
        if path_exists(self.spark, self.path):
            found.append((self.appended(), silver_files(self.spark, self.path)))
        return found

    def read(self) -> DataFrame:
        own = self.appended().select(*SILVER_COLUMNS)
        if self.base is None:
            return own
        return with_month(self.base).select(*SILVER_COLUMNS).unionByName(own)

    def raw_ids(self, lo: int | None = None, hi: int | None = None) -> DataFrame:
        """raw_id values held, optionally cut to lo < raw_id <= hi (pushed to the scans)."""
        parts = [self.appended().select("raw_id")]
        if self.base is not None:
            parts.append(self.base.select("raw_id"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if lo is not None:
            out = out.where(F.col("raw_id") > F.lit(lo))
        if hi is not None:
            out = out.where(F.col("raw_id") <= F.lit(hi))
        return out


class LoadBlocked(RuntimeError):
    """A chunk holds rows that break the schema; the load stopped before it."""

    def __init__(self, chunk: int, from_id: int, to_id: int, bad_ids: list[int], report: "LoadReport"):
        self.chunk, self.from_id, self.to_id, self.bad_ids, self.report = chunk, from_id, to_id, bad_ids, report
        super().__init__(
            f"chunk ({from_id}, {to_id}] holds raw rows that break the schema: ids {bad_ids}; "
            f"position stays at {report.position}")


@dataclass
class LoadReport:
    from_id: int
    to_id: int | None
    position: int
    units: list[tuple[int, int]] = field(default_factory=list)  # (first chunk, position after unit)
    failed_chunk: int | None = None


def insert_absent(new: DataFrame, table: TypedTable, lo: int | None = None, hi: int | None = None,
                  unique: bool = False) -> DataFrame:
    """New silver rows whose raw_id the table lacks; one row per raw_id.

    The existing side is cut to the batch's id range, so only the matching
    slice of the typed table is scanned and shuffled. With `unique`, the caller
    knows that no raw_id is in `new` twice, and the rows needn't be shuffled to
    find that out.
    """
    if not unique:
        new = new.dropDuplicates(["raw_id"])
    if table.index is not None:
        table.index.refresh(table.parts())
        return table.index.absent(new, lo, hi).select(*SILVER_COLUMNS)
    held = table.raw_ids(lo, hi)
    return new.join(held, "raw_id", "left_anti").select(*SILVER_COLUMNS)


def ids_are_unique(raw: DataFrame) -> bool:
    """True when no id is in `raw` twice. Only the id column is read and shuffled."""
    most = raw.groupBy("id").count().agg(F.max("count")).first()[0]
    return most is None or most == 1


def _skip(df: DataFrame, skip_ids: Iterable[int] | DataFrame | None) -> DataFrame:
    if skip_ids is None:
        return df
    if isinstance(skip_ids, DataFrame):
        return df.join(skip_ids.select(F.col(skip_ids.columns[0]).alias("id")), "id", "left_anti")
    ids = sorted({int(i) for i in skip_ids})
    if not ids:
        return df
    return df.where(~F.col("id").isin(ids))


def high_water_mark(raw: DataFrame) -> int | None:
    """Highest raw id, or None for an empty table."""
    m = raw.agg(F.max("id").alias("m")).first()["m"]
    return None if m is None else int(m)


def highest_id(raw: DataFrame, position: int) -> int | None:
    """Highest raw id, looking above `position` first.

    While rows wait above the position, the highest of them is the highest of
    all, and row-group statistics let the read skip every file already loaded.
    Only when nothing waits is the rest of the id column read.
    """
    m = high_water_mark(raw.where(F.col("id") > F.lit(position)))
    return m if m is not None else high_water_mark(raw)


def parsed_backlog(raw: DataFrame) -> DataFrame:
    """Typed rows of `raw` with `bad`, true for those that break a rule, written to the shared folder.

    Payloads are parsed here and nowhere else in a load: planning, every unit's
    rows and the ids of a blocked chunk all come from the written table.
    """
    path = new_run_dir(raw.sparkSession, "parsed-backlog")
    typed_and_checked(raw).select(*SILVER_COLUMNS, (F.size("violations") > 0).alias("bad")).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def incremental_load(
    raw: DataFrame,
    table: TypedTable,
    positions: PositionStore,
    step: int = DEFAULT_STEP,
    skip_ids: Iterable[int] | DataFrame | None = None,
    chunks_per_commit: int | None = None,
    rows_per_commit: int = DEFAULT_ROWS_PER_COMMIT,
    on_unit_written: Callable[[int, int], None] | None = None,
    skip_invalid: bool = False,
) -> LoadReport:
    """Load raw rows above the recorded position, up to the highest id at the start.

    Rows named in `skip_ids` are passed over before validation and stay in the
    raw table; with `skip_invalid`, so are all rows that break the schema.
    Otherwise such a row raises LoadBlocked, after every chunk before its own is
    committed. `on_unit_written(unit, position)` runs after a unit's rows are
    written and before the positions of its chunks are recorded.
    """
    p = positions.position()
    # Only ids above the position matter: row-group statistics of the raw
    # files let this read skip everything already loaded.
    m = high_water_mark(raw.where(F.col("id") > F.lit(p)))
    report = LoadReport(from_id=p, to_id=m, position=p)
    if m is None:
        return report

    parsed = parsed_backlog(_skip(id_window(raw, p, m), skip_ids))
    if skip_invalid:
        parsed = parsed.where(~F.col("bad"))
    ch = chunk_of(F.col("raw_id"), p, step)
    # Units of whole chunks; with dense ids a unit holds about rows_per_commit rows.
    cpc = chunks_per_commit or max(1, rows_per_commit // step)
    unit_col = F.call_function("div", ch, F.lit(cpc).cast("long"))

    # One pass over two columns plans the run: per unit, its highest id and its
    # first chunk holding a bad row. One small row per unit reaches the driver.
    plan = (parsed.groupBy(unit_col.alias("unit"))
            .agg(F.max("raw_id").alias("max_id"), F.min(F.when(F.col("bad"), ch)).alias("first_bad"))
            .orderBy("unit").collect())
    bad_chunks = [int(u["first_bad"]) for u in plan if u["first_bad"] is not None]
    first_bad = min(bad_chunks) if bad_chunks else None
    limit = m if first_bad is None else p + step * first_bad

    for u in plan:
        unit = int(u["unit"])
        lo = p + step * cpc * unit
        if lo >= limit:
            break
        hi = min(p + step * cpc * (unit + 1), limit)
        rows = parsed.where((F.col("raw_id") > F.lit(lo)) & (F.col("raw_id") <= F.lit(hi)))
        max_id = int(u["max_id"]) if first_bad is None or hi < limit or u["first_bad"] is None else None
        if max_id is None:
            # The unit holding the first bad chunk commits up to the chunk before it.
            max_id = rows.agg(F.max("raw_id")).first()[0]
            if max_id is None:
                break
        write_silver(insert_absent(rows.select(*SILVER_COLUMNS), table, lo, hi), table.path)
        last = (int(max_id) - p - 1) // step
        pos = upper_bound(last, p, m, step)
        if on_unit_written is not None:
            on_unit_written(unit, pos)
        ends = rows.select(ch.alias("chunk")).distinct().select(
            (F.col("chunk") - F.lit(unit * cpc)).alias("step"),
            F.least(F.lit(p) + (F.col("chunk") + 1) * F.lit(step), F.lit(m)).alias("last_raw_id"))
        positions.record_steps(ends, last - unit * cpc)
        report.position = pos
        report.units.append((unit * cpc, pos))

    if first_bad is not None:
        k = first_bad
        lo, hi = p + step * k, upper_bound(k, p, m, step)
        bad = parsed.where(F.col("bad") & (F.col("raw_id") > lo) & (F.col("raw_id") <= hi))
        bad_ids = sorted(int(r["raw_id"]) for r in bad.select("raw_id").collect())
        report.failed_chunk = k
        raise LoadBlocked(k, lo, hi, bad_ids, report)
    if report.position < m:
        positions.record(m)
        report.position = m
    return report


def invalid_raw_ids(raw: DataFrame) -> DataFrame:
    """Raw ids of rows that break a schema rule (one column, `id`)."""
    return typed_and_checked(raw).where(F.size("violations") > 0).select(F.col("raw_id").alias("id"))


def rebuild(raw: DataFrame, path: str, positions: PositionStore, skip_ids=None) -> int | None:
    """Replace the typed table with a fresh parse of every raw row; returns the new position.

    Readers see the old rows until all new ones are written, and so they do
    after a failure. Rows that break a rule stay in bronze and are left out. Live queries over
    the old table must restart from new checkpoints afterwards.
    """
    m = high_water_mark(raw)
    rows = valid_rows(typed_and_checked(_skip(raw, skip_ids)))
    write_silver(rows, path, mode="overwrite")
    if m is not None:
        positions.record(m)
    return m


def run_summary(raw: DataFrame, table: TypedTable, p: int, m: int | None, step: int = DEFAULT_STEP) -> DataFrame:
    """What a load skipping every invalid row would do from p to m, counted in one pass.

    rows_read = rows_skipped + rows_present + rows_added; id_span = m - p.
    """
    spark = raw.sparkSession
    cols = "from_id bigint, to_id bigint, id_span bigint, chunks bigint, rows_read bigint, rows_skipped bigint, rows_present bigint, rows_added bigint"
    if m is None:
        return spark.createDataFrame([(p, None, None, 0, 0, 0, 0, 0)], cols)
    if p >= m:
        return spark.createDataFrame([(p, m, m - p, 0, 0, 0, 0, 0)], cols)
    checked = typed_and_checked(id_window(raw, p, m)).select(
        "raw_id", (F.size("violations") > 0).alias("bad"))
    held = table.raw_ids(p, m).distinct().withColumn("present", F.lit(True))
    j = checked.join(held, "raw_id", "left")
    agg = j.agg(
        F.count_distinct(chunk_of(F.col("raw_id"), p, step)).alias("chunks"),
        F.count("*").alias("rows_read"),
        F.count(F.when(F.col("bad"), 1)).alias("rows_skipped"),
        F.count(F.when(~F.col("bad") & F.col("present").isNotNull(), 1)).alias("rows_present"),
        F.count(F.when(~F.col("bad") & F.col("present").isNull(), 1)).alias("rows_added"),
    )
    return agg.select(F.lit(p).cast("long").alias("from_id"), F.lit(m).cast("long").alias("to_id"),
                      F.lit(m - p).cast("long").alias("id_span"), "chunks", "rows_read", "rows_skipped",
                      "rows_present", "rows_added")
