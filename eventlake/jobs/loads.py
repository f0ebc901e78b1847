"""Load jobs: each runs against the tables in `tables_dir` and writes into a
folder of its own.

That is a fresh one below the session's shared checkpoint folder, unless the
caller names a lasting `home`. Runs with the same `home` carry on from each
other: they share its typed table, load position and appended raw rows. Only
one of them may run at a time.

The raw table and the typed rows an earlier load wrote are read in place and
never modified; the typed table a job appends to is that earlier table plus the
month-partitioned folder of the run. The position starts from `etl_checkpoint`.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import audit, reports, silver
from eventlake.operators.order_stats import lower_median
from eventlake.plans import erasure as erasing
from eventlake.plans.chunks import chunk_plan, id_window
from eventlake.plans.load import (
    LoadBlocked, TypedTable, high_water_mark, highest_id, ids_are_unique, incremental_load as run_load,
    insert_absent, rebuild, run_summary,
)
from eventlake.plans.loaded_ids import LoadedIds
from eventlake.plans.position import PositionStore
from eventlake.plans.quarantine import append_quarantine, read_quarantine
from eventlake.plans.summaries import DashboardSummary
from eventlake.schema import SILVER_COLUMNS
from eventlake.session import new_run_dir, use_utc
from eventlake.sources.bronze import append_raw, events_to_raw
from eventlake.sources.synthetic import synthetic_events
from eventlake.sources.tables import (
    path_exists, read_checkpoint, read_raw, read_silver, read_typed, table_path, with_month, write_silver,
)

log = logging.getLogger(__name__)


@dataclass
class Workspace:
    """The tables of one run: given raw and typed tables, plus folders the run owns."""

    spark: SparkSession
    raw: DataFrame
    typed: TypedTable
    positions: PositionStore
    root: str
    raw_path: str  # where this run's raw rows are appended
    id_floor: int = 0  # the highest raw id that was ever erased

    def last_raw_id(self) -> int:
        """The id that new raw rows continue from. Ids of erased rows aren't given again."""
        return max(highest_id(self.raw, self.positions.position()) or 0, self.id_floor)

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"


def workspace(spark: SparkSession, tables_dir: str, name: str, home: str | None = None) -> Workspace:
    use_utc(spark)
    root = home.rstrip("/") if home else new_run_dir(spark, name)
    seed = read_checkpoint(spark, table_path(tables_dir, "etl_checkpoint"))
    positions = PositionStore(spark, f"{root}/position", seed)
    index = LoadedIds(spark, f"{root}/loaded_ids") if home else None  # pays off when loads follow each other
    erasure = PositionStore(spark, f"{root}/erasures").position() if home else 0
    if erasure:  # since then this folder holds whole tables of its own
        floor = spark.read.parquet(f"{root}/erased-{erasure}/highest_id").first()[0]
        raw_path = f"{root}/raw_events-{erasure}"
        return Workspace(spark, read_raw(spark, raw_path), TypedTable(spark, f"{root}/silver-{erasure}", None, index), positions, root, raw_path, floor)
    raw_path = f"{root}/raw_events"
    raw = read_raw(spark, table_path(tables_dir, "raw_events"))
    if path_exists(spark, raw_path):
        raw = raw.unionByName(read_raw(spark, raw_path))
    base = read_typed(spark, table_path(tables_dir, "web_events"))
    return Workspace(spark, raw, TypedTable(spark, f"{root}/silver", base, index), positions, root, raw_path)


def _added(ws: Workspace) -> DataFrame:
    return ws.typed.appended().select(*SILVER_COLUMNS)


def incremental_load(spark, tables_dir, home: str | None = None):
    """Strict load in 100-id chunks; stops at the first chunk holding a bad row.

    Returns the rows that loads into this folder have added; the stop is logged with the bad raw ids.
    """
    ws = workspace(spark, tables_dir, "incremental-load", home)
    try:
        run_load(ws.raw, ws.typed, ws.positions)
    except LoadBlocked as stop:
        log.warning("incremental load stopped: %s", stop)
    return _added(ws)


def incremental_load_skip_ids(spark, tables_dir, home: str | None = None):
    """Load skipping every raw id that breaks a rule; reaches the newest arrival."""
    ws = workspace(spark, tables_dir, "incremental-load-skip", home)
    run_load(ws.raw, ws.typed, ws.positions, skip_invalid=True)
    return _added(ws)


def rewind_and_replay(spark, tables_dir):
    """Set the position to 0 and replay all raw rows; existing typed rows are never touched."""
    ws = workspace(spark, tables_dir, "rewind")
    ws.positions.record(0)
    run_load(ws.raw, ws.typed, ws.positions, skip_invalid=True)
    return _added(ws)


def rebuild_silver(spark, tables_dir, restart_live: bool = True):
    """Rebuild the whole typed table from every raw payload under today's parsing.

    The position moves to the highest raw id, and the live reports start
    afresh over the new table, since their old state counted replaced rows.
    """
    ws = workspace(spark, tables_dir, "rebuild")
    rebuild(ws.raw, ws.typed.path, ws.positions)
    if restart_live:
        from eventlake.streaming.live import restart_all
        restart_all(spark, ws.typed.path, f"{ws.root}/live")
    return read_silver(spark, ws.typed.path).select(*SILVER_COLUMNS)


def insert_if_absent(spark, tables_dir):
    """Parse raw rows above the position and append those whose raw_id the typed table lacks."""
    ws = workspace(spark, tables_dir, "insert-absent")
    p = ws.positions.position()
    raw = ws.raw.where(F.col("id") > F.lit(p))
    # As bitmaps, the ids held above the position are small enough for every task, so the new rows aren't shuffled to find them.
    held = replace(ws.typed, base=ws.typed.base.where(F.col("raw_id") > F.lit(p)), index=LoadedIds(spark, f"{ws.root}/loaded_ids"))
    write_silver(insert_absent(silver.silver_events(raw), held, lo=p, unique=ids_are_unique(raw)), ws.typed.path)
    return _added(ws)


def monthly_partitions(spark, tables_dir):
    """Write the typed events partitioned by month and count rows per month as read back."""
    ws = workspace(spark, tables_dir, "monthly")
    write_silver(with_month(ws.typed.base), ws.typed.path, mode="overwrite")
    return reports.monthly_rows(read_silver(spark, ws.typed.path))


def quarantine_bad_rows(spark, tables_dir):
    """Copy every raw row that breaks the schema into a quarantine table, with its rules."""
    ws = workspace(spark, tables_dir, "quarantine")
    append_quarantine(spark, silver.bad_rows(ws.raw), ws.quarantine_path)
    return read_quarantine(spark, ws.quarantine_path)


def current_load_position(spark, tables_dir):
    ws = workspace(spark, tables_dir, "position")
    return ws.positions.as_frame()


def set_load_position(spark, tables_dir):
    """Move the position to the median raw id and read it back."""
    ws = workspace(spark, tables_dir, "set-position")
    previous = ws.positions.position()
    v = lower_median(ws.raw, "id")
    ws.positions.record(v if v is not None else 0)
    return spark.createDataFrame([(previous, ws.positions.position())], "previous_raw_id bigint, last_raw_id bigint")


def load_backlog(spark, tables_dir):
    """Position, highest raw id, rows waiting above the position."""
    ws = workspace(spark, tables_dir, "backlog")
    p = ws.positions.position()
    # Counting above the position reads only the backlog's row groups; the
    # rest of the id column is read only when nothing waits.
    row = ws.raw.where(F.col("id") > F.lit(p)).agg(F.max("id").alias("m"), F.count("*").alias("n")).first()
    m = row["m"] if row["m"] is not None else high_water_mark(ws.raw)
    pending = m is not None and m > p
    return spark.createDataFrame([(p, m, int(row["n"]), pending)],
                                 "last_raw_id bigint, max_raw_id bigint, pending_rows bigint, pending boolean")


def backfill_chunks(spark, tables_dir):
    ws = workspace(spark, tables_dir, "backfill")
    p = ws.positions.position()
    return chunk_plan(ws.raw, p, high_water_mark(ws.raw.where(F.col("id") > F.lit(p))))


def load_run_summary(spark, tables_dir):
    ws = workspace(spark, tables_dir, "summary")
    p = ws.positions.position()
    return run_summary(ws.raw, ws.typed, p, highest_id(ws.raw, p))


def load_reconciliation(spark, tables_dir):
    ws = workspace(spark, tables_dir, "reconcile")
    return audit.load_reconciliation(ws.raw, ws.typed.base, ws.positions.position())


def id_range_slice(spark, tables_dir):
    """Raw rows with position < id <= position + 100 * (raw row count)."""
    ws = workspace(spark, tables_dir, "slice")
    lo = ws.positions.position()
    hi = lo + 100 * ws.raw.count()
    return id_window(ws.raw, lo, hi)


def bronze_append(spark, tables_dir, n: int = 1000, seed: int = 7, home: str | None = None):
    """Append n synthetic events as JSON payloads with ids continuing after the highest raw id."""
    ws = workspace(spark, tables_dir, "bronze-append", home)
    append_raw(events_to_raw(synthetic_events(spark, n, seed=seed), ws.last_raw_id()), ws.raw_path)
    return read_raw(spark, ws.raw_path)


def _scheduled_run(spark, tables_dir, root: str, n_events: int, seed: int) -> tuple[Workspace, int | None]:
    """Append new events with ids after the highest raw id, then load all rows above the position, skipping bad ones.

    Returns the tables as they are then, and the id before the first new one.
    """
    ws = workspace(spark, tables_dir, "scheduled-run", root)
    start = None
    if n_events:
        start = ws.last_raw_id()
        append_raw(events_to_raw(synthetic_events(spark, n_events, seed=seed), start), ws.raw_path)
        ws = workspace(spark, tables_dir, "scheduled-run", root)  # with the new arrivals
    run_load(ws.raw, ws.typed, ws.positions, skip_invalid=True)
    return ws, start


def scheduled_run_report(spark, tables_dir, n_events: int = 500, seed: int = 11, home: str | None = None):
    """One scheduled run end to end, returning the type share it reports.

    New synthetic events are appended to the raw table with ids after the
    highest raw id; the load then takes every raw row above the recorded
    position, old backlog and new arrivals alike, skipping rows that break a
    rule; the report covers the whole typed table afterwards.
    """
    root = workspace(spark, tables_dir, "scheduled-run", home).root
    return reports.event_type_share(_scheduled_run(spark, tables_dir, root, n_events, seed)[0].typed.read())


def consecutive_scheduled_runs(spark, tables_dir, new_events: tuple[int, ...] = (500, 500, 0), seed: int = 11, home: str | None = None):
    """Several scheduled runs over the same stored tables; one row for each says what it appended and loaded."""
    ws = workspace(spark, tables_dir, "scheduled-runs", home)
    rows = []
    for run, n in enumerate(new_events, 1):
        before, held = ws.positions.position(), ws.typed.read().count()
        ws, start = _scheduled_run(spark, tables_dir, ws.root, n, seed + run)
        now = ws.typed.read().count()
        new_ids = (None, None) if start is None else (start + 1, start + n)
        rows.append((run, *new_ids, before, ws.positions.position(), now - held, now))
    return spark.createDataFrame(rows, "run int, first_new_id bigint, last_new_id bigint, from_id bigint, to_id bigint, "
                                       "rows_added bigint, typed_rows bigint")


def refresh_dashboard_summary(spark, tables_dir, home: str | None = None):
    """Fill the dashboard's stored counts, load what has arrived, and add the loaded rows to the counts."""
    ws = workspace(spark, tables_dir, "dashboard-summary", home)
    summary = DashboardSummary(spark, f"{ws.root}/dashboard_summary")
    summary.refresh(ws.typed.parts())
    run_load(ws.raw, ws.typed, ws.positions, skip_invalid=True)
    summary.refresh(ws.typed.parts())
    return summary.read().orderBy("summary", "time", "name")


def erase_users(spark, tables_dir, users: list[str] | None = None, home: str | None = None):
    """Erase users' events from both tables, by default those of the ten most active users; returns the erased rows.

    Both tables are stored anew without them, and runs with the same `home` use
    the new tables once both are whole. The load position stays. Files written
    before, the given tables among them, still hold the events until their owner
    deletes them.
    """
    ws = workspace(spark, tables_dir, "erase", home)
    typed = ws.typed.read()
    if users is None:
        users = [r["user_id"] for r in reports.top_users(typed).collect()]
    erasure = time.time_ns() // 1000
    notes = f"{ws.root}/erased-{erasure}"
    erasing.events_of_users(ws.raw, typed, users).write.parquet(f"{notes}/events")
    events = spark.read.parquet(f"{notes}/events")
    erasing.erased_rows(ws.raw, typed, events).write.parquet(f"{notes}/rows")
    spark.createDataFrame([(ws.last_raw_id(),)], "id bigint").write.parquet(f"{notes}/highest_id")
    ws.raw.join(events.withColumnRenamed("raw_id", "id"), "id", "left_anti").select("id", "received_at", "payload").write.parquet(
        f"{ws.root}/raw_events-{erasure}")
    write_silver(typed.join(events, "raw_id", "left_anti").select(*SILVER_COLUMNS), f"{ws.root}/silver-{erasure}")
    PositionStore(spark, f"{ws.root}/erasures").record(erasure)
    return spark.read.parquet(f"{notes}/rows")


# Reference SQL (DuckDB, tables as views under their names) for the jobs whose
# result SQL can state; tests compare each job with it.

_POSITION = "COALESCE((SELECT MAX(last_raw_id) FROM etl_checkpoint WHERE id = 1), 0)"

CURRENT_LOAD_POSITION_SQL = f"""
SELECT {_POSITION} AS last_raw_id,
       (SELECT MAX(updated_at) FROM etl_checkpoint WHERE id = 1) AS updated_at
"""

LOAD_BACKLOG_SQL = f"""
WITH p AS (SELECT {_POSITION} AS p)
SELECT p.p AS last_raw_id, MAX(r.id) AS max_raw_id, COUNT(r.id) FILTER (WHERE r.id > p.p) AS pending_rows,
       COALESCE(MAX(r.id) > p.p, false) AS pending
FROM p LEFT JOIN raw_events r ON true GROUP BY p.p
"""

SET_LOAD_POSITION_SQL = f"""
SELECT {_POSITION} AS previous_raw_id,
       (SELECT id FROM (SELECT id, row_number() OVER (ORDER BY id) AS rn, COUNT(*) OVER () AS n FROM raw_events)
        WHERE rn = (n + 1) // 2) AS last_raw_id
"""

ID_RANGE_SLICE_SQL = f"""
SELECT id, received_at, payload FROM raw_events
WHERE id > {_POSITION} AND id <= {_POSITION} + 100 * (SELECT COUNT(*) FROM raw_events)
"""

MONTHLY_PARTITIONS_SQL = """
SELECT strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS event_month, COUNT(*) AS rows FROM web_events
GROUP BY 1 ORDER BY 1
"""
