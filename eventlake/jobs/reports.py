"""Report jobs over the typed event table (`web_events`) and the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import audit, behaviour, fields, reports, silver
from eventlake.session import use_utc
from eventlake.sources.tables import read_raw, read_typed, register_views, table_path


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_typed(spark, table_path(tables_dir, "web_events"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, table_path(tables_dir, "raw_events"))


def event_type_counts(spark, tables_dir):
    return reports.event_type_counts(_typed(spark, tables_dir))


def user_event_counts(spark, tables_dir):
    return reports.user_event_counts(_typed(spark, tables_dir))


def top_users(spark, tables_dir):
    return reports.top_users(_typed(spark, tables_dir))


def hour_of_day_counts(spark, tables_dir):
    return reports.hour_of_day_counts(_typed(spark, tables_dir))


def hourly_series(spark, tables_dir):
    return reports.hourly_series(_typed(spark, tables_dir))


def event_type_share(spark, tables_dir):
    return reports.event_type_share(_typed(spark, tables_dir))


def event_type_distribution(spark, tables_dir):
    return reports.event_type_distribution(_typed(spark, tables_dir))


def _trailing(spark, tables_dir):
    events = _typed(spark, tables_dir)
    as_of = reports.latest_hour_end(events)
    if as_of is None:
        return events.limit(0)
    return reports.trailing_window(events, as_of)


def trailing_24h_series(spark, tables_dir):
    return reports.hourly_series(_trailing(spark, tables_dir))


def trailing_24h_type_counts(spark, tables_dir):
    return reports.event_type_counts(_trailing(spark, tables_dir))


def trailing_24h_type_share(spark, tables_dir):
    return reports.event_type_share(_trailing(spark, tables_dir), places=1)


def trailing_24h_top_users(spark, tables_dir):
    return reports.top_users(_trailing(spark, tables_dir))


def range_type_counts(spark, tables_dir, start: dt.datetime | None = None, end: dt.datetime | None = None):
    """Events per type in [start, end); defaults to the first week of June 2026."""
    start = start or dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    end = end or dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)
    return reports.range_type_counts(_typed(spark, tables_dir), start, end)


def type_counts_by_month(spark, tables_dir):
    return reports.type_counts_by_month(_typed(spark, tables_dir))


def hourly_series_by_type(spark, tables_dir):
    return reports.hourly_series_by_type(_typed(spark, tables_dir))


def event_type_share_by_month(spark, tables_dir):
    return reports.event_type_share_by_month(_typed(spark, tables_dir))


def hourly_type_share(spark, tables_dir):
    return reports.hourly_type_share(_typed(spark, tables_dir))


def hour_of_day_by_type(spark, tables_dir):
    return reports.hour_of_day_by_type(_typed(spark, tables_dir))


def user_type_counts(spark, tables_dir):
    return reports.user_type_counts(_typed(spark, tables_dir))


def top_users_by_type(spark, tables_dir):
    return reports.top_users_by_type(_typed(spark, tables_dir))


def top_users_by_month(spark, tables_dir):
    return reports.top_users_by_month(_typed(spark, tables_dir))


def distinct_users_by_hour(spark, tables_dir):
    return reports.distinct_users_by_hour(_typed(spark, tables_dir))


def user_visits(spark, tables_dir):
    return behaviour.user_visits(_typed(spark, tables_dir))


def user_retention(spark, tables_dir):
    return behaviour.user_retention(_typed(spark, tables_dir))


def purchase_sources(spark, tables_dir):
    return behaviour.purchase_sources(_typed(spark, tables_dir))


def page_views_and_errors(spark, tables_dir):
    return behaviour.page_views_and_errors(_typed(spark, tables_dir))


def adhoc_sql(spark, tables_dir, statement: str | None = None, args: dict | None = None):
    """Run a SQL statement over the tables named `events` and `raw_events`.

    `args` binds named parameter markers (`:name`) of the statement. The
    default statement is the purchase revenue report per user.
    """
    use_utc(spark)
    register_views(spark, tables_dir)
    return spark.sql(statement or PURCHASES_PER_USER, args=args)


PURCHASES_PER_USER = (
    "SELECT user_id, COUNT(*) AS purchases, SUM(amount) AS revenue "
    "FROM events WHERE event_type = 'purchase' GROUP BY user_id"
)


# Raw payload views.

def silver_events(spark, tables_dir):
    return silver.silver_events(_raw(spark, tables_dir))


def schema_violations(spark, tables_dir):
    return silver.schema_violations(_raw(spark, tables_dir))


def violation_counts(spark, tables_dir):
    return silver.violation_counts(_raw(spark, tables_dir))


def payload_fields(spark, tables_dir):
    return fields.payload_fields(_raw(spark, tables_dir))


def canonical_uuids(spark, tables_dir):
    return fields.canonical_uuids(_raw(spark, tables_dir))


def parse_event_times(spark, tables_dir):
    return fields.event_times(_raw(spark, tables_dir))


def valid_ip_addresses(spark, tables_dir):
    return fields.ip_addresses(_raw(spark, tables_dir))


def numeric_casts(spark, tables_dir):
    return fields.numeric_casts(_raw(spark, tables_dir))


def repeated_payloads(spark, tables_dir):
    return audit.repeated_payloads(_raw(spark, tables_dir))


def repeated_event_ids(spark, tables_dir):
    return audit.repeated_event_ids(_typed(spark, tables_dir))


def event_shape_check(spark, tables_dir):
    return audit.event_shape_check(_typed(spark, tables_dir))


def arrival_lag_by_month(spark, tables_dir):
    return audit.arrival_lag_by_month(_typed(spark, tables_dir), _raw(spark, tables_dir))


def late_event_placement(spark, tables_dir):
    return audit.late_event_placement(_typed(spark, tables_dir), _raw(spark, tables_dir))


def rebuild_changes(spark, tables_dir):
    return audit.rebuild_changes(_typed(spark, tables_dir), _raw(spark, tables_dir))


def silver_to_payload(spark, tables_dir):
    return audit.typed_to_payload(_typed(spark, tables_dir))


def approx_top_users(spark, tables_dir):
    from eventlake.operators.approx import approx_top_users as top
    return top(_typed(spark, tables_dir))


def approx_distinct_users_by_hour(spark, tables_dir):
    from eventlake.operators.approx import approx_distinct_users_by_hour as est
    return est(_typed(spark, tables_dir))


def jdbc_roundtrip(spark, tables_dir, url: str | None = None, driver: str | None = None, num_partitions: int = 8):
    """Write the typed events to a database table and read them back in parallel id ranges.

    Without a URL an embedded in-memory Derby database is used; it lives inside
    this JVM only, so it suits a single-machine session.
    """
    import uuid

    from eventlake.sources import jdbc
    if url is None:
        url = f"jdbc:derby:memory:eventlake_{uuid.uuid4().hex[:8]};create=true"
        driver = driver or "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    typed = _typed(spark, tables_dir)
    jdbc.write_table(typed, url, "web_events", driver=driver)
    return jdbc.read_table(spark, url, "web_events", num_partitions=num_partitions, driver=driver)


# Reference SQL (DuckDB, tables as views under their names) stating what each
# report returns. Tests run these beside the Spark jobs and compare the rows.
# `ts` is the event time as a UTC wall-clock timestamp; shares are rounded half
# up in integer arithmetic, as the reports do.

_TS = "(timestamp AT TIME ZONE 'UTC')"


def _pct(count: str, total: str, places: int) -> str:
    s = 10 ** places
    return f"CAST(({200 * s} * {count} + {total}) // (2 * {total}) AS DOUBLE) / {s}"


EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, COUNT(*) AS count FROM web_events GROUP BY event_type
ORDER BY count DESC, event_type
"""

USER_EVENT_COUNTS_SQL = """
SELECT user_id, COUNT(*) AS total_events FROM web_events GROUP BY user_id
"""

TOP_USERS_SQL = """
SELECT user_id, COUNT(*) AS total_events FROM web_events GROUP BY user_id
ORDER BY total_events DESC, user_id LIMIT 10
"""

HOUR_OF_DAY_COUNTS_SQL = f"""
SELECT CAST(hour({_TS}) AS INTEGER) AS hour, COUNT(*) AS count FROM web_events GROUP BY 1 ORDER BY 1
"""

HOURLY_SERIES_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS time, COUNT(*) AS count FROM web_events GROUP BY 1 ORDER BY 1
"""

EVENT_TYPE_SHARE_SQL = f"""
SELECT event_type, count, {_pct('count', 'n', 2)} AS percentage
FROM (SELECT event_type, COUNT(*) AS count, SUM(COUNT(*)) OVER () AS n FROM web_events GROUP BY event_type)
ORDER BY count DESC, event_type
"""

EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count, {_pct('count', 'n', 1)} AS percentage
FROM (SELECT event_type, COUNT(*) AS count, SUM(COUNT(*)) OVER () AS n FROM web_events GROUP BY event_type)
ORDER BY count DESC, event_type
"""

_TRAILING = f"""
WITH bounds AS (SELECT date_trunc('hour', MAX({_TS})) + INTERVAL 1 HOUR AS as_of FROM web_events),
w AS (SELECT e.*, {_TS} AS ts FROM web_events e, bounds
      WHERE {_TS} >= bounds.as_of - INTERVAL 24 HOUR AND {_TS} < bounds.as_of)
"""

TRAILING_24H_SERIES_SQL = _TRAILING + """
SELECT date_trunc('hour', ts) AS time, COUNT(*) AS count FROM w GROUP BY 1 ORDER BY 1
"""

TRAILING_24H_TYPE_COUNTS_SQL = _TRAILING + """
SELECT event_type, COUNT(*) AS count FROM w GROUP BY event_type ORDER BY count DESC, event_type
"""

TRAILING_24H_TYPE_SHARE_SQL = _TRAILING + f"""
SELECT event_type, count, {_pct('count', 'n', 1)} AS percentage
FROM (SELECT event_type, COUNT(*) AS count, SUM(COUNT(*)) OVER () AS n FROM w GROUP BY event_type)
ORDER BY count DESC, event_type
"""

TRAILING_24H_TOP_USERS_SQL = _TRAILING + """
SELECT user_id, COUNT(*) AS total_events FROM w GROUP BY user_id ORDER BY total_events DESC, user_id LIMIT 10
"""

RANGE_TYPE_COUNTS_SQL = """
SELECT event_type, COUNT(*) AS count FROM web_events
WHERE timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2026-06-08 00:00:00+00'
GROUP BY event_type ORDER BY count DESC, event_type
"""

TYPE_COUNTS_BY_MONTH_SQL = f"""
SELECT strftime({_TS}, '%Y-%m') AS event_month, event_type, COUNT(*) AS count FROM web_events
GROUP BY 1, 2 ORDER BY event_month, count DESC, event_type
"""

HOURLY_SERIES_BY_TYPE_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS time, event_type, COUNT(*) AS count FROM web_events
GROUP BY 1, 2 ORDER BY time, event_type
"""

EVENT_TYPE_SHARE_BY_MONTH_SQL = f"""
SELECT event_month, event_type, count, {_pct('count', 'n', 2)} AS percentage
FROM (SELECT strftime({_TS}, '%Y-%m') AS event_month, event_type, COUNT(*) AS count,
             SUM(COUNT(*)) OVER (PARTITION BY strftime({_TS}, '%Y-%m')) AS n
      FROM web_events GROUP BY 1, 2)
ORDER BY event_month, count DESC, event_type
"""

HOURLY_TYPE_SHARE_SQL = f"""
SELECT time, event_type, count, {_pct('count', 'n', 2)} AS percentage
FROM (SELECT date_trunc('hour', {_TS}) AS time, event_type, COUNT(*) AS count,
             SUM(COUNT(*)) OVER (PARTITION BY date_trunc('hour', {_TS})) AS n
      FROM web_events GROUP BY 1, 2)
ORDER BY time, count DESC, event_type
"""

HOUR_OF_DAY_BY_TYPE_SQL = f"""
SELECT event_type, CAST(hour({_TS}) AS INTEGER) AS hour, COUNT(*) AS count FROM web_events
GROUP BY 1, 2 ORDER BY event_type, hour
"""

USER_TYPE_COUNTS_SQL = """
SELECT user_id, event_type, COUNT(*) AS count FROM web_events GROUP BY 1, 2 ORDER BY user_id, event_type
"""

TOP_USERS_BY_TYPE_SQL = """
SELECT event_type, CAST(rank AS INTEGER) AS rank, user_id, total_events FROM (
  SELECT event_type, user_id, COUNT(*) AS total_events,
         row_number() OVER (PARTITION BY event_type ORDER BY COUNT(*) DESC, user_id) AS rank
  FROM web_events GROUP BY 1, 2)
WHERE rank <= 10 ORDER BY event_type, rank
"""

TOP_USERS_BY_MONTH_SQL = f"""
SELECT event_month, CAST(rank AS INTEGER) AS rank, user_id, total_events FROM (
  SELECT strftime({_TS}, '%Y-%m') AS event_month, user_id, COUNT(*) AS total_events,
         row_number() OVER (PARTITION BY strftime({_TS}, '%Y-%m') ORDER BY COUNT(*) DESC, user_id) AS rank
  FROM web_events GROUP BY 1, 2)
WHERE rank <= 10 ORDER BY event_month, rank
"""

DISTINCT_USERS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', {_TS}) AS time, COUNT(DISTINCT user_id) AS users FROM web_events GROUP BY 1 ORDER BY 1
"""

USER_VISITS_SQL = f"""
WITH ordered AS (
  SELECT user_id, id, page, event_type, {_TS} AS ts,
         {_TS} - lag({_TS}) OVER (PARTITION BY user_id ORDER BY timestamp, id) > INTERVAL 30 MINUTE AS begins FROM web_events),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY ts, id) AS visit FROM ordered)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS events,
       first(page ORDER BY ts, id) AS landing_page, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

USER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT user_id, strftime({_TS}, '%Y-%m') AS active_month FROM web_events),
started AS (SELECT *, MIN(active_month) OVER (PARTITION BY user_id) AS start_month FROM months),
sizes AS (SELECT start_month, COUNT(DISTINCT user_id) AS n FROM started GROUP BY 1)
SELECT start_month, active_month, users, {_pct('users', 'n', 2)} AS percentage
FROM (SELECT start_month, active_month, COUNT(*) AS users FROM started GROUP BY 1, 2) JOIN sizes USING (start_month)
ORDER BY start_month, active_month
"""

PURCHASE_SOURCES_SQL = """
WITH referrals AS (
  SELECT user_id, id, timestamp, lower(regexp_extract(referrer, '^(?s:.*?)://([^/?#]*)', 1)) AS site FROM web_events
  WHERE contains(referrer, '://') AND NOT starts_with(referrer, '/')),
bought AS (
  SELECT p.id, any_value(p.amount) AS amount, max_by(r.site, (r.timestamp, r.id)) AS site FROM web_events p
  LEFT JOIN referrals r ON r.user_id = p.user_id AND r.timestamp <= p.timestamp AND p.timestamp - r.timestamp <= INTERVAL 720 HOUR
  WHERE p.event_type = 'purchase' GROUP BY p.id)
SELECT site, COUNT(*) AS purchases, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(20, 2)) AS revenue FROM bought GROUP BY site
"""

PAGE_VIEWS_AND_ERRORS_SQL = """
WITH seen AS (
  SELECT split_part(page, '?', 1) AS page, event_type, CASE WHEN event_type = 'page_view' THEN duration_ms END AS ms
  FROM web_events WHERE event_type IN ('page_view', 'error') AND page IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page, ms IS NULL ORDER BY ms) AS place, COUNT(ms) OVER (PARTITION BY page) AS n FROM seen)
SELECT page, COUNT(*) FILTER (WHERE event_type = 'page_view') AS views, COUNT(*) FILTER (WHERE event_type = 'error') AS errors,
       MIN(ms) FILTER (WHERE place * 100 >= n * 50) AS median_ms, MIN(ms) FILTER (WHERE place * 100 >= n * 95) AS p95_ms
FROM ranked GROUP BY page
"""

PURCHASES_PER_USER_SQL = """
SELECT user_id, COUNT(*) AS purchases, SUM(amount) AS revenue FROM web_events
WHERE event_type = 'purchase' GROUP BY user_id
"""

REPEATED_PAYLOADS_SQL = """
SELECT MIN(id) AS first_id, MAX(id) AS last_id, COUNT(*) AS copies FROM raw_events
GROUP BY payload HAVING COUNT(*) > 1 ORDER BY copies DESC, first_id
"""

REPEATED_EVENT_IDS_SQL = """
SELECT event_id, COUNT(*) AS rows, COUNT(DISTINCT timestamp) AS distinct_timestamps,
       MIN(raw_id) AS first_raw_id, MAX(raw_id) AS last_raw_id
FROM web_events GROUP BY event_id HAVING COUNT(*) > 1 ORDER BY rows DESC, event_id
"""

ARRIVAL_LAG_BY_MONTH_SQL = f"""
SELECT event_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag_us > 3600000000) AS late_rows,
       COUNT(*) FILTER (WHERE lag_us < 0) AS ahead_rows,
       MAX(lag_us) / 1e6 AS max_lag_seconds
FROM (SELECT strftime(e.timestamp AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
             epoch_us(r.received_at) - epoch_us(e.timestamp) AS lag_us
      FROM web_events e JOIN raw_events r ON r.id = e.raw_id)
GROUP BY event_month ORDER BY event_month
"""

LATE_EVENT_PLACEMENT_SQL = f"""
SELECT strftime(e.timestamp AT TIME ZONE 'UTC', '%Y-%m') AS event_month,
       strftime(r.received_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE e.timestamp < r.received_at - INTERVAL 1 HOUR) AS late_rows,
       COUNT(*) FILTER (WHERE e.timestamp > r.received_at) AS ahead_rows
FROM web_events e JOIN raw_events r ON r.id = e.raw_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

# One CASE per checked column: does the row's value break its type's shape?
EVENT_SHAPE_CHECK_SQL = """
SELECT id, raw_id, event_type, column_name FROM (
  SELECT id, raw_id, event_type, 'page' AS column_name, CASE event_type
      WHEN 'purchase' THEN page IS DISTINCT FROM '/checkout'
      WHEN 'login' THEN page IS DISTINCT FROM '/login'
      WHEN 'logout' THEN page IS DISTINCT FROM '/logout'
      ELSE page IS NULL END AS off FROM web_events
  UNION ALL
  SELECT id, raw_id, event_type, 'referrer', CASE event_type
      WHEN 'purchase' THEN referrer IS DISTINCT FROM '/cart'
      WHEN 'login' THEN referrer IS NULL
      WHEN 'page_view' THEN false
      ELSE referrer IS NOT NULL END FROM web_events
  UNION ALL
  SELECT id, raw_id, event_type, 'duration_ms', CASE event_type
      WHEN 'page_view' THEN duration_ms IS NULL OR duration_ms NOT BETWEEN 100 AND 10000
      WHEN 'login' THEN duration_ms IS NULL OR duration_ms NOT BETWEEN 200 AND 3000
      ELSE duration_ms IS NOT NULL END FROM web_events
  UNION ALL
  SELECT id, raw_id, event_type, 'error_code', CASE event_type
      WHEN 'error' THEN error_code IS NULL
      ELSE error_code IS NOT NULL END FROM web_events
  UNION ALL
  SELECT id, raw_id, event_type, 'product_id', CASE event_type
      WHEN 'purchase' THEN product_id IS NULL
      ELSE product_id IS NOT NULL END FROM web_events
  UNION ALL
  SELECT id, raw_id, event_type, 'amount', CASE event_type
      WHEN 'purchase' THEN amount IS NULL OR amount NOT BETWEEN 5.00 AND 500.00
      ELSE amount IS NOT NULL END FROM web_events
) WHERE off AND event_type IN ('page_view', 'purchase', 'error', 'login', 'logout')
"""
