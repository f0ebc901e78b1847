"""Plan checks: reports stay on built-in operators, prune partitions and columns, and
window only over aggregated rows."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.jobs import reports as R
from eventlake.operators import reports as ops
from eventlake.sources.tables import read_silver, read_typed, with_month, write_silver
from eventlake.session import new_run_dir
from tests.conftest import tables

REPORTS = [
    R.event_type_counts, R.user_event_counts, R.top_users, R.hour_of_day_counts, R.hourly_series,
    R.event_type_share, R.event_type_distribution, R.trailing_24h_series, R.trailing_24h_type_share,
    R.trailing_24h_top_users, R.type_counts_by_month, R.hourly_series_by_type, R.event_type_share_by_month,
    R.hourly_type_share, R.hour_of_day_by_type, R.user_type_counts, R.top_users_by_type, R.top_users_by_month,
    R.distinct_users_by_hour, R.silver_events, R.schema_violations, R.repeated_payloads,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_in_report_plans(spark, report):
    plan = plan_of(report(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_window_only_over_aggregated_rows(spark):
    plan = plan_of(R.event_type_share(spark, tables("sf0.001")))
    window_at = plan.index("Window")
    assert plan.index("HashAggregate") > window_at  # the aggregate sits below the window in the tree text


def test_reports_read_only_the_columns_they_need(spark):
    df = R.event_type_counts(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_type:string>" in plan


def test_trailing_window_prunes_month_partitions(spark):
    typed = read_typed(spark, tables("sf0.01") + "/web_events.parquet")
    path = new_run_dir(spark, "test-prune") + "/silver"
    write_silver(with_month(typed), path)
    silver = read_silver(spark, path)
    as_of = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    plan = plan_of(ops.event_type_counts(ops.trailing_window(silver, as_of)))
    assert "PartitionFilters: [isnotnull(event_month" in plan
    assert "2026-06" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
