"""Every report with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eventlake.jobs import reports as R
from tests.conftest import tables
from tests.rowcompare import assert_same

# (report, its reference SQL, whether the row order is part of the result)
CASES = [
    (R.event_type_counts, R.EVENT_TYPE_COUNTS_SQL, True),
    (R.user_event_counts, R.USER_EVENT_COUNTS_SQL, False),
    (R.top_users, R.TOP_USERS_SQL, True),
    (R.hour_of_day_counts, R.HOUR_OF_DAY_COUNTS_SQL, True),
    (R.hourly_series, R.HOURLY_SERIES_SQL, True),
    (R.event_type_share, R.EVENT_TYPE_SHARE_SQL, True),
    (R.event_type_distribution, R.EVENT_TYPE_DISTRIBUTION_SQL, True),
    (R.trailing_24h_series, R.TRAILING_24H_SERIES_SQL, True),
    (R.trailing_24h_type_counts, R.TRAILING_24H_TYPE_COUNTS_SQL, True),
    (R.trailing_24h_type_share, R.TRAILING_24H_TYPE_SHARE_SQL, True),
    (R.trailing_24h_top_users, R.TRAILING_24H_TOP_USERS_SQL, True),
    (R.range_type_counts, R.RANGE_TYPE_COUNTS_SQL, True),
    (R.type_counts_by_month, R.TYPE_COUNTS_BY_MONTH_SQL, True),
    (R.hourly_series_by_type, R.HOURLY_SERIES_BY_TYPE_SQL, True),
    (R.event_type_share_by_month, R.EVENT_TYPE_SHARE_BY_MONTH_SQL, True),
    (R.hourly_type_share, R.HOURLY_TYPE_SHARE_SQL, True),
    (R.hour_of_day_by_type, R.HOUR_OF_DAY_BY_TYPE_SQL, True),
    (R.user_type_counts, R.USER_TYPE_COUNTS_SQL, True),
    (R.top_users_by_type, R.TOP_USERS_BY_TYPE_SQL, True),
    (R.top_users_by_month, R.TOP_USERS_BY_MONTH_SQL, True),
    (R.distinct_users_by_hour, R.DISTINCT_USERS_BY_HOUR_SQL, True),
    (R.user_visits, R.USER_VISITS_SQL, False),
    (R.user_retention, R.USER_RETENTION_SQL, True),
    (R.purchase_sources, R.PURCHASE_SOURCES_SQL, False),
    (R.page_views_and_errors, R.PAGE_VIEWS_AND_ERRORS_SQL, False),
    (R.adhoc_sql, R.PURCHASES_PER_USER_SQL, False),
    (R.repeated_payloads, R.REPEATED_PAYLOADS_SQL, True),
    (R.repeated_event_ids, R.REPEATED_EVENT_IDS_SQL, True),
    (R.arrival_lag_by_month, R.ARRIVAL_LAG_BY_MONTH_SQL, True),
    (R.late_event_placement, R.LATE_EVENT_PLACEMENT_SQL, False),
    (R.event_shape_check, R.EVENT_SHAPE_CHECK_SQL, False),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("report,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, report, sql, ordered):
    d = tables(scale)
    assert_same(report(spark, d), d, sql, ordered)
