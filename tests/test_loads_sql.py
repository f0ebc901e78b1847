"""Position, backlog, id slice and month partitions against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eventlake.jobs import loads as L
from tests.conftest import tables
from tests.rowcompare import assert_same

CASES = [
    (L.current_load_position, L.CURRENT_LOAD_POSITION_SQL, True),
    (L.load_backlog, L.LOAD_BACKLOG_SQL, True),
    (L.set_load_position, L.SET_LOAD_POSITION_SQL, True),
    (L.id_range_slice, L.ID_RANGE_SLICE_SQL, False),
    (L.monthly_partitions, L.MONTHLY_PARTITIONS_SQL, True),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    d = tables(scale)
    assert_same(job(spark, d), d, sql, ordered)
