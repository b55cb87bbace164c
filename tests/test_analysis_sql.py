"""Analysis jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import data_dir
from tests.support import rows_match
from tidemark.plans import analysis, feed
from tidemark.plans.reference import reference_jobs, reference_sql

ORDERED = {"second_mean", "sort_by_time", "head_ticks", "tail_ticks", "rebased_tail"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for t in ["ticks", "feed_frames", "feed_sessions", "subscriptions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, dataset, job):
    folder, con = dataset
    fn = getattr(analysis, job, None) or getattr(feed, job)
    got = [tuple(r) for r in fn(spark, folder).collect()]
    want = con.execute(reference_sql(job)).fetchall()
    ok, msg = rows_match(got, want, ordered=job in ORDERED)
    assert ok, msg
