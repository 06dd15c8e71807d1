"""Tests that every job with a SQL specification matches it on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_sql_spec
from tickloom.cli import get_jobs
from tickloom.specifications import get_statement_names

JOBS = get_jobs()
JOBS_WITH_SQL_SPEC = sorted(JOBS.keys() & get_statement_names())


@pytest.fixture(scope="module")
def running(request, spark, sample_dir, odd_dir):
    """Yield a future per selected case. Cases run concurrently because a job on small tables barely uses one core."""
    # Lower the thresholds so small tables exercise the large-input paths: series segmentation and salted summary joins.
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.tickloom.segmentRows", "64")
    low_threshold_session.conf.set("spark.tickloom.broadcastRows", "1")
    inputs = {"sample": (spark, sample_dir), "odd": (low_threshold_session, odd_dir)}

    def run_case(name, tables):
        session, data_dir = inputs[tables]
        return JOBS[name](session, data_dir).toArrow(), run_sql_spec(data_dir, name)

    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(running, name, tables):
    actual, expected = running[name, tables].result()
    assert len(expected)
    assert_tables_equal(actual, expected)
