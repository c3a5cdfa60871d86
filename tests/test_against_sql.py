"""Check that every job with reference SQL matches it on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelens.catalog import JOBS, get_reference_sql
from tests.support import NO_BROADCASTS, assert_matches_sql, get_physical_plan, settings

# Disable broadcast joins for the edge-case tables so Spark plans them like large tables.
CONF_BY_DATASET = {"sample_dir": {}, "odd_dir": NO_BROADCASTS, "empty_dir": {}}


def compare(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, job, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    """Map each selected job to its comparison future. Small queries are latency-bound, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_agrees_with_its_sql
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, spark, job, data_dir) for job in jobs}


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if get_reference_sql(job)]
)
def test_job_agrees_with_its_sql(comparisons, job):
    comparisons[job].result()


def test_jobs_leave_no_cached_tables(spark, comparisons):
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
