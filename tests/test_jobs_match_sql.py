"""Tests that every job with an exact, deterministic result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from cardloom.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    read_job_sql,
    get_sql_path,
    treated_as_large,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["small_bank", "awkward_bank", "empty_bank"])
def comparisons(request, spark):
    """Compare each selected job with its reference SQL on one dataset and return the futures by job.

    Small jobs spend most of their time waiting, so they run concurrently.
    """
    folder = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    def check_job(job):
        result_df = job(spark, folder)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, read_job_sql(job), folder)

    size_context = (
        treated_as_large(spark) if request.param == "awkward_bank" else nullcontext()
    )
    with size_context, ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            job: pool.submit(check_job, job) for job in JOBS if job in selected_jobs
        }


@pytest.mark.parametrize("job", [job for job in JOBS if get_sql_path(job).exists()])
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
