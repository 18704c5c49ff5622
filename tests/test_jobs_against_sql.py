"""Test that every job with an exact result matches its reference SQL and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starforge.plans.refresh import StageError
from tests.exact_jobs import SQL_BY_JOB, UNSCALABLE_OPERATORS, compare_with_sql
from tests.support import forbidding_in_writes


@pytest.fixture(scope="module")
def comparisons(request, spark, data_folders):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    with forbidding_in_writes(*UNSCALABLE_OPERATORS):
        yield {
            (job, tables): pool.submit(
                compare_with_sql, spark, job, data_folders[tables]
            )
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "untidy", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(comparisons, job, tables):
    if (job, tables) == ("daily_refresh", "empty"):
        with pytest.raises(StageError, match="No record came"):
            comparisons[job, tables].result()
    else:
        comparisons[job, tables].result()
