"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from formwide.plans.catalog import list_jobs
from formwide.plans.statements import load_statement, list_statement_files
from tests.sql_comparison import assert_matches_sql
from tests.support import force_large_table_paths

JOBS = {
    name: job for name, job in list_jobs().items() if name in list_statement_files()
}


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def comparisons(
    request, spark, data_dir, awkward_folder
) -> Iterator[dict[str, Future]]:
    """Compare the selected jobs with their SQL on one study. Runs concurrently, as each job leaves most cores idle."""
    is_awkward = request.param == "awkward"
    folder = awkward_folder if is_awkward else str(data_dir / "sf0.01")
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [
        params["name"]
        for params in test_params
        if params["comparisons"] == request.param
    ]

    def compare_with_sql(name: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, folder), load_statement(name), folder
        )

    with (
        force_large_table_paths(spark) if is_awkward else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0
